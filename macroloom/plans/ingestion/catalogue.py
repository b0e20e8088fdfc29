"""Build the series catalogue from the registry and provider metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macroloom.operators.vintages import get_latest_per_key
from macroloom.sources.inputs import InputReader
from macroloom.sources.responses import FETCH_ORDER, with_metadata


def build_catalogue(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Join each registered series to its most recently fetched parseable metadata.

    Metadata is used even if the response's observations were rejected. All fields come from that
    one response; missing fields are not filled in from older responses.
    """
    metadata_df = with_metadata(
        responses.select("series_id", *FETCH_ORDER, "metadata_body")
    )
    latest_metadata_df = get_latest_per_key(
        metadata_df.filter("metadata IS NOT NULL"), ["series_id"], FETCH_ORDER
    )
    return registry.join(latest_metadata_df, "series_id", "left").select(
        "series_id",
        "description",
        "category",
        "frequency",
        col("metadata").isNotNull().alias("has_metadata"),
        "metadata.*",
    )


def series_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every registered series with the provider's latest title, notes and other details."""
    inputs = InputReader(spark, data_dir)
    return build_catalogue(inputs.responses, inputs.registry)
