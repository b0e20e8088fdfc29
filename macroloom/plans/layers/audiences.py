"""Row-level access control: each audience has its own schema for granting privileges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from macroloom.functions.calendar import lookup
from macroloom.operators.vintages import current_values
from macroloom.sources.inputs import InputReader
from macroloom.sources.warehouse import Warehouse

# An audience can read the series at or below its own access level.
ACCESS_LEVELS = {"public": 0, "research": 1, "internal": 2}

RESTRICTED_TABLE = "restricted.current_observations"


def with_access_level(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each series' access ``level``, defaulting to internal if missing or unrecognized."""
    level = lookup(
        "lower(trim(access_level))", ACCESS_LEVELS, ACCESS_LEVELS["internal"]
    )
    levels = registry.select("series_id", level.alias("level"))
    return df.join(levels, "series_id", "left").fillna(
        {"level": ACCESS_LEVELS["internal"]}
    )


def publish_audiences(
    warehouse: Warehouse, raw: DataFrame, registry: DataFrame
) -> dict[str, DataFrame]:
    """Store the current values once and publish ``audience_<name>.observations`` views on them."""
    warehouse.replace_table(
        RESTRICTED_TABLE, with_access_level(current_values(raw), registry)
    )
    source = warehouse.catalog_name(RESTRICTED_TABLE)
    return {
        audience: warehouse.publish_view(
            f"audience_{audience}.observations",
            f"SELECT series_id, date, value FROM {source} WHERE level <= {level}",
        )
        for audience, level in ACCESS_LEVELS.items()
    }


def audience_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the public, research and internal views and summarize the series in each."""
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse.in_output(spark, output_dir)
    views = publish_audiences(warehouse, inputs.raw, inputs.registry)
    tagged = (
        view.withColumn("audience", lit(audience)) for audience, view in views.items()
    )
    return (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("audience", "series_id")
        .agg(
            count("*").alias("n_rows"),
            count("value").alias("n_values"),
            F.max("date").alias("last_date"),
        )
    )
