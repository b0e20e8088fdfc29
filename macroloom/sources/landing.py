"""Read provider API responses saved as JSON files by an external tool.

Observations are stored in ``<series_id>.json``, with optional metadata in a sibling
``<series_id>.meta.json``, at any directory depth. File modification time is used as fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64

from macroloom.functions.calendar import utc_day
from macroloom.schemas import API_RESPONSES
from macroloom.sources.responses import HTTP_OK


def read_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the JSON files under ``landing_dir`` as rows of ``api_responses``."""
    files = spark.read.text(
        landing_dir, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    ).selectExpr(
        r"regexp_replace(_metadata.file_path, r'(\.meta)?\.json$', '') AS stem",
        "endswith(_metadata.file_name, '.meta.json') AS is_metadata",
        "_metadata.file_modification_time AS fetched_at",
        "value AS body",
    )
    metadata = files.filter("is_metadata").selectExpr("stem", "body AS metadata_body")
    response_columns = {
        "series_id": expr(
            "url_decode(replace(substring_index(stem, '/', -1), '+', '%2B'))"
        ),
        "response_id": xxhash64("stem", "fetched_at"),
        "run_date": utc_day("fetched_at"),
        "http_status": lit(HTTP_OK),
    }
    return (
        files.filter("NOT is_metadata")
        .join(metadata, "stem", "left")
        .withColumns(response_columns)
        .select(*API_RESPONSES.names)
    )
