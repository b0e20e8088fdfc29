"""Read input tables, each stored in the data directory as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from macroloom import schemas
from macroloom.session import limit_split_size, repartition_small_input
from macroloom.sources.files import HadoopFileSystem

TABLE_SCHEMAS = {
    "raw_observations": schemas.RAW_OBSERVATIONS,
    "api_responses": schemas.API_RESPONSES,
    "series_registry": schemas.SERIES_REGISTRY,
    "economies": schemas.ECONOMIES,
    "recession_periods": schemas.RECESSION_PERIODS,
    "release_calendar": schemas.RELEASE_CALENDAR,
    "yield_quotes": schemas.YIELD_QUOTES,
    "loans": schemas.LOANS,
    "agency_files": schemas.AGENCY_FILES,
}


@dataclass(frozen=True)
class InputReader:
    """Reads the tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        path = self.path(name)
        if HadoopFileSystem(self.spark, path).is_file(path):
            # The file source only accepts directories and globs, so match the file with a glob.
            path = self.path(f"{{{name}}}")
        return (
            create_file_stream_reader(self.spark, files_per_batch)
            .schema(TABLE_SCHEMAS[name])
            .parquet(path)
        )

    @property
    def raw(self) -> DataFrame:
        """Raw observations: one row per series, date, vintage and fetch. Read in small splits."""
        limit_split_size(self.spark)
        return self.table("raw_observations")

    @property
    def responses(self) -> DataFrame:
        """Raw API responses, repartitioned if small because the JSON compresses about 30:1."""
        return repartition_small_input(self.table("api_responses"))

    @property
    def registry(self) -> DataFrame:
        """One row per series: its economy, indicator, frequency and category."""
        return self.table("series_registry")

    @property
    def economies(self) -> DataFrame:
        return self.table("economies")

    @property
    def recessions(self) -> DataFrame:
        return self.table("recession_periods")

    @property
    def release_calendar(self) -> DataFrame:
        return self.table("release_calendar")

    @property
    def loans(self) -> DataFrame:
        return self.table("loans")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that lifts the default 7-day ``maxFileAge`` so no file is skipped."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
