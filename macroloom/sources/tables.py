"""Parquet tables with atomic commits, so an interrupted job never leaves them half written.

Spark's built-in overwrite deletes the old files before the new ones exist, and cannot read a
directory while replacing it. Writes therefore go to a hidden staging directory and are committed
by a rename. Committed files are never modified or deleted, so concurrent readers are unaffected.
Each table supports one writer at a time. Unless the output is temporary, writing a table also
publishes a view of its current rows under its ``catalog_name``.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, zeroifnull
from pyspark.sql.types import StructType

from macroloom.functions.calendar import DAY, time_bucket
from macroloom.operators.joins import possibly_listed, null_safe_anti_join
from macroloom.schemas import INT, conform_to_schema, create_empty_df, struct_of
from macroloom.session import is_temporary_output, fits_in_broadcast
from macroloom.sources.files import HadoopFileSystem

LOAD_NUMBER_COLUMN = "load_number"

# Compact into a new version after this many loads to keep reads cheap.
MAX_LOADS = 100

# Spread each partition's new rows over this many writers, or more for large partitions.
MIN_WRITERS = 4

# Versions are retained indefinitely, so they are worth a stronger codec than Spark's default.
COMPRESSION = "zstd"

# Parquet compresses pages independently and caps them at 20,000 rows by default. This limit lets
# numeric pages reach 1 MB, so dates and fetch times repeated across series compress better.
PAGE_ROWS = 2**17

_FILE_OPTIONS = {"compression": COMPRESSION, "parquet.page.row.count.limit": PAGE_ROWS}


def sql_literal(text: str) -> str:
    """Quote a string for SQL clauses that do not accept parameters, such as LOCATION."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def catalog_name_for_path(path: str) -> str:
    """Return a catalog identifier unique to ``path``, such as ``out_5f0c2a9e``."""
    basename = re.sub(r"\W", "_", path.rpartition("/")[2], flags=re.ASCII).lower()
    return f"{basename}_{zlib.crc32(path.encode()):08x}"


class _BaseTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | None):
        self.spark = spark
        self.schema = schema
        self._files = HadoopFileSystem(spark, path)
        self.path = self._files.qualified(path)

    @property
    def catalog_name(self) -> str:
        """The qualified table name, with the schema derived from the parent directory."""
        parent_dir, _, name = self.path.rpartition("/")
        return (
            catalog_name_for_path(parent_dir)
            + "."
            + re.sub(r"\W", "_", name, flags=re.ASCII)
        )

    def _numbers(self, directory: str, column: str) -> list[int]:
        """Return the sorted integer values of the ``column=value`` partition directories."""
        entries = (name.partition("=") for name in self._files.names(directory))
        return sorted(int(value) for name, _, value in entries if name == column)

    def _publish(self, directory: str, condition: str = "true") -> None:
        """Publish a view of the existing and future rows in ``directory`` matching ``condition``."""
        if is_temporary_output(self.path):
            return
        location = sql_literal(f"{self.path.rpartition('/')[0]}/_catalog")
        schema = self.catalog_name.partition(".")[0]
        escaped_path = directory.replace("`", "``")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name} AS SELECT {', '.join(self.schema.names)} "
            f"FROM (SELECT *, {condition} AS _counts FROM parquet.`{escaped_path}`) WHERE _counts"
        )


class VersionedTable(_BaseTable):
    """A table stored in ``<path>/version=V/load_number=N``. Only the latest version is read.

    ``replace`` creates a version. ``upsert`` adds a load, whose rows supersede all earlier rows
    with the same ``key``, unless those sort later by ``order``. ``partitions`` maps each load's
    partition columns to integer SQL expressions. If ``schema`` is given, a table that was never
    written reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
        partitions: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._partitions = dict(partitions or {})
        latest_first = ", ".join(
            f"{name} DESC" for name in (*order, LOAD_NUMBER_COLUMN)
        )
        rank = f"rank() OVER (PARTITION BY {', '.join(key)} ORDER BY {latest_first})"
        self._is_current = f"{rank} = 1" if key else "true"

    @property
    def version(self) -> int:
        """The latest version number committed by any writer, or 0 if there is none."""
        return max(self._numbers(self.path, "version"), default=0)

    @property
    def folder(self) -> str:
        return f"{self.path}/version={self.version}"

    @property
    def n_loads(self) -> int:
        return len(self._numbers(self.folder, LOAD_NUMBER_COLUMN))

    def exists(self) -> bool:
        return self.version > 0

    def history(self) -> DataFrame:
        """Read all loads, including superseded rows, with ``load_number`` and partition columns."""
        if self.schema is None:
            if not self.exists():
                raise FileNotFoundError(f"No table has been written at {self.path}")
            return self.spark.read.parquet(self.folder)
        schema = struct_of(
            self.schema, **dict.fromkeys([LOAD_NUMBER_COLUMN, *self._partitions], INT)
        )
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.folder)

    def current(self, history: DataFrame) -> DataFrame:
        """Drop superseded rows from ``history``, which may be prefiltered by key."""
        if self.n_loads > 1:
            history = history.selectExpr("*", f"{self._is_current} AS _counts").filter(
                "_counts"
            )
        return history.drop("_counts", LOAD_NUMBER_COLUMN, *self._partitions)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self.current(self.history())

    def replace(self, rows: DataFrame, publish: bool = True) -> None:
        """Overwrite the table with ``rows`` as a new version, without reading the previous one."""
        self.schema = self.schema or rows.schema
        with self._files.draft(self.path) as staging_dir:
            writer = self._laid_out(rows).write.partitionBy(*self._partitions)
            writer.options(**_FILE_OPTIONS).parquet(
                f"{staging_dir}/{LOAD_NUMBER_COLUMN}=0"
            )
            self._files.put_in_place(
                staging_dir, f"{self.path}/version={self.version + 1}"
            )
        if publish:
            self._publish_if_written()

    def upsert(self, rows: DataFrame) -> None:
        """Write ``rows`` as a new load. It must include every row for each key it contains."""
        if not self.exists():
            self.replace(rows)
            return
        if self.n_loads >= MAX_LOADS:
            self.replace(self.read())
        load_number = self.n_loads
        load_df = self._laid_out(rows).withColumn(LOAD_NUMBER_COLUMN, lit(load_number))
        with self._files.draft(self.path) as staging_dir:
            writer = load_df.write.partitionBy(LOAD_NUMBER_COLUMN, *self._partitions)
            writer.options(**_FILE_OPTIONS).parquet(staging_dir)
            if self._numbers(staging_dir, LOAD_NUMBER_COLUMN):
                load_dir = f"{LOAD_NUMBER_COLUMN}={load_number}"
                self._files.put_in_place(
                    f"{staging_dir}/{load_dir}", f"{self.folder}/{load_dir}"
                )
        self._publish_if_written()

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        rows = conform_to_schema(rows, self.schema, self.path)
        if not self._partitions:
            return rows
        partition_columns = {name: expr(sql) for name, sql in self._partitions.items()}
        return repartition_for_write(
            rows.withColumns(partition_columns), *partition_columns
        )

    def _publish_if_written(self) -> None:
        # An empty partitioned table has no files from which to infer the view's schema.
        if not self._partitions or not self.history().isEmpty():
            self._publish(self.folder, self._is_current)


class GroupedTable(VersionedTable):
    """A table with many rows per value of a single non-null ``key`` column, and no ``order``."""

    def current(self, history: DataFrame) -> DataFrame:
        """Drop superseded rows. Large tables avoid shuffling the latest load or rows it replaces."""
        if self.n_loads <= 1 or fits_in_broadcast(history):
            return super().current(history)
        is_latest = col(LOAD_NUMBER_COLUMN) == self.n_loads - 1
        unchanged_keys = (
            history.groupBy(*self.key)
            .agg(F.max(LOAD_NUMBER_COLUMN).alias(LOAD_NUMBER_COLUMN))
            .filter(~is_latest)
        )
        earlier_rows = possibly_listed(
            history.filter(~is_latest), unchanged_keys, *self.key
        )
        earlier_rows = earlier_rows.join(
            unchanged_keys, [*self.key, LOAD_NUMBER_COLUMN], "left_semi"
        )
        return (
            history.filter(is_latest)
            .unionByName(earlier_rows)
            .drop(LOAD_NUMBER_COLUMN, *self._partitions)
        )


class AppendOnlyTable(_BaseTable):
    """An append-only table partitioned on the ``instant`` timestamp into periods of ``seconds``."""

    # SQL predicate selecting the rows exposed by the catalog view.
    is_current = "true"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        instant: str,
        seconds: int = DAY,
    ):
        super().__init__(spark, path, schema)
        self.instant, self.seconds = instant, seconds
        self._period = zeroifnull(time_bucket(instant, seconds)) * seconds

    def periods(self) -> list[int]:
        """Return the start of each non-empty partition as a Unix timestamp."""
        return self._numbers(self.path, "period")

    def read(self, periods: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or list and scan only the partitions for ``periods``."""
        existing = set(self.periods())
        selected = existing if periods is None else existing.intersection(periods)
        if not selected:
            return create_empty_df(self.spark, self.schema)
        paths = (
            [self.path]
            if selected == existing
            else [f"{self.path}/period={n}" for n in selected]
        )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``. The write is atomic per partition."""
        with_period = conform_to_schema(rows, self.schema, self.path).withColumn(
            "period", self._period
        )
        part = f"part=p{uuid.uuid4().hex}"
        with self._files.draft(self.path) as staging_dir:
            repartition_for_write(with_period, "period").write.partitionBy(
                "period"
            ).parquet(staging_dir)
            for start in self._numbers(staging_dir, "period"):
                period = f"period={start}"
                self._files.put_in_place(
                    f"{staging_dir}/{period}", f"{self.path}/{period}/{part}"
                )
        if not self.spark.catalog.tableExists(self.catalog_name) and self.periods():
            self._publish(self.path, self.is_current)

    def append_new(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append only ``rows`` whose key is not yet in their partition, so reruns are idempotent."""
        if self.periods():
            affected_periods = [
                start for (start,) in rows.select(self._period).distinct().collect()
            ]
            rows = null_safe_anti_join(rows, self.read(affected_periods), key)
        self.append(rows)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` and read it back."""
    table = VersionedTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


def repartition_for_write(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance for a partitioned write, coalescing small partitions and splitting large ones."""
    salted = rows.withColumn("_writer", pmod(F.hash("*"), lit(MIN_WRITERS)))
    return salted.hint("rebalance", *partition_columns, "_writer").drop("_writer")
