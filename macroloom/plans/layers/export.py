"""Export the current observations for tools that can only read plain Parquet.

The folder contains exactly the current rows, partitioned by ``section`` (category and year).
Readers need no catalog or version resolution, but unlike a stored table the folder should not be
read while an export is running.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    greatest,
    isnull,
    lit,
    lower,
    pmod,
    regexp_replace,
    struct,
    substring,
    trunc,
    xxhash64,
    zeroifnull,
)

from macroloom.functions.calendar import utc_midnight
from macroloom.operators.joins import possibly_listed
from macroloom.operators.vintages import get_latest_observations, deduplicate_hot_series
from macroloom.schemas import RAW_OBSERVATIONS, create_empty_df
from macroloom.session import checkpointed, resolve_output_dir
from macroloom.sources.files import HadoopFileSystem
from macroloom.sources.inputs import InputReader

# Approximate number of archived rows, all from one year, that each task deduplicates and writes.
ROWS_PER_WRITER = 1_000_000


def diff_partitions(wanted: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the partitions that differ; ``n_changed`` counts the rows not yet in ``existing``.

    ``wanted`` must have no duplicate rows. A ``part`` is the rows of one series in one partition.
    Parts are compared by row count and a 128-bit checksum, and rows are shuffled only for parts
    that exist on both sides and differ.
    """
    combined = wanted.selectExpr("*", "1 AS wanted", "0 AS held").union(
        existing.selectExpr("*", "0", "1")
    )
    combined = combined.withColumn(
        "part", struct("series_id", "category", trunc("date", "year"))
    )
    row_counts = [F.sum(side).alias(side) for side in ("wanted", "held")]
    hash_inputs = [*wanted.columns, *map(isnull, wanted.columns)]
    hash_diffs = (bit_xor(xxhash64(lit(seed), *hash_inputs)) != 0 for seed in (0, 1))
    parts = (
        combined.groupBy("part")
        .agg(
            *row_counts,
            F.min("date").alias("date"),
            greatest(*hash_diffs).alias("differs"),
        )
        .filter("differs OR wanted != held")
        .withColumn("category", col("part.category"))
    )
    shared_part = expr("if(wanted > 0 AND held > 0, part, NULL) AS part")
    changes = checkpointed(
        parts.groupBy(_partition_name(), shared_part).agg(
            F.sum("wanted").alias("wanted")
        )
    )
    part_keys = changes.select("part").dropna()
    candidates = possibly_listed(combined, part_keys, "part").join(
        part_keys, "part", "left_semi"
    )
    new_rows = (
        candidates.groupBy("part", *wanted.columns).agg(*row_counts).filter("held = 0")
    )
    counts = changes.selectExpr("section", "if(part IS NULL, wanted, 0) AS n_changed")
    if not part_keys.isEmpty():
        counts = counts.union(new_rows.select(_partition_name(), "wanted"))
    return counts.groupBy("section").agg(F.sum("n_changed").alias("n_changed"))


def export_current(raw: DataFrame, folder: str) -> DataFrame:
    """Sync ``folder`` with the raw archive and return the result of ``diff_partitions``.

    The diff uses the folder's actual contents, so rerunning completes an interrupted export.
    Nothing is deleted: replaced partitions are backed up in ``<folder>.earlier``.
    """
    spark = raw.sparkSession
    fs = HadoopFileSystem(raw.sparkSession, folder)
    backup_root = f"{folder}.earlier"
    with fs.draft(backup_root) as temp_dir:
        staging_dir = f"{temp_dir}/current"
        current = get_latest_observations(
            _assign_writer_tasks(raw), within=["writer"]
        ).drop("writer")
        writer = current.select("*", _partition_name()).write.partitionBy("section")
        writer.parquet(staging_dir, compression="zstd")
        staged = _read_export(spark, staging_dir)
        changes = checkpointed(diff_partitions(staged, _read_export(spark, folder)))
        changed_partitions = [row.section for row in changes.collect()]
        backup_dir = f"{backup_root}/{uuid.uuid4().hex}"
        for name in (f"section={partition}" for partition in changed_partitions):
            for source, target in ((folder, backup_dir), (staging_dir, folder)):
                if fs.exists(f"{source}/{name}"):
                    fs.put_in_place(f"{source}/{name}", f"{target}/{name}")
    return changes


def export_plain_dataset(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    loaded_since: date = date(2024, 12, 20),
) -> DataFrame:
    """Export all current observations as plain Parquet, rewriting only changed partitions.

    A new folder is initialized with the rows fetched before ``loaded_since``. Returns one row per
    partition, with the changes made by the last export.
    """
    raw = InputReader(spark, data_dir).raw
    folder = resolve_output_dir(spark, export_dir)
    if not HadoopFileSystem(spark, folder).names(folder):
        export_current(
            raw.filter(col("fetched_at") < utc_midnight(loaded_since)), folder
        )
    changes = export_current(raw, folder)
    exported = _read_export(spark, folder)
    by_partition = exported.groupBy(
        "category", F.year("date").alias("year"), _partition_name()
    )
    partition_stats = by_partition.agg(
        count_distinct("series_id").alias("n_series"),
        count("*").alias("n_rows"),
        count("value").alias("n_values"),
    )
    return partition_stats.join(changes, "section", "left").selectExpr(
        "* EXCEPT (section, n_changed)",
        "zeroifnull(n_changed) AS n_changed",
        "n_changed IS NOT NULL AS rewritten",
    )


def _partition_name() -> Column:
    """Build a readable, filesystem-safe partition name that is unique per year and category."""
    slug = substring(regexp_replace(lower("category"), "[^a-z0-9]", ""), 1, 32)
    return concat_ws("-", F.year("date"), slug, F.hex(xxhash64("category"))).alias(
        "section"
    )


def _assign_writer_tasks(raw: DataFrame) -> DataFrame:
    """Hash-partition each year's rows by series across as many ``writer`` tasks as needed.

    All rows of an observation go to the same task, and each task writes few output partitions.
    """
    year_counts = raw.groupBy(F.year("date")).count().collect()
    n_writers = 0
    writer_ranges = {}
    writer_id = lit(0)
    for year, n_rows in year_counts:
        if year is not None:
            writer_ranges[year] = (n_writers, n_rows // ROWS_PER_WRITER + 1)
            n_writers = sum(writer_ranges[year])
    if writer_ranges:
        entries = ", ".join(
            f"{year}, array{id_range}" for year, id_range in writer_ranges.items()
        )
        id_range = expr(f"map({entries})[year(date)]")
        writer_id = zeroifnull(id_range[0] + pmod(F.hash("series_id"), id_range[1]))
    df = deduplicate_hot_series(raw).withColumn("writer", writer_id)
    return df.repartitionById(max(n_writers, 1), "writer")


def _read_export(spark: SparkSession, folder: str) -> DataFrame:
    if not HadoopFileSystem(spark, folder).exists(folder):
        return create_empty_df(spark, RAW_OBSERVATIONS)
    return (
        spark.read.schema(RAW_OBSERVATIONS)
        .parquet(folder)
        .select(*RAW_OBSERVATIONS.names)
    )
