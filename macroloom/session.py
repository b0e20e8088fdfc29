"""Spark session helpers and the shared directory for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These settings only affect performance and file portability, not results.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.windowExec.buffer.in.memory.threshold": "65536",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Batch jobs favour throughput over short GC pauses. Transparent huge pages are Linux-only.
LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20

# Target input bytes per task for stages that sort or aggregate several times.
# Rows of numbers and codes take about 30x more space during a sort than in Parquet.
TASK_BYTES = 6 * 2**20

# Derived input sizes are only estimates, so cap the task count. Raise shuffle partitions for more.
MAX_TASKS = 20_000

# Maximum split size for tasks that sort or aggregate once, in the scan stage.
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
LARGEST_SPLIT = 24 * 2**20


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session on the ``spark-submit`` master, or locally with ``local_cores`` cores."""
    conf = dict(DEFAULT_SPARK_CONF)
    if local_cores:
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.files.openCostInBytes": "512k",
            "spark.buffer.pageSize": "4m",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        }
    conf |= settings or {}
    return SparkSession.builder.appName("macroloom").config(map=conf).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster session without it
    is refused, because files on one machine are lost with that machine.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="macroloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, chosen: str | None) -> str:
    """Return ``chosen`` if provided, otherwise a unique path under the shared directory."""
    if chosen is not None:
        return str(chosen).rstrip("/")
    return f"{get_shared_dir(spark)}/trial-{uuid.uuid4().hex}"


def is_temporary_output(path: str) -> bool:
    """Return whether ``path`` is in a per-run directory generated by ``resolve_output_dir``."""
    return re.search(r"/trial-[0-9a-f]{32}(/|$)", path) is not None


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently to make use of idle cores.

    Wait for all steps, then raise the first failure, if any. Materialise any shared cache
    beforehand, or the steps will occupy cores while blocking on each other.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()


def fits_in_broadcast(frame: DataFrame) -> bool:
    """Tell whether the size of ``frame`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        _estimate_size_bytes(frame)
        <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_small_input(frame: DataFrame) -> DataFrame:
    """Repartition a newly read input that is small on disk but costly per row across all cores.

    An input that is large enough for one split per core is returned unchanged, without a shuffle.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame
        if _estimate_size_bytes(frame) >= cores * MIN_SPLIT_BYTES
        else frame.repartition(cores)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_expansion(frame: DataFrame) -> DataFrame:
    """Repartition a small DataFrame before an operation that multiplies its rows.

    Otherwise, Spark coalesces partitions based on their current size, leaving too few tasks.
    """
    return frame.repartition(get_shuffle_partitions(frame.sparkSession))


def repartition_by_input_size(
    frame: DataFrame, *keys: str, task_bytes: int | None = None
) -> DataFrame:
    """Repartition by ``keys``, or round-robin, targeting ``task_bytes`` of input files per task.

    By default, Spark sizes tasks by compressed bytes, a poor estimate of memory usage, and never
    exceeds the configured number of shuffle partitions.
    """
    spark = frame.sparkSession
    sources = frame._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = max(
        int(sources.apply(n).stats().sizeInBytes()) for n in range(sources.size())
    )
    if size_bytes >= spark._jconf.defaultSizeInBytes():
        return frame.repartition(get_shuffle_partitions(spark), *keys)
    cores = spark.sparkContext.defaultParallelism
    n_waves = size_bytes // (cores * (task_bytes or TASK_BYTES)) + 1
    return frame.repartition(
        min(cores * n_waves, max(MAX_TASKS, get_shuffle_partitions(spark))), *keys
    )


def limit_split_size(spark: SparkSession) -> None:
    """Cap the session's ``spark.sql.files.maxPartitionBytes`` at ``LARGEST_SPLIT``."""
    if spark._jconf.filesMaxPartitionBytes() > LARGEST_SPLIT:
        spark.conf.set(SPLIT_SETTING, LARGEST_SPLIT)


def _estimate_size_bytes(frame: DataFrame) -> int:
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
