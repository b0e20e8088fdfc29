"""Intermediate tables stored in the shared directory so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from macroloom.session import checkpointed, get_shared_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups let readers split a table across many tasks.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}


class ScratchSpace:
    """Context manager for one operator run's temporary table directory, which is deleted on exit.

    A step's shuffle files are cleaned up as soon as its result is materialised, so peak disk usage
    is that of the largest step rather than the sum of all steps. The same applies to memory: Spark
    retains the code, broadcasts and task metrics of every stage until the plan finishes, and
    replans a DataFrame each time it is used. It is therefore worth materialising a DataFrame that
    is both aggregated and joined back to its aggregates.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self._numbers = count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        path.getFileSystem(hadoop_conf).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a Parquet table that is readable until the context exits."""
        path = f"{self._folder}/{next(self._numbers)}"
        with self._releasing_shuffles():
            df.write.options(**PARQUET_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` so that it remains readable after the context exits."""
        with self._releasing_shuffles():
            return checkpointed(df.select("*"))

    @contextmanager
    def _releasing_shuffles(self) -> Iterator[None]:
        previous_value = self._spark.conf.get(SHUFFLE_CLEANUP)
        self._spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            yield
        finally:
            self._spark.conf.set(SHUFFLE_CLEANUP, previous_value)
