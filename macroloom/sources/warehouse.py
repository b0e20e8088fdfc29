"""Register tables and views in the Spark catalog for SQL clients and BI tools."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from macroloom.session import is_temporary_output, resolve_output_dir
from macroloom.sources.files import HadoopFileSystem
from macroloom.sources.tables import (
    LOAD_NUMBER_COLUMN,
    VersionedTable,
    catalog_name_for_path,
    sql_literal,
)

JDBC_BATCH_ROWS = 1000

_QUALIFIED_NAME = re.compile(r"(\w+)\.(\w+)", re.ASCII)


class Warehouse:
    """Stores each table ``schema.name`` under ``<root>/schema/name``.

    A table is replaced by writing a new version and then updating its catalog location, so
    readers see either the old rows or the new ones, never a mix. Reads never modify the catalog.
    ``prefix`` is prepended to each schema name in the catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = HadoopFileSystem(spark, root).qualified(root)
        self.prefix = prefix

    @classmethod
    def in_output(cls, spark: SparkSession, output_dir: str | None) -> Warehouse:
        """Return the warehouse in a job's output directory.

        Without ``output_dir`` the output is temporary and uses isolated schemas, so it cannot
        overwrite a published table.
        """
        resolved_dir = resolve_output_dir(spark, output_dir)
        prefix = (
            f"{catalog_name_for_path(resolved_dir)}_"
            if is_temporary_output(resolved_dir)
            else ""
        )
        return cls(spark, f"{resolved_dir}/warehouse", prefix)

    @property
    def output_dir(self) -> str:
        """The parent directory of the warehouse root."""
        return self.root.rpartition("/")[0]

    def catalog_name(self, name: str) -> str:
        return self.prefix + ".".join(_split(name))

    def storage(self, name: str) -> VersionedTable:
        """Return the versioned storage backing a table."""
        return VersionedTable(self.spark, "/".join([self.root, *_split(name)]))

    def table(self, name: str) -> DataFrame:
        """Read a table directly from its files, so new sessions need no persistent catalog."""
        return self.storage(name).read()

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, creating the table and its schema if needed."""
        self._refuse_if_foreign(name)
        storage = self.storage(name)
        storage.replace(df, publish=False)
        return self._point_at(name, storage)

    def publish_table(self, name: str) -> DataFrame:
        """Register a table written by an earlier session in the catalog."""
        self._refuse_if_foreign(name)
        return self._point_at(name, self.storage(name))

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view, creating its schema if needed."""
        self._create_schema(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(name)} AS {query}")
        return self.spark.table(self.catalog_name(name))

    def _refuse_if_foreign(self, name: str) -> None:
        catalog = self.spark.catalog
        name = self.catalog_name(name)
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a view or owns its files; drop or rename it.")

    def _point_at(self, name: str, storage: VersionedTable) -> DataFrame:
        table_schema = storage.read().schema
        location = f"{storage.folder}/{LOAD_NUMBER_COLUMN}=0"
        self._create_schema(name)
        catalog = self.spark.catalog
        name = self.catalog_name(name)
        if not catalog.tableExists(name):
            catalog.createTable(name, location, "parquet", table_schema)
        elif self.spark.table(name).schema == table_schema:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_literal(location)}")
        else:
            self.spark.sql(f"DROP TABLE {name}")
            catalog.createTable(name, location, "parquet", table_schema)
        return self.spark.table(name)

    def _create_schema(self, name: str) -> None:
        schema, _ = _split(name)
        location = sql_literal(f"{self.root}/{schema}")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{schema} LOCATION {location}"
        )


def export_to_database(
    df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None
) -> None:
    """Overwrite a table in an external database over JDBC, inserting from all executors.

    ``options`` are passed to Spark's JDBC writer, e.g. credentials or ``numPartitions`` to limit
    the number of connections. The database schema must already exist.
    """
    properties = {"batchsize": str(JDBC_BATCH_ROWS), **(options or {})}
    df.write.jdbc(url, table, mode="overwrite", properties=properties)


def _split(name: str) -> tuple[str, str]:
    match = _QUALIFIED_NAME.fullmatch(name)
    if match is None:
        raise ValueError(f"Expected a name of the form schema.table, not {name!r}")
    return match[1], match[2]
