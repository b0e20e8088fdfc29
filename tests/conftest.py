"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from macroloom.session import build_session
from macroloom.sources.inputs import TABLE_SCHEMAS
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session tuned for tiny inputs, in a time zone that exposes any reliance on UTC."""
    spark_conf = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    with build_session(8, spark_conf) as session:
        session.sparkContext.setLogLevel("FATAL")
        yield session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the small, medium, edge-case and empty datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    sample_dir = Path(os.environ["TEST_DATA_DIR"])
    generated_dir = tmp_path_factory.mktemp("tables")
    edge_case_tables = generate_edge_case_tables()
    for name in TABLE_SCHEMAS:
        write_table(generated_dir / "awkward", name, edge_case_tables.get(name, []))
        write_table(generated_dir / "empty", name, [])
    return {
        "small": str(sample_dir / "sf0.001"),
        "medium": str(sample_dir / "sf0.01"),
        "awkward": str(generated_dir / "awkward"),
        "empty": str(generated_dir / "empty"),
    }
