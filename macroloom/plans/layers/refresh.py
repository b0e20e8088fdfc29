"""Run all layers from landed responses to the mart, each reading the previous layer's output."""

from __future__ import annotations

import json
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macroloom.plans.ingestion.provider import ingest_observations
from macroloom.plans.layers.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_raw_folder,
)
from macroloom.plans.layers.dashboard import MART_TABLE, build_mart, publish_mart
from macroloom.plans.layers.indicators import align_indicators
from macroloom.plans.layers.staging import load_cleaned, publish_staging
from macroloom.sources.files import HadoopFileSystem
from macroloom.sources.inputs import InputReader
from macroloom.sources.responses import DEFAULT_START
from macroloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LAYERS = ("ingest", "clean", "load", "stage", "mart")


class RefreshPipeline:
    """Refresh the layers in one output directory. Each layer method returns its persisted output.

    A completed layer writes a marker file with its row count to ``_refreshes/<number>/``. A run
    with missing markers was interrupted and resumes at the first layer without one.
    """

    def __init__(
        self,
        inputs: InputReader,
        output_dir: str | None,
        start: date = DEFAULT_START,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        self.inputs = inputs
        self.spark = inputs.spark
        self.start = start
        self.rules = rules
        self.warehouse = Warehouse.in_output(self.spark, output_dir)
        self.folder = self.warehouse.output_dir
        self._files = HadoopFileSystem(self.spark, self.folder)

    def ingest(self) -> DataFrame:
        return ingest_observations(
            self.spark, self.inputs.folder, self.folder, self.start
        )

    def clean(self) -> DataFrame:
        return clean_raw_folder(
            self.spark, f"{self.folder}/raw", self.folder, self.rules
        )

    def load(self) -> DataFrame:
        return load_cleaned(self.warehouse, f"{self.folder}/cleaned")

    def stage(self) -> DataFrame:
        return publish_staging(self.warehouse)

    def mart(self) -> DataFrame:
        indicators = align_indicators(self.stage(), self.inputs.registry)
        return publish_mart(
            self.warehouse, build_mart(indicators, self.inputs.recessions)
        )

    def run_layer(self, layer: str) -> DataFrame:
        """Run a single layer from ``LAYERS``."""
        if layer not in LAYERS:
            raise ValueError(
                f"Unknown layer {layer!r}; choose from {', '.join(LAYERS)}"
            )
        return getattr(self, layer)()

    def run(self) -> dict[str, int]:
        """Resume an interrupted refresh or start a new one, and return row counts by layer."""
        marker_dir = self._open_refresh()
        row_counts = {}
        for layer in LAYERS:
            marker = f"{marker_dir}/{layer}.json"
            if not self._files.exists(marker):
                self._files.publish_text(
                    marker, json.dumps({"rows": self.run_layer(layer).count()})
                )
            row_counts[layer] = json.loads(self._files.read_text(marker))["rows"]
            logger.info("Layer %s holds %d rows", layer, row_counts[layer])
        return row_counts

    def _open_refresh(self) -> str:
        root = f"{self.folder}/_refreshes"
        run_number = max(map(int, self._files.names(root)), default=1)
        if self._files.exists(f"{root}/{run_number}/{LAYERS[-1]}.json"):
            run_number += 1
        return f"{root}/{run_number}"


def refresh_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    layer: str,
    start: date = DEFAULT_START,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Run a single layer of the refresh: ingest, clean, load, stage or mart."""
    return RefreshPipeline(
        InputReader(spark, data_dir), output_dir, start, rules
    ).run_layer(layer)


def refresh_all_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = DEFAULT_START,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Run all layers from landed responses to the dashboard mart, resuming if interrupted."""
    pipeline = RefreshPipeline(InputReader(spark, data_dir), output_dir, start, rules)
    pipeline.run()
    return pipeline.warehouse.table(MART_TABLE).drop("loaded_at")
