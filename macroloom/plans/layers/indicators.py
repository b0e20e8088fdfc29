"""Pivot each economy's key series into a wide table with one row per month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from macroloom.functions.numbers import round_float_noise
from macroloom.operators.registry import filter_by_indicators
from macroloom.plans.layers.cleaning import clean
from macroloom.plans.layers.staging import stage
from macroloom.session import repartition_by_input_size
from macroloom.sources.inputs import InputReader

LEVEL = "value"
YEARLY_CHANGE = "value_yoy_pct_change"
YIELD = "yield"

# Maps each output column to its source category, indicator and staged column.
INDICATOR_COLUMNS = {
    "unemployment_rate": ("labor", "unemployment_rate", LEVEL),
    "nonfarm_payrolls": ("labor", "nonfarm_payrolls", LEVEL),
    "job_openings": ("labor", "job_openings", LEVEL),
    "unemployment_yoy": ("labor", "unemployment_rate", YEARLY_CHANGE),
    "cpi": ("inflation", "cpi", LEVEL),
    "pce": ("inflation", "pce", LEVEL),
    "core_cpi": ("inflation", "core_cpi", LEVEL),
    "cpi_yoy": ("inflation", "cpi", YEARLY_CHANGE),
    "pce_yoy": ("inflation", "pce", YEARLY_CHANGE),
    "fed_funds_rate": ("monetary", "fed_funds_rate", LEVEL),
    "m2_money_supply": ("monetary", "m2_money_supply", LEVEL),
    "m2_yoy_growth": ("monetary", "m2_money_supply", YEARLY_CHANGE),
    "treasury_10y_avg": (YIELD, "treasury_10y", LEVEL),
    "treasury_2y_avg": (YIELD, "treasury_2y", LEVEL),
    "yield_spread_10y2y_avg": (YIELD, "yield_spread_10y2y", LEVEL),
}
CATEGORIES = tuple(
    dict.fromkeys(category for category, _, _ in INDICATOR_COLUMNS.values())
)


def align_indicators(
    staged: DataFrame,
    registry: DataFrame,
    keep_anomalies: bool = False,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Return the ``INDICATOR_COLUMNS``, real rate and inversion flag for each economy and date.

    Yields are averaged by month; all other values keep their date. Gap rows are excluded, and
    so are anomalies, real shocks included, unless ``keep_anomalies`` is set. A single conditional
    aggregation covers all four categories, which avoids joins on date. ``apart`` lists extra
    grouping keys. The result is partitioned by economy, each of which has only a few series, so
    windows over an economy need no further shuffle.
    """
    usable = staged.filter(f"NOT is_gap AND category IN {CATEGORIES}")
    if not keep_anomalies:
        usable = usable.filter("NOT is_anomaly")
    row_date = (
        f"if(category = '{YIELD}', trunc(observation_date, 'month'), observation_date)"
    )
    enriched = usable.join(
        registry.select("series_id", "economy_id", "indicator"), "series_id"
    )
    return (
        repartition_by_input_size(enriched, "economy_id")
        .groupBy("economy_id", *apart, expr(f"{row_date} AS observation_date"))
        .agg(
            *(
                _aggregate_indicator(name, *source)
                for name, source in INDICATOR_COLUMNS.items()
            )
        )
        .selectExpr(
            "*",
            "(yield_spread_10y2y_avg < 0) IS TRUE AS yield_curve_inverted",
            "fed_funds_rate - 100 * cpi_yoy AS real_fed_funds_rate",
        )
    )


def build_indicators_from_archive(
    raw: DataFrame, registry: DataFrame, *indicators: str
) -> DataFrame:
    """Clean, stage and align in one plan. If ``indicators`` are given, process only those."""
    series = filter_by_indicators(registry, *indicators) if indicators else None
    return align_indicators(stage(clean(raw, series)), registry)


def macro_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide table of labor, inflation, monetary and yield metrics per economy and month."""
    inputs = InputReader(spark, data_dir)
    return build_indicators_from_archive(inputs.raw, inputs.registry)


def _aggregate_indicator(
    name: str, category: str, indicator: str, column: str
) -> Column:
    values = (
        f"if(indicator = '{indicator}' AND category = '{category}', {column}, NULL)"
    )
    agg_expr = (
        round_float_noise(f"avg({values})")
        if category == YIELD
        else expr(f"max({values})")
    )
    return agg_expr.alias(name)
