"""The dashboard mart: key metrics per economy and month, with trend and cycle phase labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    current_timestamp,
    dayofmonth,
    expr,
    lag,
    struct,
    when,
)

from macroloom.functions.calendar import month_number, utc_midnight
from macroloom.functions.numbers import finite_or_null, to_decimal
from macroloom.operators.periods import tag_recessions
from macroloom.operators.vintages import (
    OBSERVATION_KEY,
    VINTAGE_ORDER,
    repartition_by_series,
)
from macroloom.plans.layers.cleaning import clean, clean_latest
from macroloom.plans.layers.indicators import (
    align_indicators,
    build_indicators_from_archive,
)
from macroloom.plans.layers.staging import stage
from macroloom.session import repartition_by_input_size
from macroloom.sources.inputs import InputReader
from macroloom.sources.warehouse import Warehouse

MART_TABLE = "marts.economic_dashboard"
MART_KEY = ["economy_id", "observation_date"]

MART_COLUMNS = (
    *MART_KEY,
    "observation_year",
    "observation_month",
    "year_month",
    "in_recession",
    "recession_name",
    "business_cycle_phase",
    "unemployment_rate",
    "unemployment_3m_avg",
    "labor_market_trend",
    "unemployment_rate_1y_ago",
    "unemployment_yoy_delta",
    "nonfarm_payrolls",
    "job_openings",
    "fed_funds_rate",
    "fed_funds_rate_1y_ago",
    "fed_funds_yoy_delta",
    "real_fed_funds_rate",
    "m2_money_supply",
    "m2_yoy_pct",
    "cpi",
    "core_cpi",
    "pce",
    "cpi_yoy_pct",
    "pce_yoy_pct",
    "inflation_3m_avg",
    "inflation_trend",
    "treasury_10y_avg",
    "treasury_2y_avg",
    "yield_spread_10y2y",
    "yield_curve_inverted",
)

# Business cycle phase thresholds: unemployment in percent, inflation as a fraction.
LOW_UNEMPLOYMENT = 4.5
EXPANSION_INFLATION = 0.015
INFLATION_TARGET = 0.02

TREND_ROWS = 3
YEAR_ROWS = 12
SPREAD_DECIMALS = 3

# Restatements of these columns are reported to downstream consumers.
TRACKED_COLUMNS = (
    "business_cycle_phase",
    "cpi_yoy_pct",
    "fed_funds_rate",
    "inflation_trend",
    "labor_market_trend",
    "nonfarm_payrolls",
    "unemployment_rate",
    "yield_curve_inverted",
    "yield_spread_10y2y",
)


def cycle_phase_sql() -> str:
    """Return SQL that classifies the business cycle phase. Null conditions count as false."""
    low_unemployment = f"unemployment_rate < {LOW_UNEMPLOYMENT}"
    prices_rising = f"cpi_yoy > {EXPANSION_INFLATION}"
    positive_spread = "yield_spread_10y2y_avg > 0"
    phases = {
        "Recession": "in_recession",
        "Expansion": f"{low_unemployment} AND {prices_rising} AND {positive_spread}",
        "Slowdown": f"NOT {low_unemployment} AND cpi_yoy < {INFLATION_TARGET}",
    }
    return _case_when_sql(phases, "Uncertain")


def trend_label_sql(column: str, falling: str, rising: str) -> str:
    """Return SQL labeling the trend from ``<column>_before``; ``Stable`` if equal or null."""
    conditions = {
        falling: f"{column} < {column}_before",
        rising: f"{column} > {column}_before",
    }
    return _case_when_sql(conditions, "Stable")


def lagged_value(column: str, steps: int, by_calendar: bool = False) -> Column:
    """Lag ``column`` within each economy by ``steps`` rows, or months if ``by_calendar`` is set.

    If a month is missing, a row-based lag reaches further back; a calendar lag returns null.
    """
    if by_calendar:
        return F.max(column).over(_month_range_window(steps, steps))
    return lag(column, steps).over(_economy_row_window())


def rolling_mean(column: str, steps: int, by_calendar: bool = False) -> Column:
    """Average ``column`` within each economy over the last ``steps`` rows or months.

    The window includes the current row, and nulls are ignored.
    """
    row_window = _economy_row_window().rowsBetween(1 - steps, 0)
    return avg(column).over(
        _month_range_window(steps - 1, 0) if by_calendar else row_window
    )


def build_mart(
    indicators: DataFrame, recessions: DataFrame, by_calendar: bool = False
) -> DataFrame:
    """Add recession tags, the cycle phase, trends and year-over-year changes to aligned indicators.

    The ``_pct`` columns are percentages, but ``inflation_3m_avg`` is a fraction.
    """
    window_columns = {
        "unemployment_3m_avg": rolling_mean(
            "unemployment_rate", TREND_ROWS, by_calendar
        ),
        "inflation_3m_avg": rolling_mean("cpi_yoy", TREND_ROWS, by_calendar),
        "unemployment_rate_before": lagged_value(
            "unemployment_rate", TREND_ROWS, by_calendar
        ),
        "cpi_yoy_before": lagged_value("cpi_yoy", TREND_ROWS, by_calendar),
        "unemployment_rate_1y_ago": lagged_value(
            "unemployment_rate", YEAR_ROWS, by_calendar
        ),
        "fed_funds_rate_1y_ago": lagged_value("fed_funds_rate", YEAR_ROWS, by_calendar),
    }
    decimal_columns = {
        "unemployment_yoy_delta": to_decimal(
            "unemployment_rate - unemployment_rate_1y_ago", 2
        ),
        "fed_funds_yoy_delta": to_decimal("fed_funds_rate - fed_funds_rate_1y_ago", 2),
        "m2_yoy_pct": to_decimal("100 * m2_yoy_growth", 2),
        "cpi_yoy_pct": to_decimal("100 * cpi_yoy", 2),
        "pce_yoy_pct": to_decimal("100 * pce_yoy", 2),
        "yield_spread_10y2y": to_decimal("yield_spread_10y2y_avg", SPREAD_DECIMALS),
    }
    labels = {
        "observation_year": "year(observation_date)",
        "observation_month": "month(observation_date)",
        "year_month": "date_format(observation_date, 'yyyy-MM')",
        "business_cycle_phase": cycle_phase_sql(),
        "labor_market_trend": trend_label_sql(
            "unemployment_rate", "Improving", "Deteriorating"
        ),
        "inflation_trend": trend_label_sql("cpi_yoy", "Decelerating", "Accelerating"),
    }
    return (
        tag_recessions(
            indicators.withColumns(window_columns), recessions, "observation_date"
        )
        .withColumns(
            decimal_columns | {name: expr(sql) for name, sql in labels.items()}
        )
        .selectExpr(*MART_COLUMNS)
    )


def build_mart_from_archive(inputs: InputReader) -> DataFrame:
    """Build staging, indicators and the mart from the raw archive in one query plan."""
    return build_mart(
        build_indicators_from_archive(inputs.raw, inputs.registry), inputs.recessions
    )


def build_old_and_new_marts(inputs: InputReader, since: date) -> DataFrame:
    """Build one mart from the loads before ``since``, flagged ``is_old``, and one from all loads.

    One aggregation finds each date's latest row for both, and both versions of a series are cleaned
    in the same task. The old versions are treated as extra economies, so the marts share one plan.
    """
    raw = inputs.raw.withColumn("was_loaded", col("fetched_at") < utc_midnight(since))
    raw = repartition_by_series(raw, "was_loaded")
    row = struct(*VINTAGE_ORDER, "realtime_end", "category", "frequency")
    old_row = when(col("was_loaded"), row)
    by_date = raw.withColumn("value", finite_or_null("value")).groupBy(*OBSERVATION_KEY)
    latest = by_date.agg(F.max(old_row).alias("old"), F.max(row).alias("new"))

    def explode_versions(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "explode(array(true, false)) AS is_old")

    def add_version_to_key(df: DataFrame) -> DataFrame:
        return df.withColumn("economy_id", struct("economy_id", "is_old")).drop(
            "is_old"
        )

    versions = (
        explode_versions(latest)
        .withColumn("row", expr("if(is_old, old, new)"))
        .dropna(subset="row")
    )
    cleaned = clean_latest(
        versions.select(*OBSERVATION_KEY, "is_old", "row.*"), apart=["is_old"]
    )
    indicators = align_indicators(
        stage(cleaned, "is_old"), inputs.registry, apart=["is_old"]
    )
    marts = build_mart(
        add_version_to_key(indicators),
        add_version_to_key(explode_versions(inputs.recessions)),
    )
    return marts.selectExpr("economy_id.*", "* EXCEPT (economy_id)")


def publish_mart(warehouse: Warehouse, mart: DataFrame) -> DataFrame:
    """Overwrite the stored mart, adding a ``loaded_at`` timestamp, and read it back."""
    return warehouse.replace_table(
        MART_TABLE, mart.withColumn("loaded_at", current_timestamp())
    )


def get_or_create_mart(warehouse: Warehouse, inputs: InputReader) -> DataFrame:
    """Read the mart from the warehouse, building it first if it does not exist."""
    if warehouse.storage(MART_TABLE).exists():
        return warehouse.table(MART_TABLE)
    return publish_mart(warehouse, build_mart_from_archive(inputs))


def get_current_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Return the mart stored in ``output_dir`` for reporting, building it first if absent.

    Without an output folder nothing is stored, and only the columns in use are computed. Either
    way the result is partitioned by economy, with a bounded partition size.
    """
    inputs = InputReader(spark, data_dir)
    if output_dir is None:
        return build_mart_from_archive(inputs)
    stored = get_or_create_mart(Warehouse.in_output(spark, output_dir), inputs)
    return repartition_by_input_size(stored, "economy_id")


def compare_marts(marts: DataFrame) -> DataFrame:
    """Return the rows that were inserted, deleted or updated in any of the ``TRACKED_COLUMNS``."""

    def get_tracked_values(condition: Column) -> Column:
        return F.max(when(condition, struct(*TRACKED_COLUMNS)))

    change_type = _case_when_sql(
        {"inserted": "old IS NULL", "deleted": "new IS NULL"}, "updated"
    )
    changed_columns_sql = ", ".join(
        f"if(change_type = 'updated' AND NOT old.{name} <=> new.{name}, '{name}', NULL)"
        for name in TRACKED_COLUMNS
    )
    return (
        marts.groupBy(*MART_KEY)
        .agg(
            get_tracked_values(marts.is_old).alias("old"),
            get_tracked_values(~marts.is_old).alias("new"),
        )
        .filter("NOT old <=> new")
        .withColumn("change_type", expr(change_type))
        .selectExpr(
            *MART_KEY,
            "change_type",
            f"array_compact(array({changed_columns_sql})) AS changed_columns",
            "old.business_cycle_phase AS old_phase",
            "new.business_cycle_phase AS new_phase",
        )
    )


def economic_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by_calendar: bool = False,
    keep_anomalies: bool = False,
) -> DataFrame:
    """Build staging, indicators and the dashboard mart, and store the mart in the warehouse.

    ``by_calendar`` bases trends and year-ago values on calendar months instead of row offsets, and
    ``keep_anomalies`` includes values flagged as anomalies.
    """
    inputs = InputReader(spark, data_dir)
    indicators = align_indicators(
        stage(clean(inputs.raw)), inputs.registry, keep_anomalies
    )
    mart = build_mart(indicators, inputs.recessions, by_calendar)
    return publish_mart(Warehouse.in_output(spark, output_dir), mart).drop("loaded_at")


def dashboard_changes(
    spark: SparkSession, data_dir: str, since: date = date(2024, 1, 1)
) -> DataFrame:
    """Return the changes to the dashboard mart caused by loads on or after ``since``."""
    return compare_marts(build_old_and_new_marts(InputReader(spark, data_dir), since))


def _economy_row_window() -> WindowSpec:
    return Window.partitionBy("economy_id").orderBy("observation_date")


def _month_range_window(max_lag: int, min_lag: int) -> WindowSpec:
    """Return a per-economy range window from ``max_lag`` to ``min_lag`` months back.

    Using 32 slots per month puts the same day of an earlier month at a fixed offset.
    """
    day_index = month_number("observation_date") * 32 + dayofmonth("observation_date")
    window = Window.partitionBy("economy_id").orderBy(day_index)
    return window.rangeBetween(-32 * max_lag, -32 * min_lag)


def _case_when_sql(conditions: dict[str, str], otherwise: str) -> str:
    cases = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return f"CASE {cases} ELSE '{otherwise}' END"
