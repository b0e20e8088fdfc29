"""Point-in-time correct model features, with no leakage from later releases or revisions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    expr,
    greatest,
    last_day,
    least,
    lit,
    max_by,
)

from macroloom.functions.calendar import month_number, month_number_of, month_start
from macroloom.functions.numbers import growth_rate, positive
from macroloom.operators.point_in_time import (
    explode_range,
    headline_spans,
    with_headline_values,
)
from macroloom.operators.registry import (
    aggregate_selected_series,
    when_indicator,
    owners,
)
from macroloom.operators.vintages import vintage_end_date, vintages
from macroloom.session import resolve_output_dir
from macroloom.sources.inputs import InputReader
from macroloom.sources.tables import VersionedTable

MONTH_END_FEATURES = (
    "unemployment_rate",
    "nonfarm_payrolls",
    "cpi",
    "fed_funds_rate",
    "treasury_10y",
)

# Maps each indicator joined to loans to the name of its observation date column.
LOAN_FEATURES = {
    "unemployment_rate": "unemployment_date",
    "fed_funds_rate": "fed_funds_date",
    "treasury_10y": "treasury_date",
}

FEATURE_FOLDER = "month_end_features"


def build_month_end_features(
    raw: DataFrame, registry: DataFrame, first: date, last: date
) -> DataFrame:
    """Return each economy's headline values as of each month end from ``first`` to ``last``.

    Every registered economy has a row for every month, with nulls where nothing was published yet.
    ``cpi_yoy`` compares the headline CPI with the prior-year value as known at the same month end.
    """
    series = owners(registry, *MONTH_END_FEATURES)
    # Add an unbounded span per economy to guarantee it a row for every month.
    spans = (
        headline_spans(aggregate_selected_series(vintages, raw, series))
        .join(series, "series_id")
        .unionByName(registry.select("economy_id").distinct(), allowMissingColumns=True)
    )
    covered_months = explode_range(
        greatest(month_number("valid_from"), lit(month_number_of(first))),
        least(month_number("date_add(valid_to, 1)") - 1, lit(month_number_of(last))),
    )
    date_cols = {name: when_indicator(name, "date") for name in MONTH_END_FEATURES}
    headlines = (
        spans.withColumn("month_number", covered_months)
        .groupBy("economy_id", "month_number")
        .agg(
            *(
                max_by("value", date_col).alias(name)
                for name, date_col in date_cols.items()
            ),
            F.max(date_cols["unemployment_rate"]).alias("unemployment_date"),
            add_months(F.max(date_cols["cpi"]), -12).alias("base_date"),
        )
        .withColumn("as_of", last_day(month_start("month_number")))
    )
    cpi_vintages = aggregate_selected_series(
        vintages, raw, owners(registry, "cpi"), "economy_id"
    )
    join_condition = expr(
        """base.economy_id = headline.economy_id AND base.date = base_date
           AND as_of BETWEEN realtime_start AND coalesce(valid_to, as_of)"""
    )
    return (
        headlines.alias("headline")
        .join(
            cpi_vintages.withColumn("valid_to", vintage_end_date()).alias("base"),
            join_condition,
            "left",
        )
        .select(
            "headline.economy_id",
            "as_of",
            "unemployment_rate",
            "unemployment_date",
            "nonfarm_payrolls",
            "cpi",
            growth_rate("cpi", positive("base.value")).alias("cpi_yoy"),
            "fed_funds_rate",
            "treasury_10y",
        )
    )


def with_loan_features(
    loans: DataFrame,
    raw: DataFrame,
    registry: DataFrame,
    indicators: Sequence[str] = tuple(LOAN_FEATURES),
) -> DataFrame:
    """Add the economy's headline values and dates to each loan as of the day before origination."""
    series = owners(registry, *indicators)
    spans = headline_spans(aggregate_selected_series(vintages, raw, series)).join(
        series, "series_id"
    )
    enriched_loans = with_headline_values(
        loans, spans, date_sub("originated_on", 1), indicators
    )
    feature_exprs = []
    for name in indicators:
        date_col = LOAN_FEATURES.get(name, f"{name}_date")
        feature_exprs += [f"{name}.value AS {name}", f"{name}.date AS {date_col}"]
    return enriched_loans.selectExpr(*loans.columns, *feature_exprs)


def get_feature_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    partition_exprs = {"year": "year(as_of)"}
    return VersionedTable(
        spark, f"{output_dir}/{FEATURE_FOLDER}", partitions=partition_exprs
    )


def read_features(spark: SparkSession, output_dir: str, as_of: date) -> DataFrame:
    """Read the stored features for one month end, scanning only that year's partition."""
    table = get_feature_table(spark, output_dir)
    year_partition = table.history().filter(col("year") == as_of.year)
    return table.current(year_partition).filter(col("as_of") == as_of)


def feature_store_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = date(2001, 1, 31),
    last: date = date(2024, 12, 31),
) -> DataFrame:
    """Write point-in-time features for every economy and month end to the feature table."""
    inputs = InputReader(spark, data_dir)
    table = get_feature_table(spark, resolve_output_dir(spark, output_dir))
    table.replace(build_month_end_features(inputs.raw, inputs.registry, first, last))
    return table.read()


def loan_macro_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each loan with the unemployment and interest rates published before origination."""
    inputs = InputReader(spark, data_dir)
    loans = inputs.loans.select("loan_id", "economy_id", "originated_on")
    return with_loan_features(loans, inputs.raw, inputs.registry)
