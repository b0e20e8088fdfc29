"""Models pooled across all economies, trained on earlier years and used to score later ones.

When the target is a year ahead, training ends a year before scoring starts to prevent
target leakage from the scoring period.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    last_day,
    log,
    trunc,
    when,
    zeroifnull,
)

from macroloom.functions.calendar import month_number
from macroloom.functions.numbers import clamp, finite_or_null, positive
from macroloom.operators.learning import (
    linear_prediction,
    logistic_probability,
    with_prediction,
)
from macroloom.operators.monthly import (
    indicator_panel,
    lag_months,
    yearly_change,
    yearly_ratio,
)
from macroloom.operators.periods import with_next_recession
from macroloom.plans.revisions.features import with_loan_features
from macroloom.session import checkpointed
from macroloom.sources.inputs import InputReader

RECESSION_FEATURES = ["yield_spread_10y2y", "fed_funds_rate", "unemployment_change"]
OUTPUT_FEATURES = ["payroll_growth", "unemployment_change"]
HOUSE_PRICE_FEATURES = ["growth", "fed_funds_rate", "unemployment_change"]

# The valid range of each loan feature. Out-of-range values are data errors and are clamped.
LOAN_FEATURE_RANGES = {
    "debt_to_income": (0.0, 1.0),
    "unemployment_rate": (0.0, 20.0),
    "fed_funds_rate": (0.0, 20.0),
}


def build_recession_examples(
    raw: DataFrame, registry: DataFrame, recessions: DataFrame
) -> DataFrame:
    """Return months with all ``RECESSION_FEATURES``; label 1 if a recession began within a year."""
    panel = (
        indicator_panel(
            raw, registry, "yield_spread_10y2y", "fed_funds_rate", "unemployment_rate"
        )
        .withColumn("unemployment_change", yearly_change("unemployment_rate"))
        .dropna(subset=RECESSION_FEATURES)
    )
    within_year = month_number("recession_start") - col("month_number") <= 12
    return with_next_recession(panel, recessions, last_day("month")).select(
        "economy_id",
        "month",
        when(within_year, 1).otherwise(0).alias("label"),
        *RECESSION_FEATURES,
    )


def build_output_examples(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Return quarters with both ``OUTPUT_FEATURES``, plus real GDP growth in percent if known."""

    def avg_if_complete(name: str) -> Column:
        return when(count(name) == 3, avg(name)).alias(name)

    def log_growth(name: str) -> Column:
        return 100 * log(positive(name) / positive(lag_months(name, 3)))

    unemployment_change = col("unemployment_rate") - lag_months("unemployment_rate", 3)
    return (
        indicator_panel(
            raw, registry, "real_gdp", "nonfarm_payrolls", "unemployment_rate"
        )
        .groupBy("economy_id", trunc("month", "quarter").alias("quarter_start"))
        .agg(
            avg("real_gdp").alias("real_gdp"),
            avg_if_complete("nonfarm_payrolls"),
            avg_if_complete("unemployment_rate"),
        )
        .withColumn("month_number", month_number("quarter_start"))
        .select(
            "economy_id",
            "quarter_start",
            log_growth("real_gdp").alias("actual_growth"),
            log_growth("nonfarm_payrolls").alias("payroll_growth"),
            unemployment_change.alias("unemployment_change"),
        )
        .dropna(subset=OUTPUT_FEATURES)
    )


def build_house_price_examples(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Return months with all ``HOUSE_PRICE_FEATURES``, plus the next year's growth if known."""
    return (
        indicator_panel(
            raw, registry, "house_price_index", "fed_funds_rate", "unemployment_rate"
        )
        .withColumn("growth", 100 * log(yearly_ratio("house_price_index")))
        .withColumn("unemployment_change", yearly_change("unemployment_rate"))
        .withColumn("actual_growth", lag_months("growth", -12))
        .dropna(subset=HOUSE_PRICE_FEATURES)
        .select("economy_id", "month", "actual_growth", *HOUSE_PRICE_FEATURES)
    )


def predict_growth(
    examples: DataFrame,
    features: list[str],
    training_filter: Column,
    scoring_filter: Column,
) -> DataFrame:
    """Fit ``actual_growth`` by least squares and add ``predicted_growth`` to the scoring rows."""
    examples = checkpointed(examples)
    training = examples.filter(training_filter & col("actual_growth").isNotNull())
    prediction = linear_prediction(training, "actual_growth", features)
    scored = with_prediction(
        examples.filter(scoring_filter), "predicted_growth", prediction
    )
    return scored.drop(*features)


def predict_defaults(loans: DataFrame, score_from: date) -> DataFrame:
    """Predict the default probability of each loan originated on or after ``score_from``.

    ``loans`` must include the feature columns. The model is trained on earlier loans with a known
    outcome, and missing features are imputed with their training set means.
    """
    features = list(LOAN_FEATURE_RANGES)
    clamped = (
        clamp(finite_or_null(name), low, high).alias(name)
        for name, (low, high) in LOAN_FEATURE_RANGES.items()
    )
    examples = checkpointed(
        loans.select("loan_id", "originated_on", "defaulted", *clamped)
    )
    originated_on = col("originated_on")
    training = examples.filter(
        (originated_on < score_from) & col("defaulted").isin(0, 1)
    )
    means = training.agg(*(zeroifnull(avg(name)).alias(name) for name in features))
    fill_values = means.first().asDict()
    probability = logistic_probability(
        training.fillna(fill_values), "defaulted", features
    )
    scoring = examples.filter(originated_on >= score_from).fillna(fill_values)
    return with_prediction(scoring, "probability", probability).drop(
        "originated_on", *features
    )


def recession_probability(
    spark: SparkSession, data_dir: str, first_year: int = 2019, last_year: int = 2023
) -> DataFrame:
    """Predict the probability that a recession begins within a year, per economy and month."""
    inputs = InputReader(spark, data_dir)
    examples = checkpointed(
        build_recession_examples(inputs.raw, inputs.registry, inputs.recessions)
    )
    year = F.year("month")
    training = examples.filter(year < first_year - 1)
    probability = logistic_probability(training, "label", RECESSION_FEATURES)
    scoring = examples.filter(year.between(first_year, last_year))
    return with_prediction(scoring, "probability", probability).drop(
        *RECESSION_FEATURES
    )


def gdp_nowcast(
    spark: SparkSession, data_dir: str, first_year: int = 2019
) -> DataFrame:
    """Nowcast quarterly real GDP growth from labor market data, before GDP is published."""
    inputs = InputReader(spark, data_dir)
    examples = build_output_examples(inputs.raw, inputs.registry)
    year = F.year("quarter_start")
    return predict_growth(
        examples, OUTPUT_FEATURES, year < first_year, year >= first_year
    )


def house_price_forecast(
    spark: SparkSession, data_dir: str, first_year: int = 2019
) -> DataFrame:
    """Forecast house price growth a year ahead from momentum, interest rates and unemployment."""
    inputs = InputReader(spark, data_dir)
    examples = build_house_price_examples(inputs.raw, inputs.registry)
    year = F.year("month")
    return predict_growth(
        examples, HOUSE_PRICE_FEATURES, year < first_year - 1, year >= first_year
    )


def loan_default_model(
    spark: SparkSession, data_dir: str, score_from: date = date(2020, 1, 1)
) -> DataFrame:
    """Score loan default risk from debt-to-income and point-in-time macroeconomic features."""
    inputs = InputReader(spark, data_dir)
    rates = ["unemployment_rate", "fed_funds_rate"]
    loans = inputs.loans.filter("originated_on IS NOT NULL")
    enriched_loans = with_loan_features(loans, inputs.raw, inputs.registry, rates)
    return predict_defaults(enriched_loans, score_from)
