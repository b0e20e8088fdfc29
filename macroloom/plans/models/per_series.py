"""Small per-series and per-economy models, all fitted in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from macroloom.functions.calendar import month_start
from macroloom.functions.numbers import has_variance
from macroloom.operators.monthly import (
    indicator_panel,
    collect_monthly_history,
    monthly_values,
    lag_months,
    yearly_ratio,
)
from macroloom.operators.registry import filter_by_frequencies, filter_by_indicators
from macroloom.operators.regression import fit_least_squares
from macroloom.operators.trends import with_holt_state
from macroloom.sources.inputs import InputReader

HORIZON = 12
MIN_FIT_MONTHS = 36

AUTOREGRESSIVE_INDICATORS = ("unemployment_rate", "nonfarm_payrolls", "cpi")
LAGS = (1, 2, 3)


def extrapolate(monthly: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast each series with Holt's linear trend method, returning one row per month ahead."""
    histories = monthly.groupBy("series_id").agg(
        collect_monthly_history("value").alias("history")
    )
    return (
        with_holt_state(histories)
        .withColumn("horizon", explode(sequence(lit(1), lit(horizon))))
        .select(
            "series_id",
            "horizon",
            month_start("month_number + horizon").alias("month"),
            expr("level + horizon * slope AS forecast"),
            "rmse",
        )
    )


def backtest(monthly: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Hold out the last ``horizon`` months of each series and forecast them from earlier months.

    ``skill`` is the relative reduction in mean absolute error over a naive forecast that
    repeats the last known value; it is negative when smoothing performs worse.
    """
    last_month = F.max("month_number").over(Window.partitionBy("series_id"))
    flagged = monthly.withColumn("held_out", col("month_number") > last_month - horizon)
    observation = struct("month_number", "value")
    histories = flagged.groupBy("series_id").agg(
        sort_array(collect_list(when(~col("held_out"), observation))).alias("history"),
        collect_list(when(col("held_out"), observation)).alias("actuals"),
    )

    def mae_sql(forecast: str) -> str:
        total = f"aggregate(actuals, 0D, (total, actual) -> total + abs({forecast} - actual.value))"
        return f"{total} / size(actuals)"

    return (
        with_holt_state(histories)
        .selectExpr(
            "series_id",
            "size(actuals) AS n_months",
            f"{mae_sql('level + (actual.month_number - month_number) * slope')} AS mean_error",
            f"{mae_sql('element_at(history, -1).value')} AS naive_error",
        )
        .withColumn("skill", 1 - try_divide("mean_error", "naive_error"))
    )


def fit_autoregressions(monthly: DataFrame) -> DataFrame:
    """Fit an AR(3) model to each series' monthly changes and forecast one year ahead.

    The forecast origin is the last month with a change and all three lags. Series with too few
    such months or without a unique fit, such as a straight line, are excluded.
    """
    lag_columns = {f"lag{lag}": lag_months("change", lag, "series_id") for lag in LAGS}
    changes = monthly.withColumn(
        "change", col("value") - lag_months("value", 1, "series_id")
    ).withColumns(lag_columns)
    state_columns = ["value", "change", *list(lag_columns)[:-1]]
    fits = fit_least_squares(
        changes,
        ["series_id"],
        "change",
        list(lag_columns),
        origin_month=F.max("month"),
        **{name: max_by(name, "month") for name in state_columns},
    )

    def advance(state: Column, _: Column) -> Column:
        """Advance the state (the value, then its recent changes, newest first) by one month."""
        change = sum(
            (col(f"lag{lag}_coef") * state[lag] for lag in LAGS), col("intercept")
        )
        return array(state[0] + change, change, *(state[lag] for lag in LAGS[:-1]))

    end_state = aggregate(
        sequence(lit(1), lit(HORIZON)), array(*state_columns), advance
    )
    return fits.filter(col("n_rows") >= MIN_FIT_MONTHS).select(
        "series_id",
        col("n_rows").alias("n_months"),
        "intercept",
        *(col(f"lag{lag}_coef").alias(f"coef_{lag}") for lag in LAGS),
        sqrt("residual_variance").alias("rmse"),
        "origin_month",
        end_state[0].alias("forecast_12m"),
    )


def fit_policy_rules(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Regress each economy's policy rate on year-over-year inflation (percent) and unemployment.

    ``last_gap`` is the latest residual, positive when the rate is above the fitted value.
    """
    rate = "fed_funds_rate"
    features = ["inflation", "unemployment"]
    panel = indicator_panel(
        raw, registry, rate, "cpi", "unemployment_rate"
    ).withColumns(
        {
            "inflation": 100 * (yearly_ratio("cpi") - 1),
            "unemployment": col("unemployment_rate"),
        }
    )
    fits = fit_least_squares(
        panel,
        ["economy_id"],
        rate,
        features,
        rate_varies=has_variance(rate),
        last_month=F.max("month"),
        **{name: max_by(name, "month") for name in (rate, *features)},
    )
    predicted = sum(
        (col(f"{name}_coef") * col(name) for name in features), col("intercept")
    )
    return fits.filter(col("rate_varies") & (col("n_rows") >= MIN_FIT_MONTHS)).select(
        "economy_id",
        col("n_rows").alias("n_months"),
        "intercept",
        "inflation_coef",
        "unemployment_coef",
        (1 - col("residual_variance") / col("target_variance")).alias("r_squared"),
        "last_month",
        (col(rate) - predicted).alias("last_gap"),
    )


def smoothing_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Forecast every monthly series by exponential smoothing of its level and slope."""
    inputs = InputReader(spark, data_dir)
    monthly = monthly_values(inputs.raw, filter_by_frequencies(inputs.registry, "m"))
    return extrapolate(monthly, horizon)


def forecast_backtest(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Backtest each monthly series' smoothing forecast against a naive no-change baseline."""
    inputs = InputReader(spark, data_dir)
    return backtest(
        monthly_values(inputs.raw, filter_by_frequencies(inputs.registry, "m")), horizon
    )


def autoregressive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast unemployment, payrolls and prices a year ahead from their own recent changes."""
    inputs = InputReader(spark, data_dir)
    series = filter_by_indicators(inputs.registry, *AUTOREGRESSIVE_INDICATORS)
    return fit_autoregressions(monthly_values(inputs.raw, series))


def policy_rule_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each economy's policy rate rule and the latest deviation from it."""
    inputs = InputReader(spark, data_dir)
    return fit_policy_rules(inputs.raw, inputs.registry)
