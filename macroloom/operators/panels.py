"""Panel least squares regression with two-way (unit and period) fixed effects.

Assumes many units and few periods. Unit effects are removed by demeaning within each unit. That
leaves one normal equation per period, which Spark sums over all units. The system is solved
exactly, so an unbalanced panel needs no alternating projections.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, collect_list, count, expr, first

from macroloom.operators.regression import RANK_TOLERANCE
from macroloom.session import checkpointed


def two_way_slopes(df: DataFrame, model: str, unit: str, period: str) -> DataFrame:
    """Regress ``y`` on ``x`` with unit and period fixed effects, separately for each ``model``.

    Models and periods are low-cardinality integers, and a unit has at most one row for each pair.
    Returns ``n_examples``, ``n_units``, ``slope`` and its ``std_error``, clustered by unit. Models
    in which ``x`` is collinear with the fixed effects are dropped.
    """
    unit_window = Window.partitionBy(unit, model)

    def demean(column: Column) -> Column:
        return column - avg(column).over(unit_window)

    columns = {"size": df.x * df.x, "x": demean(df.x), "y": demean(df.y)}
    df = checkpointed(df.withColumns(columns))
    # Safe to broadcast: there is one row per model and period, regardless of the number of units.
    effects_df = broadcast(_period_effects(df, model, unit, period))
    residual_cols = {name: demean(col(name) - col(f"{name}_effect")) for name in "xy"}
    agg_exprs = (
        "count(*) AS n",
        "sum(size) AS size",
        "sum(x * x) AS xx",
        "sum(x * y) AS xy",
    )
    by_unit = (
        df.join(effects_df, [model, period])
        .withColumns(residual_cols)
        .groupBy(unit, model)
    )
    by_unit = checkpointed(by_unit.agg(*map(expr, agg_exprs)))

    slope = expr(f"if(sum(xx) > {RANK_TOLERANCE} * sum(size), sum(xy) / sum(xx), NULL)")
    slopes_df = by_unit.groupBy(model).agg(slope.alias("slope")).dropna()
    return (
        by_unit.join(broadcast(slopes_df), model)
        .groupBy(model)
        .agg(
            F.sum("n").alias("n_examples"),
            count("*").alias("n_units"),
            first("slope").alias("slope"),
            expr("sqrt(sum(pow(xy - slope * xx, 2))) / sum(xx)").alias("std_error"),
        )
    )


def _period_effects(
    demeaned_df: DataFrame, model: str, unit: str, period: str
) -> DataFrame:
    """Estimate each period's ``x_effect`` and ``y_effect`` from values demeaned by unit."""
    unit_periods_df = (
        demeaned_df.groupBy(unit, model).agg(collect_list(period)).drop(unit)
    )
    entries_df = unit_periods_df.mapInArrow(
        _normal_matrix, "model int, row int, column int, weight double"
    )
    weights_pdf = (
        entries_df.groupBy("model", "row", "column")
        .agg(F.sum("weight").alias("weight"))
        .toPandas()
    )
    totals_pdf = (
        demeaned_df.groupBy(model, period).agg(F.sum("x"), F.sum("y")).toPandas()
    )
    effects = []
    for model_id, model_pdf in totals_pdf.sort_values(period).groupby(model):
        matrix = weights_pdf[weights_pdf.model == model_id].pivot(
            index="row", columns="column", values="weight"
        )
        solution = np.linalg.lstsq(
            matrix.fillna(0), model_pdf.iloc[:, 2:], rcond=RANK_TOLERANCE
        )[0]
        effects += zip(
            model_pdf[model].tolist(),
            model_pdf[period].tolist(),
            *solution.T.tolist(),
            strict=True,
        )
    schema = f"{model} int, {period} int, x_effect double, y_effect double"
    return demeaned_df.sparkSession.createDataFrame(effects, schema)


def _normal_matrix(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the sum of the units' demeaning matrices per batch and model, in coordinate format."""
    for batch in batches:
        models, unit_periods = batch.columns
        for model in models.unique():
            model_periods = unit_periods.filter(pc.equal(models, model))
            periods, period_indices = np.unique(
                model_periods.flatten().to_numpy(), return_inverse=True
            )
            incidence = np.zeros((len(model_periods), len(periods)))
            incidence[
                model_periods.value_parent_indices().to_numpy(), period_indices
            ] = 1
            matrix = (
                np.diag(incidence.sum(0)) - incidence.T / incidence.sum(1) @ incidence
            )
            row, column = (grid.ravel() for grid in np.meshgrid(periods, periods))
            columns = [pa.repeat(model, matrix.size), row, column, matrix.ravel()]
            yield pa.record_batch(columns, names=["model", "row", "column", "weight"])
