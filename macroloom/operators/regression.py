"""Fit a small linear regression per group using a single aggregation.

Least squares needs only means and covariances. These are partially aggregated before the shuffle,
so groups can be of any size. The normal equations are then solved with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# A feature is considered collinear if the intercept and the preceding features leave less than
# this fraction of its mean square unexplained.
RANK_TOLERANCE = 1e-12


def fit_least_squares(
    rows: DataFrame,
    keys: Sequence[str],
    target: str,
    features: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Regress ``target`` on an intercept and ``features`` within each group.

    Rows with a null target or feature are ignored, and rank-deficient groups are dropped.
    Returns ``n_rows``, ``intercept``, ``<feature>_coef``, ``residual_variance`` and
    ``target_variance`` (both population variances), plus any ``extra_aggs``.
    """
    columns = [*features, target]
    n_features = len(features)
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    moment_exprs = [
        "count(*) AS n_rows",
        *(f"avg({name}) AS mean_{i}" for i, name in enumerate(columns)),
        *(
            f"covar_pop({columns[i]}, {columns[j]}) AS cov_{i}_{j}"
            for i, j in index_pairs
        ),
        *(f"avg({name} * {name}) AS square_{i}" for i, name in enumerate(features)),
        f"var_pop({target}) AS target_variance",
    ]
    equations_df = (
        rows.dropna(subset=columns)
        .groupBy(*keys)
        .agg(
            *map(expr, moment_exprs),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
    )
    for p in range(n_features):
        elimination_exprs = {
            f"cov_{i}_{j}": f"cov_{i}_{j} - try_divide(cov_{p}_{i} * cov_{p}_{j}, cov_{p}_{p})"
            for i, j in index_pairs
            if i > p
        }
        equations_df = equations_df.withColumns(
            {name: expr(sql) for name, sql in elimination_exprs.items()}
        )
    for p in reversed(range(n_features)):
        solved_terms = "".join(
            f" - cov_{p}_{j} * {features[j]}_coef" for j in range(p + 1, n_features)
        )
        coef = expr(f"try_divide(cov_{p}_{n_features}{solved_terms}, cov_{p}_{p})")
        equations_df = equations_df.withColumn(f"{features[p]}_coef", coef)
    is_full_rank = " AND ".join(
        f"cov_{p}_{p} > {RANK_TOLERANCE} * square_{p}" for p in range(n_features)
    )
    feature_terms = "".join(
        f" - mean_{i} * {name}_coef" for i, name in enumerate(features)
    )
    return equations_df.filter(is_full_rank).selectExpr(
        *keys,
        "n_rows",
        f"mean_{n_features}{feature_terms} AS intercept",
        *(f"{name}_coef" for name in features),
        f"greatest(cov_{n_features}_{n_features}, 0) AS residual_variance",
        "target_variance",
        *extra_aggs,
    )
