"""Find peer economies by within-district correlation, nearest neighbors and clustering."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_zip_with,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from macroloom.functions.calendar import month_number_of
from macroloom.functions.numbers import CHANGE_DECIMALS
from macroloom.operators.clustering import with_clusters
from macroloom.operators.comovement import correlated_clusters
from macroloom.operators.monthly import (
    indicator_panel,
    collect_monthly_history,
    yearly_change,
    yearly_ratio,
)
from macroloom.operators.neighbors import nearest_neighbors
from macroloom.session import checkpointed
from macroloom.sources.inputs import InputReader

MIN_OVERLAP_MONTHS = 60
MIN_LINK_CORRELATION = 0.8

PROFILE_MONTHS = 120
MIN_PROFILE_MONTHS = 96
N_NEIGHBORS = 5

MIN_FEATURE_MONTHS = 36
N_CLUSTERS = 4


def compute_unemployment_changes(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the year-over-year unemployment rate change per economy and month as ``movement``."""
    return (
        indicator_panel(raw, registry, "unemployment_rate")
        .select(
            "economy_id",
            "month_number",
            yearly_change("unemployment_rate").alias("movement"),
        )
        .filter("movement IS NOT NULL")
    )


def group_within_districts(
    changes_df: DataFrame,
    economies: DataFrame,
    min_correlation: float = MIN_LINK_CORRELATION,
) -> DataFrame:
    """Group each district's economies into connected components linked by strong correlations.

    Returns one row per economy; an economy with no links forms a singleton group. ``group_id`` is
    the smallest ``economy_id`` in the group.
    """
    history = collect_monthly_history(
        F.round("movement", CHANGE_DECIMALS).alias("movement")
    )
    histories_df = (
        changes_df.groupBy("economy_id")
        .agg(history.alias("history"))
        .join(economies.filter("district_id IS NOT NULL"), "economy_id")
        .selectExpr("economy_id AS id", "district_id AS group", "history")
    )
    clusters_df = correlated_clusters(histories_df, MIN_OVERLAP_MONTHS, min_correlation)
    assignments_df = economies.join(
        clusters_df, col("economy_id") == col("id"), "left"
    ).selectExpr(
        "economy_id",
        "district_id",
        "coalesce(root, economy_id) AS group_id",
        "coalesce(n_links, 0) AS n_links",
    )
    group_sizes_df = assignments_df.groupBy("group_id").agg(
        count("*").alias("group_size")
    )
    return assignments_df.join(group_sizes_df, "group_id").select(
        "economy_id", "district_id", "group_id", "group_size", "n_links"
    )


def build_movement_vectors(changes_df: DataFrame, first_year: int) -> DataFrame:
    """Build a ten-year ``vector`` of changes per ``id``, filling missing months with 0."""
    month_offset = col("month_number") - month_number_of(date(first_year, 1, 1))
    zero_map = map_from_arrays(
        sequence(lit(0), lit(PROFILE_MONTHS - 1)),
        array_repeat(lit(0.0), PROFILE_MONTHS),
    )
    filled_map = map_zip_with(
        zero_map, "known", lambda _, default, value: coalesce(value, default)
    )
    return (
        changes_df.filter(month_offset.between(0, PROFILE_MONTHS - 1))
        .groupBy(col("economy_id").alias("id"))
        .agg(
            map_from_entries(collect_list(struct(month_offset, "movement"))).alias(
                "known"
            )
        )
        .filter(size("known") >= MIN_PROFILE_MONTHS)
        .select("id", sort_array(map_entries(filled_map))["value"].alias("vector"))
    )


def compute_long_run_features(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Average unemployment, inflation and job growth for economies with 3+ years of each."""
    features = {
        "mean_unemployment": col("unemployment_rate"),
        "mean_inflation": yearly_ratio("cpi") - 1,
        "mean_job_growth": yearly_ratio("nonfarm_payrolls") - 1,
    }
    mean_exprs = (
        when(count(name) >= MIN_FEATURE_MONTHS, avg(name)).alias(name)
        for name in features
    )
    return (
        indicator_panel(raw, registry, "unemployment_rate", "cpi", "nonfarm_payrolls")
        .withColumns(features)
        .groupBy("economy_id")
        .agg(*mean_exprs)
        .dropna()
    )


def comovement_groups(
    spark: SparkSession, data_dir: str, min_correlation: float = MIN_LINK_CORRELATION
) -> DataFrame:
    """Group the economies in each district by correlated changes in unemployment."""
    inputs = InputReader(spark, data_dir)
    changes_df = compute_unemployment_changes(inputs.raw, inputs.registry)
    return group_within_districts(changes_df, inputs.economies, min_correlation)


def similar_economies(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2015,
    n_neighbors: int = N_NEIGHBORS,
) -> DataFrame:
    """Find nearest neighbors among all economies, based on ten years of unemployment changes."""
    inputs = InputReader(spark, data_dir)
    changes_df = compute_unemployment_changes(inputs.raw, inputs.registry)
    vectors_df = build_movement_vectors(changes_df, first_year)
    return nearest_neighbors(vectors_df, n_neighbors).withColumnRenamed(
        "id", "economy_id"
    )


def economy_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Cluster economies by long-run unemployment, inflation and job growth."""
    inputs = InputReader(spark, data_dir)
    features_df = checkpointed(compute_long_run_features(inputs.raw, inputs.registry))
    return with_clusters(
        features_df, features_df.drop("economy_id").columns, n_clusters
    )
