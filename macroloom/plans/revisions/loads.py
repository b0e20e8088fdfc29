"""Compare loads and upsert new loads into the table of current values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from macroloom.functions.calendar import utc_midnight
from macroloom.functions.evaluation import with_pushdown_barrier
from macroloom.functions.numbers import finite_or_null
from macroloom.operators.joins import possibly_listed
from macroloom.operators.vintages import (
    OBSERVATION_KEY,
    VINTAGE_ORDER,
    get_latest_observations,
    present_values,
)
from macroloom.schemas import DATE, DOUBLE, STRING, struct_of
from macroloom.session import cached, checkpointed, resolve_output_dir
from macroloom.sources.inputs import InputReader
from macroloom.sources.responses import (
    FETCH_ORDER,
    check_responses,
    extract_observations,
    with_previous_response_value,
)
from macroloom.sources.tables import VersionedTable

N_DETAILS = 10

MERGED_VALUES = struct_of(
    series_id=STRING, date=DATE, value=DOUBLE, realtime_start=DATE
)


def compare_loads(
    prior: DataFrame, current: DataFrame, n_details: int = N_DETAILS
) -> DataFrame:
    """Run ``summarize_revisions`` on two separate sets of raw observations."""
    combined = prior.withColumn("_is_prior", lit(True)).unionByName(
        current.withColumn("_is_prior", lit(False))
    )
    return summarize_revisions(combined, col("_is_prior"), ~col("_is_prior"), n_details)


def summarize_revisions(
    raw: DataFrame, in_prior: Column, in_current: Column, n_details: int = N_DETAILS
) -> DataFrame:
    """Compare two subsets of ``raw`` in one pass, for each series in the current subset.

    A date is revised if it has a value in both and the values differ. ``details`` lists the
    earliest revised dates. ``max_absolute_change`` is null for a new series.
    """
    vintage = struct(*VINTAGE_ORDER)
    detail_expr = """struct(date, prior.value AS value_prior, latest.value AS value_current,
                       abs(latest.value - prior.value) AS absolute_change)"""
    compared = (
        raw.withColumn("value", finite_or_null("value"))
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.max(when(in_prior, vintage)).alias("prior"),
            F.max(when(in_current, vintage)).alias("latest"),
        )
        .selectExpr(
            *OBSERVATION_KEY,
            "prior IS NOT NULL AS was_loaded",
            "latest IS NOT NULL AS is_loaded",
            f"if(prior.value != latest.value, {detail_expr}, NULL) AS detail",
        )
    )
    # Deduplicate to reduce each series' many unrevised dates to a few rows before collect_list.
    diffs = compared.drop("date").distinct()
    date_window = Window.partitionBy("series_id").orderBy(asc_nulls_last("detail.date"))
    within_detail_limit = row_number().over(date_window) <= n_details
    diffs = diffs.withColumn("shown", when(within_detail_limit, col("detail")))
    max_change = zeroifnull(F.max("detail.absolute_change"))
    summaries = diffs.groupBy("series_id").agg(
        count("detail").alias("revision_count"),
        when(bool_or("was_loaded"), max_change).alias("max_absolute_change"),
        sort_array(collect_list("shown")).alias("details"),
        bool_or("is_loaded").alias("is_loaded"),
    )
    return summaries.filter("is_loaded").drop("is_loaded")


def find_revised_values(prior: DataFrame, current: DataFrame) -> DataFrame:
    """List the observations whose non-null values differ between the prior and current loads."""
    before = present_values(prior).withColumnRenamed("value", "value_prior")
    after = present_values(current).withColumnRenamed("value", "value_current")
    return (
        before.join(after.hint("merge"), list(OBSERVATION_KEY))
        .filter("value_prior != value_current")
        .selectExpr(
            "*",
            "abs(value_current - value_prior) AS absolute_change",
            "try_divide(value_current - value_prior, abs(value_prior)) AS relative_change",
        )
    )


def merged_values(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_dir}/merged_values", MERGED_VALUES, OBSERVATION_KEY
    )


def merge_observations(table: VersionedTable, source: DataFrame) -> DataFrame:
    """Upsert raw observations into ``table`` and return the full table with each row's ``action``.

    A source row takes precedence unless its vintage is older than the stored one. Only new or
    changed rows are written, and nothing is deleted.
    """
    action_expr = """CASE WHEN old IS NULL THEN 'inserted'
                     WHEN struct(realtime_start) < struct(old.realtime_start) THEN 'outdated'
                     WHEN value <=> old.value THEN 'confirmed'
                     ELSE 'revised' END AS action"""
    differs_expr = "NOT struct(value, realtime_start) <=> old AS differs"
    join_keys = list(OBSERVATION_KEY)
    with cached(get_latest_observations(source, "value")) as incoming:
        target = table.current(possibly_listed(table.history(), incoming, "series_id"))
        existing = target.select(
            *join_keys, struct("value", "realtime_start").alias("old")
        )
        compared = incoming.join(existing, join_keys, "left").selectExpr(
            *MERGED_VALUES.names, action_expr, differs_expr
        )
        actions = checkpointed(compared)
    table.upsert(actions.filter("differs AND action != 'outdated'"))
    merged = table.read().join(actions.select(*join_keys, "action"), join_keys, "left")
    return merged.fillna({"action": "untouched"})


def classify_changes(validated_responses: DataFrame) -> DataFrame:
    """Classify each response by the dates added, removed and changed since the previous response.

    Only accepted, non-empty responses are included. Each is joined to its single predecessor and
    their arrays are compared within the row, so frequently polled series do not cause skew.
    """
    sortable_observations = transform(
        "observations",
        lambda row: struct(row["date"], row["realtime_start"], row["value"]),
    ).cast("array<struct<date: date, realtime_start: date, value: double>>")
    latest_per_date = F.filter(
        "ranked",
        lambda row, index: ~row["date"].eqNullSafe(get("ranked", index + 1)["date"]),
    )
    loads = checkpointed(
        validated_responses.withColumn(
            "ranked", with_pushdown_barrier(sort_array(sortable_observations))
        )
        .filter("size(ranked) > 0")
        .select("series_id", *FETCH_ORDER, latest_per_date.alias("new"))
    )
    with_previous_id = with_previous_response_value(
        loads, col("response_id"), "previous_response_id"
    )
    # Join each series' first response to itself: null join keys would all land in one partition.
    pairs = with_previous_id.withColumn(
        "_partner", coalesce("previous_response_id", "response_id")
    ).join(
        loads.selectExpr("response_id AS _partner", "new AS old").hint("merge"),
        "_partner",
    )
    changed_by_date = map_zip_with(
        map_from_arrays("new.date", "new"),
        map_from_arrays("old.date", "old"),
        lambda _, new, old: new.isNotNull()
        & old.isNotNull()
        & ~new.value.eqNullSafe(old.value),
    )
    change_counts = pairs.withColumn(
        "old", expr("if(_partner = response_id, array(), old)")
    ).select(
        "response_id",
        "series_id",
        "previous_response_id",
        size(array_except("new.date", "old.date")).cast("long").alias("n_added"),
        size(array_except("old.date", "new.date")).cast("long").alias("n_removed"),
        size(array_remove(map_values(changed_by_date), False))
        .cast("long")
        .alias("n_changed"),
    )
    change_kind = (
        when(col("previous_response_id").isNull(), "new")
        .when(col("n_changed") > 0, "revised")
        .when(col("n_removed") > 0, "truncated")
        .when(col("n_added") > 0, "appended")
        .otherwise("unchanged")
    )
    return change_counts.withColumn("change_kind", change_kind)


def revision_summary(
    spark: SparkSession, data_dir: str, since: date = date(2022, 1, 1)
) -> DataFrame:
    """Summarize each series' revisions from loads fetched on or after ``since``."""
    in_prior = col("fetched_at") < utc_midnight(since)
    return summarize_revisions(InputReader(spark, data_dir).raw, in_prior, lit(True))


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which archived values the landed responses would change, and by how much."""
    inputs = InputReader(spark, data_dir)
    return find_revised_values(
        inputs.raw, extract_observations(inputs.responses, inputs.registry)
    )


def merge_new_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the landed responses into the table of current values, ignoring outdated vintages.

    If the table does not exist yet, it is initialized from the archive.
    """
    inputs = InputReader(spark, data_dir)
    table = merged_values(spark, resolve_output_dir(spark, output_dir))
    if not table.exists():
        table.replace(get_latest_observations(inputs.raw, "value"))
    return merge_observations(
        table, extract_observations(inputs.responses, inputs.registry)
    )


def load_change_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each response as new, revised, truncated, appended or unchanged."""
    inputs = InputReader(spark, data_dir)
    return classify_changes(check_responses(inputs.responses, inputs.registry))
