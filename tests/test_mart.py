"""Tests for staging, alignment, the dashboard mart and its reports, using handcrafted rows."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest

from macroloom.plans.layers.dashboard import build_mart, compare_marts
from macroloom.plans.layers.indicators import INDICATOR_COLUMNS, align_indicators
from macroloom.plans.layers.staging import stage
from macroloom.plans.quality.mart import count_mart_violations
from macroloom.plans.reports.charts import build_recession_bands, select_chart_series
from macroloom.schemas import CLEANED_OBSERVATIONS, RECESSION_PERIODS, SERIES_REGISTRY
from macroloom.sources.defaults import build_us_recessions
from tests.helpers import (
    collect_columns,
    create_df,
    month,
    make_registry_row,
    collect_rows,
    make_series,
)

INDICATOR_SCHEMA = ", ".join(
    ["economy_id long", "observation_date date", "yield_curve_inverted boolean"]
    + [f"{name} double" for name in (*INDICATOR_COLUMNS, "real_fed_funds_rate")]
)


def make_mart(spark, dates, recessions=(), by_calendar=False, **columns):
    rows = [
        {"economy_id": 1, "observation_date": day}
        | {name: columns[name][n] for name in columns}
        for n, day in enumerate(dates)
    ]
    recessions_df = create_df(spark, RECESSION_PERIODS, recessions)
    return build_mart(
        create_df(spark, INDICATOR_SCHEMA, rows), recessions_df, by_calendar
    )


def month_range(count):
    return [month(n) for n in range(count)]


def test_staging_drops_null_keys_and_fills_null_flags(spark):
    rows = make_series([math.nan], value_mom_change=math.inf) + make_series([1], [None])
    (row,) = collect_rows(
        stage(
            create_df(
                spark, CLEANED_OBSERVATIONS, rows + make_series([2], series_id=None)
            )
        )
    )
    assert (row["value"], row["value_mom_pct_change"]) == (None, math.inf)
    assert (row["is_gap"], row["is_anomaly"]) == (False, False)
    assert row["loaded_at"] is not None


def test_alignment_keeps_dates_from_all_categories(spark):
    indicator_by_series = {
        "CPI": "cpi",
        "RATE": "fed_funds_rate",
        "SPREAD": "yield_spread_10y2y",
        "GDP": "gdp",
    }
    registry_rows = [
        make_registry_row(),
        *(
            make_registry_row(series_id, indicator=indicator)
            for series_id, indicator in indicator_by_series.items()
        ),
    ]
    march_days = [date(2020, 3, 2), date(2020, 3, 31)]
    rows = [
        *make_series([5], [month(0)]),
        *make_series(
            [200],
            [month(1)],
            series_id="CPI",
            category="inflation",
            value_yoy_change=0.03,
        ),
        *make_series(
            [1, 2], [month(1), month(3)], series_id="RATE", category="monetary"
        ),
        *make_series([0.1, -0.3], march_days, series_id="SPREAD", category="yield"),
        *make_series([7], [month(4)], series_id="GDP", category="gdp"),
        *make_series([None], [month(5)], is_gap=True),
        *make_series([50], [month(6)], is_anomaly=True),
    ]
    staged_df = stage(create_df(spark, CLEANED_OBSERVATIONS, rows))
    registry_df = create_df(spark, SERIES_REGISTRY, registry_rows)
    aligned = collect_columns(
        align_indicators(staged_df, registry_df), "observation_date"
    )
    assert aligned["observation_date"] == month_range(4)
    assert aligned["unemployment_rate"] == [5, None, None, None]
    assert aligned["real_fed_funds_rate"] == [None, -2, None, None]
    assert aligned["yield_spread_10y2y_avg"] == [None, None, -0.1, None]
    assert aligned["yield_curve_inverted"] == [False, False, True, False]
    assert align_indicators(staged_df, registry_df, keep_anomalies=True).count() == 5


def test_classifies_business_cycle_phases(spark):
    cases = [
        (4.0, 0.02, 1.0, "Recession"),
        (4.0, 0.02, 1.0, "Expansion"),
        (4.0, 0.015, 1.0, "Uncertain"),
        (4.0, 0.02, 0.0, "Uncertain"),
        (4.5, 0.019, None, "Slowdown"),
        (4.5, 0.02, 1.0, "Uncertain"),
        (None, 0.01, 1.0, "Uncertain"),
    ]
    unemployment, inflation, spread, expected_phases = zip(*cases, strict=True)
    indicators = {
        "unemployment_rate": unemployment,
        "cpi_yoy": inflation,
        "yield_spread_10y2y_avg": spread,
    }
    mart_df = make_mart(
        spark, month_range(len(cases)), [(1, month(0), month(0), "Dip")], **indicators
    )
    assert collect_columns(mart_df, "observation_date")["business_cycle_phase"] == list(
        expected_phases
    )


def test_overlapping_recessions_do_not_duplicate_rows(spark):
    periods = [
        (1, 2, 5, "Late"),
        (1, 1, 3, "Early B"),
        (1, 1, 1, "Early A"),
        (1, 6, 0, "Draft"),
    ]
    recessions = [
        (economy_id, month(start), month(end), name)
        for economy_id, start, end, name in periods * 2
    ]
    names = collect_columns(
        make_mart(spark, month_range(7), recessions), "observation_date"
    )["recession_name"]
    assert names == [None, "Early A", "Early B", "Early B", "Late", "Late", None]


def test_default_us_recessions_cover_31_months(spark):
    mart_df = make_mart(
        spark,
        [month(n, 2000) for n in range(300)],
        build_us_recessions(spark).collect(),
    )
    assert collect_columns(build_recession_bands(mart_df), "band_start")["n_rows"] == [
        9,
        19,
        3,
    ]


def test_decimal_rounding_is_half_away_from_zero(spark):
    mart_df = make_mart(
        spark, month_range(4), cpi_yoy=[0.02675, -0.00125, math.inf, 1e15]
    )
    rounded = collect_columns(mart_df, "observation_date")["cpi_yoy_pct"]
    assert rounded == [Decimal("2.68"), Decimal("-0.13"), None, None]


@pytest.mark.parametrize(
    ("by_calendar", "year_ago", "average", "trend"),
    [(False, 1, 35 / 3, "Deteriorating"), (True, 2, 12.5, "Stable")],
)
def test_window_offsets_use_rows_or_calendar_months(
    spark, by_calendar, year_ago, average, trend
):
    month_offsets = [n for n in range(15) if n != 11]
    mart_df = make_mart(
        spark,
        map(month, month_offsets),
        (),
        by_calendar,
        unemployment_rate=month_offsets,
    )
    *_, previous_row, last_row = collect_rows(mart_df, "observation_date")
    assert last_row["unemployment_rate_1y_ago"] == year_ago
    assert last_row["unemployment_yoy_delta"] == 14 - year_ago
    assert last_row["labor_market_trend"] == trend
    assert previous_row["unemployment_3m_avg"] == pytest.approx(average)


def test_fifty_day_gap_does_not_split_recession_band(spark):
    dates = [date(2020, 1, 1), date(2020, 2, 20), date(2020, 4, 11)]
    bands_df = build_recession_bands(
        make_mart(spark, dates, [(1, month(0), month(9), "Dip")])
    )
    assert collect_columns(bands_df, "band_start")["band_end"] == [
        date(2020, 2, 29),
        date(2020, 4, 30),
    ]


def test_chart_rows_are_sorted_by_date(spark):
    mart_df = make_mart(
        spark, month_range(4)[::-1], yield_spread_10y2y_avg=[None, 1, -0.0004, -0.0005]
    )
    chart = collect_columns(select_chart_series(mart_df.repartition(3)))
    assert chart["observation_date"] == month_range(4)
    assert chart["curve_side"] == ["inverted", "normal", "normal", None]


def test_compare_marts_detects_deletes_updates_and_inserts(spark):
    old_df = make_mart(spark, month_range(3), fed_funds_rate=[1, 1, None])
    new_df = make_mart(spark, month_range(4)[1:], fed_funds_rate=[1, 2, 2])
    combined_df = old_df.selectExpr("*", "true AS is_old").union(
        new_df.selectExpr("*", "false")
    )
    changes = collect_columns(compare_marts(combined_df), "observation_date")
    assert changes["change_type"] == ["deleted", "updated", "inserted"]
    assert changes["changed_columns"] == [[], ["fed_funds_rate"], []]


def test_mart_quality_checks_count_violations(spark):
    dates = [month(0), month(0), date(2020, 4, 15)]
    mart_df = make_mart(spark, dates, unemployment_rate=[5, 500, 5], cpi=[0, 1, 1])
    violation_counts = {
        row["check_name"]: row["n_failed"]
        for row in collect_rows(count_mart_violations(mart_df))
    }
    assert {name: count for name, count in violation_counts.items() if count} == {
        "repeated_key": 1,
        "off_month_start": 1,
        "unemployment_out_of_range": 1,
        "non_positive_level": 1,
        "missing_month": 2,
    }
