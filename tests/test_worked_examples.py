"""Test jobs on small inputs against hand-calculated expected rows.

Each example covers its job's boundary conditions. Month offsets are relative to January 2020.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta

import pytest

from macroloom.jobs import JOBS
from macroloom.plans.layers.indicators import INDICATOR_COLUMNS
from macroloom.sources.inputs import TABLE_SCHEMAS
from tests.helpers import (
    NOON,
    make_response_body,
    make_api_observation,
    run_cases_concurrently,
    month,
    make_registry_row,
    make_response,
    make_series,
    write_table,
)

CATEGORIES = {
    indicator: category for category, indicator, _ in INDICATOR_COLUMNS.values()
}
JOBLESS = "unemployment_rate"
PAYROLLS = "nonfarm_payrolls"
SPREAD = "yield_spread_10y2y"


@dataclass(frozen=True)
class Example:
    """A job's inputs and the ``rows`` expected after applying ``where`` and selecting ``columns``."""

    raw: Sequence[dict]
    columns: str
    rows: Sequence[tuple]
    where: str = "true"
    tables: dict[str, list[dict]] = field(default_factory=dict)


def figures(indicator, values, dates=None, economy=1, **columns):
    """Build raw observation rows that also include their series' registry columns."""
    series_id = indicator if economy == 1 else f"{indicator} {economy}"
    registry_fields = {"economy_id": economy, "indicator": indicator}
    registry_row = make_registry_row(
        series_id, category=CATEGORIES.get(indicator, "other"), **registry_fields
    )
    return make_series(values, dates, **registry_row | columns)


def make_months(*numbers):
    return [month(offset) for offset in numbers]


def make_recession(start_month, end_month, name="slump"):
    date_range = {
        "recession_start": month(start_month),
        "recession_end": month(end_month),
    }
    return {"economy_id": 1, "recession_name": name} | date_range


def make_response_with_values(response_id, *values, **columns):
    observations = (
        make_api_observation(str(month(n)), value) for n, value in enumerate(values)
    )
    return make_response(
        response_id, make_response_body(*observations), **{"series_id": "a"} | columns
    )


def make_announcement(period, scheduled_date, days_ago=0):
    schedule = {
        "scheduled_date": scheduled_date,
        "announced_at": NOON - timedelta(days_ago),
    }
    return {"release_id": 1, "period_start": month(period)} | schedule


EXAMPLES = {
    "audience_views": Example(
        figures("a", [1, math.nan], access_level=" Public ")
        + figures("b", [1], access_level="research")
        + figures("c", [1], access_level="open")
        + make_series([1], series_id="unregistered"),
        "audience, series_id, n_rows, n_values",
        [("public", "a", 2, 1), ("research", "a", 2, 1), ("research", "b", 1, 1)]
        + [("internal", "a", 2, 1)]
        + [("internal", series_id, 1, 1) for series_id in ("b", "c", "unregistered")],
    ),
    "revision_diff": Example(
        figures("a", [0, -4, 3, None, 5], realtime_start=date(2030, 1, 1)),
        "date, value_prior, value_current, absolute_change, relative_change",
        [(month(0), 0.0, 2.0, 2.0, None), (month(1), -4.0, -5.0, 1.0, -0.25)],
        tables={
            "api_responses": [
                make_response_with_values(1, "9"),
                make_response_with_values(2, "2", "-5", "3.00", "1", ".", "7"),
            ]
        },
    ),
    "load_change_kinds": Example(
        figures("a", [1]),
        "response_id, previous_response_id, n_added, n_removed, n_changed, change_kind",
        [
            (1, None, 2, 0, 0, "new"),
            (3, 1, 0, 0, 0, "unchanged"),
            (4, 3, 1, 0, 0, "appended"),
            (5, 4, 0, 1, 1, "revised"),
            (6, 5, 0, 1, 0, "truncated"),
        ],
        tables={
            "api_responses": [
                make_response_with_values(n, *values)
                for n, values in enumerate(["1.", "", "1.", "1.3", "12", "1"], 1)
            ]
        },
    ),
    "ingest_run_summary": Example(
        figures("a", [1]) + figures("b", [1]) + figures("c", [1]),
        "n_responses, n_rejected, n_registered, n_succeeded, n_failed, n_missing, n_revised",
        [(4, 2, 3, 1, 1, 1, 1)],
        tables={
            "api_responses": [
                make_response_with_values(1, "1"),
                make_response_with_values(2),
                make_response_with_values(3, "1", series_id="unregistered"),
            ]
            + [make_response_with_values(4, "1", series_id="b", http_status=500)]
        },
    ),
    "series_quality_summary": Example(
        figures("a", [1, 3, math.inf], make_months(0, 1, 4)) * 2
        + figures("b", [0.1] * 3)
        + figures("c", [0] * 24 + [25])
        + figures("d", [None]),
        "series_id, dropped_rows, clean_rows, n_gaps, n_null, n_anomalies, mean_value, "
        "stddev_value",
        [
            ("a", 3, 5, 2, 1, 0, 2.0, 2**0.5),
            ("b", 0, 3, 0, 0, 0, 0.1, 0.0),
            ("c", 0, 25, 0, 0, 1, 1.0, 5.0),
            ("d", 0, 1, 0, 1, 0, None, None),
        ],
    ),
    "raw_data_checks": Example(
        figures("a", [math.nan]) * 2
        + figures("a", [None], realtime_start=None)
        + make_series(
            [1], [date(2020, 1, 4)], frequency="d", realtime_end=date(2020, 1, 3)
        )
        + make_series([1], [month(1)], series_id="a", frequency="w"),
        "check_name, n_failed",
        [
            ("repeated_row", 1),
            ("repeated_date", 2),
            ("null_value", 1),
            ("non_finite_value", 2),
        ]
        + [("null_vintage", 1), ("reversed_interval", 1), ("unknown_frequency", 1)]
        + [("off_calendar", 1), ("unregistered_series", 1), ("registry_mismatch", 1)],
        "NOT passed",
    ),
    "spread_reconciliation": Example(
        figures("treasury_10y", [4.1, 4.1, 4.1, None])
        + figures("treasury_2y", [3.6] * 4)
        + figures(SPREAD, [0.485, 0.516, None, 9]),
        "date, difference, fault",
        [(month(1), -0.016, "mismatch"), (month(2), None, "missing")],
    ),
    "late_releases": Example(
        figures(
            "a",
            [1, None],
            make_months(56, 57),
            release_id=1,
            realtime_start=date(2024, 11, 5),
        ),
        "period_start, status, days_late",
        [(month(57), "late", 1), (month(58), "missing", 0)],
        tables={
            "release_calendar": [
                make_announcement(55, date(2024, 9, 1)),
                make_announcement(56, date(2024, 10, 1), days_ago=9),
                make_announcement(56, date(2024, 11, 5)),
                make_announcement(57, date(2024, 11, 4)),
                make_announcement(58, date(2024, 12, 31)),
                make_announcement(59, date(2025, 1, 1)),
            ]
        },
    ),
    "stale_series": Example(
        figures("a", [1, None], [date(2024, 12, 30), date(2025, 1, 6)], frequency="d")
        + figures("b", [2], [date(2024, 12, 29)], frequency="d")
        + figures("c", [None]),
        "series_id, last_value, age_days, status",
        [("a", 1.0, 7, "fresh"), ("b", 2.0, 8, "stale"), ("c", None, None, "no_data")],
    ),
    "gap_runs": Example(
        figures(
            "a", [1, 1, None], [date(2024, 1, day) for day in (4, 6, 9)], frequency="d"
        ),
        "gap_start, gap_end, n_missing",
        [(date(2024, 1, 5), date(2024, 1, 8), 2)],
    ),
    "flatline_runs": Example(
        figures("a", [1] * 5 + [2, 2, 2, None, 2, 2, 2]) * 2,
        "run_start, run_end, n_values, is_ongoing, whole_series",
        [(month(5), month(11), 6, True, False)],
    ),
    "vintage_interval_audit": Example(
        [
            *figures("a", [1], realtime_start=month(1), realtime_end=date(2020, 2, 29)),
            *figures("a", [1], realtime_start=month(2), realtime_end=month(3)),
            *figures("a", [1], realtime_start=month(3), realtime_end=date(2020, 4, 29)),
            *figures("a", [1], realtime_start=month(4), realtime_end=month(0)),
            *figures("a", [1], realtime_start=month(5), realtime_end=month(5)),
        ],
        "realtime_start, fault",
        list(zip(make_months(2, 3, 4, 5), ["overlap", "hole", "reversed", "expired"])),
    ),
    "report_totals": Example(
        figures(JOBLESS, [4, 5, None, 7]) + figures(JOBLESS, [3], economy=2),
        "economy_id, n_rows, last_date, recession_rows, latest.unemployment_rate",
        [(1, 4, month(3), 2, [5, None, 7]), (2, 1, month(0), 0, [3])],
        tables={"recession_periods": [make_recession(1, 2), make_recession(2, 2)]},
    ),
    "recession_bands": Example(
        figures(JOBLESS, [5] * 4, make_months(0, 1, 3, 4)),
        "band_start, band_end, n_rows, recession_name",
        [
            (month(0), date(2020, 2, 29), 2, "first"),
            (month(3), date(2020, 4, 30), 1, "second"),
        ],
        tables={
            "recession_periods": [
                make_recession(0, 0, "first"),
                make_recession(1, 3, "second"),
            ]
        },
    ),
    "inversion_bands": Example(
        figures(SPREAD, [-0.2, -0.2, -0.0004, -0.0005, None, 0]),
        "band_start, band_end, n_months, deepest_spread, deepest_month",
        [
            (month(0), date(2020, 2, 29), 2, -0.2, month(0)),
            (month(3), date(2020, 4, 30), 1, -0.001, month(3)),
        ],
    ),
    "dashboard_changes": Example(
        figures(JOBLESS, [4, 5], fetched_at=datetime(2023, 12, 31, 23, 59, tzinfo=UTC))
        + figures(JOBLESS, [4, None, 6], fetched_at=datetime(2024, 1, 1, tzinfo=UTC)),
        "observation_date, change_type, changed_columns, old_phase",
        [
            (month(1), "updated", [JOBLESS], "Uncertain"),
            (month(2), "inserted", [], None),
        ],
    ),
    "business_cycle_spells": Example(
        figures(JOBLESS, [None, 3.6, 4.1, None, 5], make_months(0, 1, 3, 4, 5)),
        "spell_start, n_rows, phase, next_phase, unemployment_change",
        [
            (month(0), 1, "Uncertain", "Recession", None),
            (month(1), 3, "Recession", "Uncertain", 0.5),
            (month(5), 1, "Uncertain", None, 0.0),
        ],
        tables={"recession_periods": [make_recession(1, 4)]},
    ),
    "policy_stance": Example(
        figures("cpi", [100] * 12 + [102, 102, 104, 99])
        + figures("fed_funds_rate", [2, 3, 3, 0], make_months(12, 13, 14, 15)),
        "year, mean_real_rate, months_restrictive, months_above_target, months_at_zero, stance",
        [(2021, 0.25, 2, 1, 1, "mixed")],
    ),
    "labor_market_tightness": Example(
        figures(PAYROLLS, [90] * 5)
        + figures(JOBLESS, [10, 10, 0, 10, 10])
        + figures("job_openings", [20, 0, 5, 10, 10]),
        "month, unemployed, tightness, history_share",
        [
            (month(0), 10.0, 2.0, 1.0),
            (month(1), 10.0, 0.0, 1 / 2),
            (month(3), 10.0, 1.0, 2 / 3),
            (month(4), 10.0, 1.0, 3 / 4),
        ],
    ),
    # One of 16 values differs, so its absolute z-score is 3.75, versus 0.25 for the others.
    "economic_health_score": Example(
        figures(JOBLESS, [9] + [5] * 15) + figures(SPREAD, [1, 2] + [1] * 14),
        "observation_date, n_components, health_score",
        [(month(0), 2, 33.75), (month(1), 2, 66.25), (month(2), 2, 50.0)],
        "observation_date < '2020-04-01'",
    ),
    "district_rollup": Example(
        [
            row
            for n, rate in enumerate([4, 8, 8, 1], 1)
            for row in figures(JOBLESS, [rate], economy=n)
        ]
        + figures(PAYROLLS, [70, 80]),
        "n_economies, unemployment_rate, lowest_rate, highest_economy_id, total_payrolls",
        [(3, 5.0, 4.0, 2, 70.0)],
        tables={
            "economies": [
                {"economy_id": n, "district_id": district, "population": population}
                for n, district, population in [
                    (1, 7, 300),
                    (2, 7, 100),
                    (3, 7, None),
                    (4, None, 5),
                ]
            ]
        },
    ),
    "economy_rankings": Example(
        [
            row
            for n, rates in enumerate([(3.6, 4.1), (1, 1.5)] + [(9, 8)] * 9, 1)
            for row in figures(JOBLESS, rates, make_months(0, 12), economy=n)
        ],
        "position, economy_id, rise, n_ranked, economy_name",
        [(n, n, 0.5 if n < 3 else -1.0, 11, None) for n in range(1, 11)],
    ),
    "diffusion_index": Example(
        [
            row
            for n, end_value in enumerate([2, 2, 1.0000004, 0, None], 1)
            for row in figures("a", [1, end_value], make_months(0, 3), economy=n)
        ],
        "month, n_rising, n_falling, n_flat, diffusion",
        [(month(3), 2, 1, 1, 62.5)],
    ),
    "first_release_bias": Example(
        figures("a", [5, None, 3], realtime_start=date(2020, 3, 1))
        + figures("a", [2, 7, 4, 1], realtime_start=date(2020, 3, 11)),
        "n_dates, n_revised, n_upward, mean_revision, mean_abs_revision, median_lag_days",
        [(4, 2, 1, -0.5, 1.0, 19.5)],
    ),
    "benchmark_revisions": Example(
        figures("a", [None] + [5] * 12, realtime_start=month(20))
        + figures("a", [9] + [6] * 11 + [1], realtime_start=month(21))
        + figures("a", [9] + [7] * 11 + [1], realtime_start=month(22)),
        "realtime_start, n_revised, n_upward, first_date, mean_abs_change, max_abs_change",
        [(month(21), 12, 11, month(1), 1.25, 4.0)],
    ),
    "realtime_growth": Example(
        figures("a", [100, 110]) + figures("a", [125], realtime_start=month(5)),
        "date, first_growth, latest_growth, sign_flipped",
        [(month(0), None, None, False), (month(1), 0.1, -0.12, True)],
    ),
    "monthly_panel": Example(
        figures("a", [1, 2, 6, None], make_months(0, 1, 6, 9), frequency="q"),
        "month, value, n_values",
        [(month(n), *[(1.5, 2), (None, 0), (6.0, 1)][n // 3]) for n in range(9)],
    ),
    "frequency_rollup": Example(
        figures(
            "a", [1, 2, 9, None], [month(0), date(2020, 1, 31), month(3), month(4)]
        ),
        "grain, period_start, n_values, mean_value, end_value",
        [(grain, month(0), 2, 1.5, 2.0) for grain in ("month", "quarter")]
        + [(grain, month(3), 1, 9.0, 9.0) for grain in ("month", "quarter")]
        + [("year", month(0), 3, 4.0, 9.0)],
    ),
    "monthly_output_estimate": Example(
        figures("real_gdp", [10, 20], make_months(0, 3))
        + figures(PAYROLLS, [1, 2, 3, 1, 0, 3]),
        "month, monthly_output, method",
        [(month(n), 5.0 * (n + 1), "payrolls") for n in range(3)]
        + [(month(n), 20.0, "flat") for n in (3, 4, 5)],
    ),
    "unit_transformations": Example(
        figures("a", [0, 7, 1, 2, 4], make_months(0, 1, 3, 6, 15), frequency="q"),
        "date, change, pct_change, pct_change_year, pct_change_annualized, log_change",
        [
            (month(0), None, None, None, None, None),
            (month(3), 1.0, None, None, None, None),
            (month(6), 1.0, 100.0, None, 1500.0, 100 * math.log(2)),
            (month(15), None, None, 300.0, None, None),
        ],
    ),
    "daily_year_over_year": Example(
        figures("a", [2, 0], [date(2023, 2, 21), date(2023, 3, 2)], frequency="d")
        + figures(
            "a",
            [3] * 3,
            [date(2024, 2, 29), month(50), date(2024, 3, 2)],
            frequency="d",
        ),
        "day(date), base_date, change, growth",
        [
            (29, date(2023, 2, 21), 1.0, 0.5),
            (1, None, None, None),
            (2, date(2023, 3, 2), 3.0, None),
        ],
        "year(date) = 2024",
    ),
    "gap_interpolation": Example(
        figures("a", [None, 0, 60, math.nan], make_months(0, 1, 3, 4)),
        "date, filled_value, method, last_good_date",
        [
            (month(0), None, "none", None),
            (month(1), 0.0, "observed", month(1)),
            (month(2), 29.0, "interpolated", month(1)),
            (month(3), 60.0, "observed", month(3)),
            (month(4), 60.0, "carried", month(3)),
        ],
    ),
    "inflation_adjusted_series": Example(
        figures("cpi", [90, 110, 150, 250, -1], make_months(-36, -25, 0, 1, 2))
        + figures("gdp", [50, 60], make_months(0, 3), frequency="q"),
        "date, price_level, real_value",
        [(month(0), 200.0, 25.0), (month(3), None, None)],
    ),
    "seasonal_adjustment": Example(
        figures("a", [5, 15] * 12)
        + figures("short", [5, 15] * 11)
        + figures("zero", [0, 9] * 12),
        "series_id, month, trend, seasonal_factor, adjusted_value",
        [("a", month(5), None, 1.5, 10.0), ("a", month(6), 10.0, 0.5, 10.0)],
        "month BETWEEN '2020-06-01' AND '2020-07-01'",
    ),
    "inversion_lead_times": Example(
        figures(SPREAD, [-1, -1, -1, 0, -1], make_months(0, 2, 3, 4, 26)),
        "first_month, n_months, lead_months, followed",
        [
            (month(0), 1, None, False),
            (month(2), 2, 24, True),
            (month(26), 1, None, False),
        ],
        tables={"recession_periods": [make_recession(26, 30), make_recession(9, 8)]},
    ),
    "unemployment_rise_alerts": Example(
        figures(JOBLESS, [3.6, 3.6, 3.6, 4.2, 4.5, 4.5]),
        "month, rise, alert, is_onset",
        [
            (month(3), 0.2, False, False),
            (month(4), 0.5, True, True),
            (month(5), 0.8, True, False),
        ],
    ),
    # Payroll growth alternates in phase with the spread, so every even lead has a correlation of 1.
    "lead_lag_correlation": Example(
        figures(SPREAD, [0, 1] * 19, make_months(*range(10, 48)))
        + figures(PAYROLLS, [1.1 ** (n // 12 * (n % 2)) for n in range(48)]),
        "lead_months, n_pairs, correlation, is_best",
        [(0, 36, 1.0, True), (1, 36, -1.0, False), (2, 36, 1.0, False)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")

    def run_case(job):
        example = EXAMPLES[job]
        registry = {row["series_id"]: row for row in example.raw if "indicator" in row}
        tables = {
            "raw_observations": example.raw,
            "series_registry": list(registry.values()),
        }
        for name in TABLE_SCHEMAS:
            write_table(root / job, name, (tables | example.tables).get(name, []))
        result_df = JOBS[job](spark, str(root / job)).filter(example.where)
        return result_df.selectExpr(*example.columns.split(", ")).collect()

    yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("job", EXAMPLES)
def test_worked_example(results, job):
    def normalize_rows(rows):
        rounded_rows = (
            [round(x, 9) + 0.0 if isinstance(x, float) else x for x in row]
            for row in rows
        )
        return sorted(rounded_rows, key=repr)

    assert normalize_rows(results(job)) == normalize_rows(EXAMPLES[job].rows)
