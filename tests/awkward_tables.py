"""Generate small input tables with a high density of edge cases.

All values, names and documents are synthetic, and many are deliberately corrupted.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from datetime import UTC, date, datetime, time, timedelta
from random import Random

from tests.helpers import (
    NOON,
    make_response_body,
    make_api_observation,
    month,
    make_registry_row,
    make_response,
    make_series,
)

# The category, frequency and typical level of each indicator.
INDICATORS = {
    "unemployment_rate": ("labor", "m", 5.0),
    "nonfarm_payrolls": ("labor", "m", 90_000.0),
    "job_openings": ("labor", "m", 4_000.0),
    "cpi": ("inflation", "m", 200.0),
    "pce": ("inflation", "m", 100.0),
    "fed_funds_rate": ("monetary", "m", 2.0),
    "m2_money_supply": ("monetary", "m", 2e7),
    "treasury_10y": ("yield", "d", 3.0),
    "treasury_2y": ("yield", "d", 3.0),
    "yield_spread_10y2y": ("yield", "d", 0.0),
    "real_gdp": ("gdp", "q", 700.0),
    "house_price_index": ("regional", "q", 150.0),
    "median_income": ("income", "a", 40_000.0),
}
YIELD_FREQUENCIES = {1: "d", 2: "w", 3: "m", 4: "m", 5: "m"}

EDGE_CASE_BODIES = (
    None,
    "",
    "null",
    "[]",
    "<html>Closed</html>",
    "{}",
    '{"observations": null}',
    '{"observations": {}}',
    '{"observations": "none"}',
    '{"observations": ""}',
    '{"observations": [],}',
    "{'observations': []}",
    make_response_body(),
    make_response_body(None),
    make_response_body(make_api_observation(), 7),
    make_response_body(make_api_observation(), ""),
    make_response_body(make_api_observation(), [make_api_observation()]),
    make_response_body({}),
    make_response_body(make_api_observation())[:-2],
    make_response_body(make_api_observation()) + " junk",
    make_response_body(make_api_observation()) * 2,
    f"[{make_response_body(make_api_observation())}]",
    f" \n{make_response_body(make_api_observation())}\n",
    make_response_body(make_api_observation(value=None, realtime_end=None)),
    make_response_body(
        make_api_observation(), make_api_observation(None), make_api_observation(None)
    ),
    make_response_body(
        make_api_observation("2023-02-29"),
        make_api_observation("2024-1-1"),
        make_api_observation(None),
        make_api_observation(realtime_end=""),
    ),
    make_response_body(make_api_observation("1999-13-01"), make_api_observation()),
    make_response_body(make_api_observation("1999-12-31")),
    make_response_body(
        make_api_observation(value="2"),
        make_api_observation(value="."),
        make_api_observation(value="2.0"),
        make_api_observation(realtime_start=None),
    ),
)
EDGE_CASE_NUMBERS = (
    ".",
    "",
    " 4.5 ",
    "+.5",
    "7.",
    "-1E-7",
    "2e23",
    "1e999",
    "1d",
    "1,204.5",
    "NaN",
    "0x10",
)
EDGE_CASE_METADATA = (
    None,
    '{"seriess": []}',
    '{"seriess": [{"title": "Cut',
    '{"seriess": [null, {"title": "Second"}]}',
    '{"seriess": ["{}"]}',
    '{"seriess": {"title": "No list"}}',
    '{"seriess": [{}]}',
    '{"seriess": [{"title": "First", "popularity": "high", "notes": "After"}, 3]}',
    '{"seriess": [{"popularity": 1.5, "last_updated": "2025-02-30 07:44:00-06"}]}',
    json.dumps(
        {"seriess": [{"title": 'Zürich "北" 😀\n', "popularity": 12, "notes": ""}]}
    ),
    '{"seriess": [{"frequency_short": "M", "last_updated": "2025-01-03 23:44:00-06"}]}',
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    registry = list(_generate_registry(rng))
    observations = [
        row
        for registry_row in registry
        for row in _generate_observations(rng, registry_row)
    ] + _generate_edge_case_series()
    registry += [
        make_registry_row("NO_ROWS", economy_id=8, release_id=1),
        make_registry_row("MIXED", economy_id=7, indicator="cpi", category="inflation"),
        make_registry_row("CONSTANT", economy_id=7, access_level="public"),
        make_registry_row(
            "BLANK", economy_id=7, indicator="job_openings", release_id=2
        ),
        make_registry_row("OLD", economy_id=6, indicator="other", frequency="d"),
    ]
    tables = {
        "raw_observations": observations + rng.sample(observations, 100),
        "series_registry": registry,
        "api_responses": list(_generate_responses(rng, registry)),
        "economies": [
            {
                "economy_id": 1,
                "economy_name": "Åby",
                "district_id": 1,
                "population": 900,
            },
            {"economy_id": 2, "economy_name": "Åby", "district_id": 1},
            {
                "economy_id": 3,
                "economy_name": "Elm",
                "district_id": 1,
                "population": 40,
            },
            {"economy_id": 4, "economy_name": "Fen", "district_id": 2, "population": 0},
            {"economy_id": 9, "economy_name": "Ness", "population": 5},
        ],
        "recession_periods": list(_generate_recessions(rng)),
        "release_calendar": list(_generate_announcements(rng)),
        "yield_quotes": list(_generate_quotes(rng)),
        "loans": list(_generate_loans(rng)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_replace(
    rng: Random, default: object, *alternatives: object, chance: float = 0.05
) -> object:
    return rng.choice(alternatives) if rng.random() < chance else default


def _evening_timestamp(day: date) -> datetime:
    return datetime.combine(day, time(22), UTC)


def _generate_registry(rng: Random) -> Iterator[dict]:
    for economy_id, yield_frequency in YIELD_FREQUENCIES.items():
        for indicator, (category, frequency, _) in INDICATORS.items():
            if economy_id < 5 or rng.random() < 0.5:
                yield make_registry_row(
                    f"{economy_id}:{indicator}",
                    economy_id=economy_id,
                    indicator=indicator,
                    category=category,
                    frequency=yield_frequency if category == "yield" else frequency,
                    release_id=None if category == "yield" else rng.choice([1, 2, 3]),
                    access_level=rng.choice(
                        ["public", " Research ", "internal", "open", None]
                    ),
                )


def _generate_dates(frequency: str) -> list[date]:
    if frequency in "dw":
        days = (date(2019, 1, 4) + timedelta(n) for n in range(800))
        return [
            day
            for day in days
            if day.weekday() in (range(5) if frequency == "d" else [4])
        ]
    return [
        month(index, 2011)
        for index in range(0, 168, {"m": 1, "q": 3, "a": 12}[frequency])
    ]


def _generate_observations(rng: Random, registry_row: dict) -> Iterator[dict]:
    level = INDICATORS[registry_row["indicator"]][2]
    series_columns = {
        name: registry_row[name] for name in ("series_id", "category", "frequency")
    }
    sampled_dates = (
        day for day in _generate_dates(registry_row["frequency"]) if rng.random() > 0.03
    )
    for day in sorted(
        {
            day + timedelta(_maybe_replace(rng, 0, 1, 15, chance=0.01))
            for day in sampled_dates
        }
    ):
        wave = math.sin(
            day.toordinal() / 300 + registry_row["economy_id"] / 3
        ) + rng.gauss(0, 0.1)
        value = round(level * (1 + wave / 10) if level else wave, 2)
        release_date = day + timedelta(_maybe_replace(rng, 33, -3, 400))
        for _ in range(_maybe_replace(rng, 1, 2, 4, chance=0.2)):
            next_release_date = release_date + timedelta(rng.choice([1, 30, 365]))
            vintage_end = next_release_date - timedelta(
                _maybe_replace(rng, 1, 0, 5, 900)
            )
            edge_case_values = (None, math.nan, -math.inf, 0.0, -value, value * 100)
            row = series_columns | {
                "date": day,
                "value": _maybe_replace(rng, value, *edge_case_values, chance=0.02),
                "realtime_start": _maybe_replace(rng, release_date, None, chance=0.02),
                "realtime_end": _maybe_replace(
                    rng, vintage_end, None, date.max, chance=0.5
                ),
                "fetched_at": _evening_timestamp(
                    release_date + timedelta(_maybe_replace(rng, 0, 700))
                ),
            }
            yield row
            if rng.random() < 0.03:
                refetched_at = row["fetched_at"] + timedelta(hours=2)
                yield row | {"value": value + 1, "fetched_at": refetched_at}
            release_date = next_release_date
            value = round(value + rng.choice([0, 0.1, -0.1]), 2)


def _generate_edge_case_series() -> list[dict]:
    dates_around_epoch = [
        date(1969, 12, 20) + timedelta(n) for n in (0, 3, 4, 8, 16, 17, 21)
    ]
    restated_columns = {
        "series_id": "RESTATED",
        "fetched_at": _evening_timestamp(date(2021, 12, 31)),
    }
    return [
        *make_series([0.1] * 30, series_id="CONSTANT"),
        *make_series([None, math.nan, None], series_id="BLANK"),
        *make_series([1e-9], series_id="single, with ü"),
        *make_series([0, 0, 5, None, 6, -2, 0, -3], series_id="ZEROS", frequency="M"),
        *make_series(
            [2e18, *(n % 7 / 10 for n in range(60)), 90, 0.2], series_id="HUGE"
        ),
        *make_series(range(7), dates_around_epoch, series_id="OLD", frequency="d"),
        *make_series(
            [3, 1],
            [date(1968, 5, 17), date(1970, 7, 1)],
            series_id="ELDER",
            frequency="q",
        ),
        *make_series(
            [9], [date(2019, 4, 1)], series_id="MIXED", frequency="q", category="misc"
        ),
        *make_series(
            [10, 0, 12, 13, 14, 15, 16], series_id="MIXED", category="inflation"
        ),
        *make_series(range(26), **restated_columns),
        *make_series(
            range(0, 52, 2), series_id="RESTATED", realtime_start=date(2023, 1, 9)
        ),
    ]


def _generate_responses(rng: Random, registry: list[dict]) -> Iterator[dict]:
    def generate_well_formed_body() -> str:
        days = [str(month(index, 2023)) for index in range(rng.choice([20, 25, 26]))]
        vintage_start = rng.choice(["2023-06-01", "2025-01-02"])
        values = (
            _maybe_replace(rng, f"{4 + int(day[5:7]) / 10}", *EDGE_CASE_NUMBERS)
            for day in days
        )
        return make_response_body(
            *(
                make_api_observation(*pair, realtime_start=vintage_start)
                for pair in zip(days, values)
            )
        )

    edge_case_bodies = [
        *EDGE_CASE_BODIES,
        make_response_body(
            *(make_api_observation(value=text) for text in EDGE_CASE_NUMBERS)
        ),
    ]
    series_ids = [registry_row["series_id"] for registry_row in registry[:20]]
    for response_id in range(130):
        run_index = rng.randrange(3)
        is_edge_case = response_id < len(edge_case_bodies)
        yield make_response(
            response_id,
            (
                edge_case_bodies[response_id]
                if is_edge_case
                else generate_well_formed_body()
            ),
            series_id=rng.choice(
                series_ids if is_edge_case else [*series_ids, "STRANGER"]
            ),
            run_date=NOON.date() + timedelta(7 * run_index),
            fetched_at=NOON
            + timedelta(_maybe_replace(rng, 7 * run_index, 30), rng.choice([0, 1, 90])),
            http_status=(
                200
                if is_edge_case
                else _maybe_replace(rng, 200, 400, 429, None, chance=0.2)
            ),
            metadata_body=rng.choice(EDGE_CASE_METADATA),
        )


def _generate_recessions(rng: Random) -> Iterator[dict]:
    for economy_id in (1, 1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 7, 9) * 2:
        start_month = rng.randrange(0, 168, 6)
        offset_days = _maybe_replace(rng, 0, 14, chance=0.2)
        period = {
            "economy_id": economy_id,
            "recession_start": month(start_month, 2011) + timedelta(offset_days),
            "recession_end": month(start_month + rng.choice([-2, 0, 5, 14]), 2011),
            "recession_name": rng.choice(["Slump", "Bust", "Ébb"]),
        }
        with_duplicates = [period, period | {"recession_name": "Crash"}, period]
        yield from with_duplicates[: rng.choice([1, 1, 3])]


def _generate_announcements(rng: Random) -> Iterator[dict]:
    for release_id in (1, 2):
        for index in range(175):
            period_start = month(index - 3, 2011)
            for _ in range(_maybe_replace(rng, 1, 0, 3, chance=0.3)):
                scheduled_date = period_start + timedelta(rng.choice([32, 33, 40]))
                yield {
                    "release_id": release_id,
                    "period_start": period_start,
                    "scheduled_date": _maybe_replace(
                        rng, scheduled_date, None, chance=0.1
                    ),
                    "announced_at": _evening_timestamp(
                        period_start - timedelta(rng.randrange(2))
                    ),
                }


def _generate_quotes(rng: Random) -> Iterator[dict]:
    yield_indicators = [
        name for name, (category, _, _) in INDICATORS.items() if category == "yield"
    ]
    series_ids = [
        f"{economy_id}:{name}" for economy_id in (1, 2) for name in yield_indicators
    ] + ["CONSTANT", "STRANGER"]
    for event_id in range(500):
        minutes = rng.choice([-120, 300, 2700]) + 5 * rng.randrange(36)
        seconds = _maybe_replace(rng, 0, 1, -0.5, chance=0.3)
        event_time = NOON + timedelta(minutes=minutes, seconds=seconds)
        value = round(rng.uniform(-2, 4), 2)
        quote = {
            "event_id": event_id,
            "series_id": _maybe_replace(rng, rng.choice(series_ids), None),
            "event_time": _maybe_replace(rng, event_time, None),
            "received_at": event_time
            + timedelta(0, rng.choice([0.2, 9, 60, -4.5, 3600, 3600.001])),
            "value": _maybe_replace(
                rng, value, None, math.nan, math.inf, 0.0, 300.0, chance=0.1
            ),
        }
        yield from [quote] * _maybe_replace(rng, 1, 2, 4, chance=0.2)


def _generate_loans(rng: Random) -> Iterator[dict]:
    for loan_id in range(600):
        debt_to_income = round(rng.random(), 2)
        originated_on = month(rng.randrange(170), 2011) + timedelta(
            rng.choice([-40, 33, 34, 50])
        )
        yield {
            "loan_id": loan_id,
            "economy_id": rng.choice([1, 1, 1, 2, 3, 5, 7, 99, None]),
            "originated_on": _maybe_replace(rng, originated_on, None),
            "debt_to_income": _maybe_replace(rng, debt_to_income, None, math.nan, 70.0),
            "defaulted": _maybe_replace(
                rng, int(rng.random() < debt_to_income / 2), None, 2
            ),
        }
