"""Filter malformed, late and duplicate quotes from the quote stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from macroloom.functions.calendar import HOUR, seconds_between
from macroloom.functions.numbers import finite_or_null
from macroloom.operators.joins import skew_safe_join
from macroloom.operators.registry import owners
from macroloom.schemas import DOUBLE, LONG, STRING, TIMESTAMP, YIELD_QUOTES, struct_of
from macroloom.session import run_concurrently
from macroloom.streaming.changes import Batch
from macroloom.streaming.runner import StreamRun

MAX_DELAY_SECONDS = HOUR

# Sort order for quotes. Event times are whole seconds, so ties are common; event_id breaks them.
QUOTE_ORDER = ("event_time", "event_id")

REJECTED_QUOTES = struct_of(YIELD_QUOTES, reason=STRING)
SEEN_QUOTES = struct_of(event_id=LONG, event_time=TIMESTAMP)
ENRICHED_QUOTES = struct_of(
    SEEN_QUOTES, economy_id=LONG, indicator=STRING, value=DOUBLE
)


def delay_seconds() -> Column:
    """Return the delay from event time to arrival time. Clock skew can make it negative."""
    return seconds_between("event_time", "received_at")


def is_malformed() -> Column:
    """Check whether a quote is missing its series ID, event time or a finite value."""
    return (
        col("series_id").isNull()
        | col("event_time").isNull()
        | finite_or_null("value").isNull()
    )


def is_late() -> Column:
    """Check whether a quote exceeds the maximum delay, based only on its own timestamps."""
    return delay_seconds() > MAX_DELAY_SECONDS


def get_indicator_quotes(
    quotes: DataFrame, registry: DataFrame, *indicators: str
) -> DataFrame:
    """Filter quotes to the given indicators and add ``economy_id`` and ``indicator``."""
    return skew_safe_join(
        quotes, owners(registry, *indicators), "series_id", ["event_id"]
    )


def consume_valid_quotes(
    run: StreamRun, process_batch: Callable[[Batch], None]
) -> None:
    """Call ``process_batch`` with each micro-batch's valid, on-time quotes, deduplicated.

    Rejected quotes are written to the ``set_aside`` table with a reason. A quote can be redelivered
    in a later batch, so ``process_batch`` should deduplicate across batches on ``event_id``.
    """
    rejected_table = run.appended_table("set_aside", REJECTED_QUOTES, "received_at")
    rejection_reason = when(is_malformed(), "broken").when(is_late(), "late")

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_quotes = batch_df.filter("reason IS NOT NULL").distinct()
        run_concurrently(
            run.spark,
            lambda: rejected_table.append_new(rejected_quotes, ["event_id"]),
            lambda: process_batch(
                Batch(
                    batch_df.filter("reason IS NULL").drop("reason").distinct(),
                    batch_id,
                )
            ),
        )

    run.follow(
        run.source("yield_quotes").withColumn("reason", rejection_reason), route_batch
    )


def consume_unseen_quotes(
    run: StreamRun, process_batch: Callable[[DataFrame, Batch], None]
) -> None:
    """Call ``process_batch`` with the valid quotes not seen in earlier batches, and their batch."""
    seen_log = run.change_log("seen", SEEN_QUOTES, ["event_id"], "event_time")

    def deduplicate_batch(batch: Batch) -> None:
        new_quotes = seen_log.unseen(batch)
        run_concurrently(
            run.spark,
            lambda: seen_log.record(new_quotes, batch),
            lambda: process_batch(new_quotes, batch),
        )

    consume_valid_quotes(run, deduplicate_batch)
