"""Streaming jobs for yield quotes: the quote board, OHLC bars and the 10y-2y spread."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from macroloom.functions.calendar import (
    MINUTE,
    time_bucket_start,
    seconds_between,
    time_bucket,
)
from macroloom.functions.numbers import round_float_noise
from macroloom.operators.registry import when_indicator
from macroloom.operators.runs import with_previous_value
from macroloom.operators.vintages import get_latest_per_key
from macroloom.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct_of
from macroloom.session import cached
from macroloom.streaming.changes import Batch
from macroloom.streaming.quotes import (
    ENRICHED_QUOTES,
    QUOTE_ORDER,
    consume_unseen_quotes,
    consume_valid_quotes,
    is_malformed,
    is_late,
    get_indicator_quotes,
)
from macroloom.streaming.runner import StreamOptions, StreamRun

BAR_SECONDS = 15 * MINUTE
MAX_MATCH_AGE_SECONDS = 5 * MINUTE

BAR_KEY = ["series_id", "window_start"]
BAR_VALUE_COLUMNS = (
    "open_value",
    "high_value",
    "low_value",
    "close_value",
    "mean_value",
)
BAR_SCHEMA = struct_of(
    series_id=STRING,
    window_start=TIMESTAMP,
    **dict.fromkeys(BAR_VALUE_COLUMNS, DOUBLE),
    n_quotes=LONG,
)

# For incremental merges, a partial bar also stores its sum and its opening and closing quote keys.
_QUOTE_POSITION_SCHEMA = struct_of(event_time=TIMESTAMP, event_id=LONG)
PARTIAL_BAR_SCHEMA = struct_of(
    BAR_SCHEMA,
    total=DOUBLE,
    opened_by=_QUOTE_POSITION_SCHEMA,
    closed_by=_QUOTE_POSITION_SCHEMA,
)

SPREAD_SCHEMA = struct_of(
    event_id=LONG,
    economy_id=LONG,
    event_time=TIMESTAMP,
    treasury_10y=DOUBLE,
    partner_event_id=LONG,
    treasury_2y=DOUBLE,
    spread=DOUBLE,
)


def quotes_to_bars(quotes: DataFrame) -> DataFrame:
    """Convert each quote to a partial bar for its 15-minute window, as input to ``merge_bars``."""
    return quotes.select(
        "series_id",
        time_bucket_start("event_time", BAR_SECONDS).alias("window_start"),
        *(col("value").alias(name) for name in (*BAR_VALUE_COLUMNS, "total")),
        lit(1).alias("n_quotes"),
        *(struct(*QUOTE_ORDER).alias(name) for name in ("opened_by", "closed_by")),
    )


def merge_bars(bars: DataFrame) -> DataFrame:
    """Merge ``PARTIAL_BAR_SCHEMA`` rows by series and window. The bars must not share any quote."""
    return bars.groupBy(*BAR_KEY).agg(
        min_by("open_value", "opened_by").alias("open_value"),
        F.max("high_value").alias("high_value"),
        F.min("low_value").alias("low_value"),
        max_by("close_value", "closed_by").alias("close_value"),
        round_float_noise(F.sum("total") / F.sum("n_quotes")).alias("mean_value"),
        F.sum("n_quotes").alias("n_quotes"),
        F.sum("total").alias("total"),
        F.min("opened_by").alias("opened_by"),
        F.max("closed_by").alias("closed_by"),
    )


def compute_spread_updates(
    new_quotes: DataFrame, stored_quotes: DataFrame
) -> DataFrame:
    """Return ``SPREAD_SCHEMA`` rows for ten-year quotes that are new or match a new two-year quote.

    This is an as-of join to the economy's latest two-year quote within ``MAX_MATCH_AGE_SECONDS``,
    including quotes from the same second. Both tenors are sorted together and the two-year quote
    is forward-filled, which avoids a pairwise join. Only ``stored_quotes`` in the same time bucket
    as a new quote, or an adjacent one, are considered.
    """
    bucket = time_bucket("event_time", MAX_MATCH_AGE_SECONDS)
    affected_buckets = new_quotes.select(
        "economy_id", explode(sequence(bucket - 1, bucket + 1)).alias("block")
    )
    nearby_quotes = stored_quotes.withColumn("block", bucket).join(
        affected_buckets.distinct(), ["economy_id", "block"]
    )
    quotes = new_quotes.selectExpr(*ENRICHED_QUOTES.names, "true AS is_fresh").union(
        nearby_quotes.selectExpr(*ENRICHED_QUOTES.names, "false").distinct()
    )
    forward_filled = with_previous_value(
        quotes.withColumn("is_long", col("indicator") == "treasury_10y"),
        ["economy_id"],
        ["event_time", "is_long", "event_id"],
        [time_bucket("event_time", MINUTE)],
        when_indicator("treasury_2y", struct(*QUOTE_ORDER, "value", "is_fresh")),
        "partner",
    )
    is_recent = (
        seconds_between("partner.event_time", "event_time") <= MAX_MATCH_AGE_SECONDS
    )
    return (
        forward_filled.withColumn("partner", when(is_recent, col("partner")))
        .filter("is_long AND (is_fresh OR partner.is_fresh)")
        .selectExpr(
            "event_id",
            "economy_id",
            "event_time",
            "value AS treasury_10y",
            "partner.event_id AS partner_event_id",
            "partner.value AS treasury_2y",
            "value - partner.value AS spread",
        )
    )


def stream_quote_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a table with the latest valid quote and the running low and high of each series.

    Min and max are unaffected by duplicates and arrival order, so they are kept in Spark's state
    store. State stays bounded at one row per series, however long the stream runs.
    """
    run = StreamRun(spark, data_dir, output_dir, "quote_board", options)
    valid_quotes = run.source("yield_quotes").filter(~is_malformed() & ~is_late())
    latest_quotes = get_latest_per_key(
        valid_quotes.select("series_id", *QUOTE_ORDER, "value"),
        ["series_id"],
        QUOTE_ORDER,
        low_value=F.min("value"),
        high_value=F.max("value"),
    )
    board_table = run.table("board", latest_quotes.schema, key=["series_id"])
    run.follow(
        latest_quotes, lambda batch_df, _: board_table.upsert(batch_df), mode="update"
    )
    return board_table.read()


def stream_yield_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain 15-minute bars (open, high, low, close and mean) for every quoted series."""
    run = StreamRun(spark, data_dir, output_dir, "yield_bars", options)
    bar_log = run.change_log("bars", PARTIAL_BAR_SCHEMA, BAR_KEY, "window_start")

    def process_batch(new_quotes: DataFrame, batch: Batch) -> None:
        new_bars = quotes_to_bars(new_quotes)
        affected_keys = new_bars.select(*BAR_KEY).distinct()
        stored_bars = bar_log.current(
            bar_log.around(batch, back=BAR_SECONDS).join(affected_keys, BAR_KEY)
        )
        bar_log.record(merge_bars(new_bars.unionByName(stored_bars)), batch)

    consume_unseen_quotes(run, process_batch)
    return bar_log.current().select(*BAR_SCHEMA.names)


def stream_live_spread(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the spread for every ten-year quote, updating it when a closer match arrives."""
    run = StreamRun(spark, data_dir, output_dir, "live_spread", options)
    quote_log = run.change_log("quotes", ENRICHED_QUOTES, ["event_id"], "event_time")
    spread_log = run.change_log("spreads", SPREAD_SCHEMA, ["event_id"], "event_time")

    def process_batch(batch: Batch) -> None:
        yields = get_indicator_quotes(
            batch.rows, run.inputs.registry, "treasury_10y", "treasury_2y"
        )
        batch = replace(batch, rows=yields)
        stored_quotes = quote_log.around(
            batch, MAX_MATCH_AGE_SECONDS, MAX_MATCH_AGE_SECONDS
        )
        with cached(quote_log.unseen(batch)) as new_quotes:
            quote_log.record(new_quotes, batch)
            spread_log.record(compute_spread_updates(new_quotes, stored_quotes), batch)

    consume_valid_quotes(run, process_batch)
    return spread_log.current()
