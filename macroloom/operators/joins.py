"""Join helpers for skewed or nullable join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    expr,
    get,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from macroloom.session import fits_in_broadcast

# Number of salt buckets for a hot key. Spark splits them further if they are still large.
N_SALTS = 64

# The Bloom filter has 2**20 words (8 MB), giving a 1% false positive rate at five million keys.
BLOOM_WORD_BITS = 20


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    salt_source_df: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join rows that cannot be pre-aggregated to a lookup with one row per ``key``.

    If ``lookup_df`` is too large to broadcast, ``df`` is salted by hashing ``salt_cols``, and each
    lookup row is replicated once per salt that occurs for its key. Finding those salts scans ``df``
    again, unless a cheaper ``salt_source_df`` with the same key and salt columns is provided.
    """
    if fits_in_broadcast(lookup_df):
        return df.join(lookup_df, key, how)
    salt = pmod(xxhash64(*salt_cols), N_SALTS).alias("_salt")
    replicated_df = (
        (df if salt_source_df is None else salt_source_df)
        .select(key, salt)
        .distinct()
        .join(lookup_df, key)
    )
    return df.select("*", salt).join(replicated_df, [key, "_salt"], how).drop("_salt")


def prepare_for_skew_join(aggregated_df: DataFrame, key: str) -> DataFrame:
    """Enable skew join optimisation for a DataFrame aggregated by an integer ``key``.

    Spark splits a skewed partition only if both sides come directly from a shuffle. Recomputing
    the key hides the aggregate's existing partitioning from the planner, which forces that shuffle.
    """
    return aggregated_df.withColumn(key, col(key).bitwiseOR(0))


def possibly_listed(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` to rows whose ``key`` is in ``lookup_df``, without shuffling ``df``.

    If the keys are too large to broadcast, a fixed-size Bloom filter is used instead. It may keep
    a few false positives, but never drops a matching row.
    """
    keys_df = lookup_df.select(key)
    if fits_in_broadcast(keys_df):
        return df.join(keys_df, key, "left_semi")
    key_hash = f"xxhash64({key})"
    word_index = expr(f"int(shiftrightunsigned({key_hash}, {64 - BLOOM_WORD_BITS}))")
    mask = expr(
        " | ".join(f"shiftleft(1L, int(({key_hash} >> {n}) & 63))" for n in (0, 6, 12))
    )
    padding = "array_repeat(0L, one.word - coalesce(get(words, i - 1).word, -1) - 1)"
    bloom_df = (
        keys_df.groupBy(word_index.alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .agg(sort_array(collect_list(struct("word", "bits"))).alias("words"))
        .selectExpr(
            f"flatten(transform(words, (one, i) -> {padding} || array(one.bits)))"
        )
    )
    return df.filter(get(bloom_df.scalar(), word_index).bitwiseAND(mask) == mask)


def null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose ``keys`` occur in ``existing_df``, treating nulls as equal."""
    existing_keys_df = existing_df.select(struct(*keys).alias("_key"))
    return df.join(existing_keys_df, struct(*keys) == col("_key"), "left_anti")
