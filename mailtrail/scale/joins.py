"""Skew-tolerant joins and join prefilters."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum size, in bytes, of the key data that is explicitly broadcast.
BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 48
# Key sets up to this size are pushed down as an IN filter, so Parquet can skip files and pages.
LISTED_BYTES = 64 * 2**10
# With 64-bit words, these Bloom filter parameters give a false positive rate of about 4 percent.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4
_BYTES_PER_WORD = 16
# Below this estimated size, shuffling a table costs less than building a Bloom filter for it.
SCREEN_FROM_BYTES = 32 * 2**20


def join_skewed(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can split hot keys across tasks.

    Spark only splits a skewed join when both sides come directly from a shuffle. A side that was
    just grouped by the join key needs no new shuffle, so joining rows to a per-key aggregate
    leaves the hot key in one task. Adding a hash of the key to the join keys forces a shuffle on
    that side, after which Spark knows its actual size and may broadcast it instead.
    """
    join_keys = [on] if isinstance(on, str) else on
    left, right = (
        side.withColumn("_key_hash", F.xxhash64(*join_keys)) for side in (left, right)
    )
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")


def flag_matches(
    rows: DataFrame, known: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column for whether the row's key exists in `known`. Null keys never match."""
    flagged_keys = known.select(key).distinct().withColumn(flag_col, F.lit(True))
    return join_skewed(rows, flagged_keys, key, "left").fillna({flag_col: False})


def prefilter_by_broadcast(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is not in `lookup`, if its keys are small enough to broadcast.

    Otherwise all rows are returned: shuffling them just to filter would cost more than the
    downstream aggregation. Callers must therefore still join with `lookup` afterwards.
    """
    return make_broadcast_prefilter(lookup, key)(rows)


def make_broadcast_prefilter(
    lookup: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `prefilter_by_broadcast` filter, so several tables share one size check."""
    keys = lookup.select(key).filter(F.col(key).isNotNull())
    entry_bytes = F.octet_length(F.col(key).cast("string")) + _BYTES_PER_ENTRY
    total_bytes = keys.agg(F.sum(entry_bytes)).first()[0] or 0
    if total_bytes > BROADCAST_BYTES:
        return lambda rows: rows
    if total_bytes > LISTED_BYTES:
        return lambda rows: rows.join(F.broadcast(keys), key, "left_semi").select(
            *rows.columns
        )
    is_in_lookup = F.col(key).isin(sorted({row[0] for row in keys.collect()}))
    return lambda rows: rows.filter(is_in_lookup)


def prefilter_by_bloom(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in `lookup`, using a Bloom filter if it can be broadcast.

    The filter takes two bytes per key. As with `prefilter_by_broadcast`, callers must still join
    with `lookup`.
    """
    if (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < SCREEN_FROM_BYTES
    ):
        return rows
    num_words = lookup.count() // _KEYS_PER_WORD + 1
    if num_words * _BYTES_PER_WORD > BROADCAST_BYTES:
        return rows
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    word_index = F.pmod(F.shiftright(key_hash, 32), F.lit(num_words)).alias("_word")
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = lookup.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    probed = rows.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return probed.filter(F.col("_bits").bitwiseAND(bitmask) == bitmask).drop(
        "_word", "_bits"
    )
