"""A Bloom filter of known message ids, stored as a table so it need not fit on a single node.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each id sets eight bits of one
256-bit block. Building is a bitwise OR per block and probing is a join on the block index. At 16
ids per block it uses 2.5 bytes per id and has a false positive rate of about 0.15 percent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.columns import all_not_null, holds
from mailtrail.operators.unsubscribe import parse_requested_ids
from mailtrail.sources.store import TableStore

_IDS_PER_BLOCK = 16
_WORD_COLUMNS = ["word_0", "word_1", "word_2", "word_3"]


def build_bloom_filter(queue: DataFrame) -> DataFrame:
    """Build a Bloom filter of the queue's lowercased message ids, one row per non-empty block."""
    ids = queue.filter(all_not_null("message_id")).select(
        F.lower("message_id").alias("message_id")
    )
    num_blocks = ids.count() // _IDS_PER_BLOCK + 1
    word_aggs = [F.bit_or(mask).alias(word) for word, mask in _bit_masks().items()]
    return (
        ids.groupBy(_block_index(num_blocks))
        .agg(*word_aggs)
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def probe_bloom_filter(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add `maybe_known` for each lowercase `message_id`. False means definitely unknown."""
    size_row = bloom_filter.select("blocks").first()
    with_block = df.select("*", _block_index(size_row["blocks"] if size_row else 1))
    bits_set = [
        F.col(word).bitwiseAND(mask) == mask for word, mask in _bit_masks().items()
    ]
    maybe_known = holds(F.least(*bits_set)).alias("maybe_known")
    return with_block.join(bloom_filter, "block", "left").select(
        *df.columns, maybe_known
    )


def check_requests_with_bloom_filter(
    queue: DataFrame, requests: DataFrame, output: str
) -> DataFrame:
    """Publish a Bloom filter of all known message ids and probe it with each requested id."""
    table = TableStore(queue.sparkSession, output).versioned("message_screen")
    bloom_filter = table.publish(build_bloom_filter(queue))
    request_counts = (
        parse_requested_ids(requests)
        .filter(all_not_null("valid_id"))
        .groupBy(F.col("valid_id").alias("message_id"))
        .agg(F.count("*").alias("requests"))
    )
    return probe_bloom_filter(request_counts, bloom_filter)


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("message_id"), F.lit(num_blocks)).alias("block")


def _bit_masks() -> dict[str, Column]:
    """Return a two-bit mask per word, taking each bit position from six bits of a second hash."""
    hash_bits = F.xxhash64(F.lit("bits"), "message_id")

    def bit_mask(index: int) -> Column:
        position = F.shiftrightunsigned(hash_bits, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }
