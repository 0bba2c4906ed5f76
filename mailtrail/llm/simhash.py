"""Near-duplicate document detection using SimHash (Charikar, STOC 2002).

Fingerprints are deduplicated before comparison, so any number of documents with the same
fingerprint costs one row. The `anchors` module finds edges between the distinct fingerprints.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mailtrail.llm.anchors import BITS, find_near_duplicate_edges
from mailtrail.llm.columns import null_to_empty, unique_column_names
from mailtrail.llm.workers import prepare_workers
from mailtrail.scale.components import find_connected_components
from mailtrail.scale.joins import join_skewed
from mailtrail.sources.folders import materialize

HASH_SEED = 42
# The largest batch that cannot overflow a 16-bit counter.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit fingerprint, with each bit set if over half the shingle hashes set it.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than one
    shingle is treated as a single shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, i, None) for i in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for every row, ignoring other columns.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in the row's connected component. Null and empty texts have fingerprint 0 and are
    matched like any other. Texts are never truncated. Rows that share an id are fingerprinted
    independently. A row with a null id can still connect other rows; `component_id` is null only
    if every id in the component is null. Empty input produces an empty result.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    prepare_workers(docs.sparkSession)
    fingerprints_df = docs.select(
        "doc_id", _compute_fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "fingerprints",
    )
    roots = find_connected_components(
        find_near_duplicate_edges(distinct_df, max_distance), "one", "other"
    )
    components_df = distinct_df.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids = components_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_df = fingerprints_df.join(
        join_skewed(components_df, component_ids, "root"), "fingerprint"
    )
    return labeled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows share that id, the first in text order is kept. Rows with a null id are always
    kept. Documents are joined only against the affected ids, so texts are not shuffled as long as
    that set is small enough for Spark to broadcast.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    id_summary = groups.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
        F.count("*").alias("rows"),
    )
    affected_ids = materialize(
        id_summary.filter(~F.col("stays") | (F.col("rows") > 1)), "duplicates"
    )
    unaffected_df = docs.join(
        affected_ids, docs["doc_id"] == affected_ids["doc_id"], "left_anti"
    )
    repeated_ids = affected_ids.filter("stays")
    if repeated_ids.isEmpty():
        return unaffected_df
    return unaffected_df.unionByName(
        _deduplicate_by_id(docs.join(repeated_ids, "doc_id", "left_semi"))
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    (rank_col,) = unique_column_names(docs, "place")
    row_json = F.to_json(F.struct("*"))
    window = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"), row_json)
    return (
        docs.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def _compute_fingerprint(text_col: str, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash_udf(null_to_empty(text_col).cast("binary"))
