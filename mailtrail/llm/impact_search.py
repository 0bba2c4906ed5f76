"""Exact top-k inner product search, evaluated score-at-a-time over an impact-ordered index.

See Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts" (SIGIR 2006). Each component
is quantised to an impact, and the vectors that share an impact in a dimension form a segment of
postings. A query adds segments to accumulators in descending order of absolute score contribution.
The unread segments and the quantisation error have a known upper bound, so vectors that cannot
reach the top k are safely pruned. The remaining candidates are rescored exactly.

The index is split into shards and the queries into blocks. A task processes one tile (a shard and
a block) at a time.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtrail.llm.columns import with_temp_column
from mailtrail.llm.workers import expand_ranges, prepare_workers
from mailtrail.session import shuffle_partitions
from mailtrail.sources.folders import materialize

_INDEX_SCHEMA = (
    "shard long, ids array<long>, components array<int>, rounding array<long>, "
    "dimensions array<long>, impacts array<long>, sizes array<long>, postings array<int>"
)
# Fractions of the postings after which to prune candidates and check for early termination.
_EARLY_STOP_CHECKPOINTS = (0.1, 0.3, 0.5, 0.6, 0.7, 0.85)
# Keep reading postings while more than this fraction of a shard's vectors are still candidates.
_RESCORE_FRACTION = 1 / 8


def to_fixed_point(embedding: Column | str, scale: int) -> Column:
    """Convert each component to `floor(scale * x)`, or to null if it is null or not finite."""
    return F.transform(
        embedding,
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale)),
    )


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, levels: int = 32
) -> DataFrame:
    """Build a materialised index, one row per shard, from integer `(vec_id, vector)` rows.

    A row is dropped if its id, its vector or any component is null, or if its norm is at least
    2^31, where scores could overflow. Short and empty vectors are zero-padded. Rows are deduplicated
    by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    prepare_workers(vectors.sparkSession)
    num_shards = math.ceil(max(vectors.count(), 1) / shard_rows)

    def build_shard(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        arrays = build_impact_ordered_postings(*_to_padded_matrix(rows), levels)
        return pa.table(
            {"shard": [key[0].as_py()], **{name: [a] for name, a in arrays.items()}}
        )

    sharded_df = _filter_valid_vectors(vectors).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
    )
    return materialize(
        sharded_df.groupBy("shard").applyInArrow(build_shard, _INDEX_SCHEMA),
        "impact-index",
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return up to `k` `(query_id, rank, vec_id, score)` rows per query, ranked by inner product.

    Queries are `(vec_id, vector)` rows, validated as in `build_index`. A query never matches the
    vector with its own id, and ties are broken by the smaller id. The result is empty if the index
    is empty or there are no queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = index.sparkSession
    prepare_workers(spark)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = math.ceil(max(queries.count(), 1) / block_rows)
    block_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    tiled_dfs = (
        index.withColumn("block", _explode_range(num_blocks)),
        _filter_valid_vectors(queries)
        .withColumn("block", block_id)
        .withColumn("shard", _explode_range(num_shards)),
    )
    # Tiles are small but compute-heavy, so fix the partition count to prevent coalescing by size.
    num_partitions = min(4 * num_shards * num_blocks, 4 * shuffle_partitions(spark))
    left, right = (
        df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
        for df in tiled_dfs
    )
    candidates_df = left.cogroup(right).applyInArrow(
        lambda shard, query_block: _search_tile(shard, query_block, k),
        "query_id long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = candidates_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("vector").cast("array<long>")
    typed_df = with_temp_column(vectors.select("vec_id", "vector"), "own", vector)
    squared_norm = F.aggregate(
        "own", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.filter(
        F.col("vec_id").isNotNull() & (squared_norm < 2.0**62)
    ).select(F.col("vec_id").cast("long"), F.col("own").alias("vector"))


def _to_padded_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a zero-padded matrix with one row per id."""
    vectors = rows["vector"].combine_chunks()
    ids = rows["vec_id"].to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(ids), max(lengths.max(), 1)), np.int64)
    matrix[expand_ranges(np.zeros_like(lengths), lengths)] = (
        vectors.flatten().to_numpy()
    )
    order = np.lexsort(matrix.T[::-1])
    unique_ids, first_indices = np.unique(ids[order], return_index=True)
    return unique_ids, matrix[order[first_indices]]


def build_impact_ordered_postings(
    ids: np.ndarray, matrix: np.ndarray, levels: int
) -> dict[str, np.ndarray]:
    """Build the index arrays for one shard. Components that quantise to zero get no posting."""
    step = max(1, math.ceil(np.abs(matrix).max() / levels))
    quantised = (matrix + step // 2) // step * step
    rows, dimensions = np.nonzero(quantised)
    impacts = quantised[rows, dimensions]
    order = np.lexsort((-impacts, dimensions))
    rows = rows[order]
    dimensions = dimensions[order]
    impacts = impacts[order]
    segment_starts = np.flatnonzero(
        np.diff(dimensions, prepend=-1) | np.diff(impacts, prepend=0)
    )
    return {
        "ids": ids,
        "components": matrix.ravel().astype(np.int32),
        "rounding": np.abs(matrix - quantised).max(axis=0),
        "dimensions": dimensions[segment_starts],
        "impacts": impacts[segment_starts],
        "sizes": np.diff(segment_starts, append=len(rows)),
        "postings": rows.astype(np.int32),
    }


def _search_tile(shard_rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if shard_rows.num_rows and queries.num_rows:
        shard_data = shard_rows.drop_columns(["shard", "block"])
        shard = Shard(
            **{
                name: shard_data[name][0].values.to_numpy()
                for name in shard_data.column_names
            }
        )
        for query_id, query in zip(*_to_padded_matrix(queries)):
            ids, scores = shard.top(query_id, query, k)
            results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(
        dict(zip(("query_id", "vec_id", "score"), np.concatenate(results, axis=1)))
    )


class Shard:
    """An in-memory index shard. `dimensions`, `impacts` and `sizes` have one entry per segment."""

    def __init__(self, ids, components, rounding, dimensions, impacts, sizes, postings):
        self.ids, self.rounding = ids, rounding
        self.matrix = components.reshape(len(ids), -1).astype(np.int64)
        self.dimensions = dimensions
        self.impacts = impacts.astype(float)
        self.sizes = sizes
        self.segments = np.split(postings.astype(np.intp), np.cumsum(sizes)[:-1])

    def top(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of this shard's top `k` vectors, excluding `query_id`."""
        num_dims = self.matrix.shape[1]
        query = np.concatenate([query, np.zeros(num_dims, np.int64)])[:num_dims]
        candidates, _ = self.possible_members(
            query, np.flatnonzero(self.ids != query_id), k
        )
        scores = self.matrix[candidates] @ query
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[top_k]], scores[top_k]

    def possible_members(
        self, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Return the candidate rows that could be in the top `k` and the number of unread segments.

        Any `k` exact scores give a lower bound on the k-th best score. A vector can gain at most
        one unread segment per dimension plus the quantisation error, and is pruned if that still
        leaves it below the bound.
        """
        contributions = query[self.dimensions] * self.impacts
        order = np.argsort(-np.abs(contributions))[: np.count_nonzero(contributions)]
        postings = np.cumsum(self.sizes[order])
        checkpoints = np.searchsorted(
            postings, np.multiply(_EARLY_STOP_CHECKPOINTS, postings.max(initial=0))
        )
        # The second term allows for floating-point error when summing very large scores.
        error_bound = (
            np.abs(query) @ self.rounding.astype(float)
            + 1e-12 * np.abs(contributions).sum()
        )
        accumulators = np.zeros(len(self.ids))
        segments_read = 0
        for batch in filter(len, np.split(order, checkpoints)):
            if len(candidates) <= max(k, _RESCORE_FRACTION * len(self.ids)):
                break
            batch_postings = np.concatenate([self.segments[i] for i in batch.tolist()])
            weights = np.repeat(contributions[batch], self.sizes[batch])
            accumulators += np.bincount(batch_postings, weights, len(self.ids))
            segments_read += len(batch)

            max_remaining = np.zeros(len(query))
            np.maximum.at(
                max_remaining,
                self.dimensions[order[segments_read:]],
                contributions[order[segments_read:]],
            )
            current_top_k = candidates[
                np.argpartition(-accumulators[candidates], k)[:k]
            ]
            lower_bound = (self.matrix[current_top_k] @ query).min()
            candidates = candidates[
                accumulators[candidates] + max_remaining.sum() + error_bound
                >= lower_bound
            ]
        return candidates, len(order) - segments_read
