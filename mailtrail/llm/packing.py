"""Bin-pack document pieces into as few training sequences as possible.

Best-fit decreasing produces the initial packing. A local search then applies single moves,
one-for-one swaps and two-for-one swaps between underfull bins whenever they increase the sum of
squared bin loads. This concentrates the free space in a few bins until those are empty.

Pieces are hash-partitioned into groups of bounded size, which are packed independently. Each group
has the length distribution of the whole corpus, so the overhead is about one sequence per group.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.llm.workers import prepare_workers
from mailtrail.session import shuffle_partitions
from mailtrail.sources.folders import materialize


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    group_pieces: int = 16_384,
    max_sweeps: int = 30,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length`, packing contiguously from offset 0.

    Every row, including duplicates, is placed exactly once. Existing output columns are overwritten
    and all others are preserved. Pieces of equal length are placed in input order. Null and negative
    lengths count as zero. A piece of `capacity` or longer gets its own sequence and skips the
    shuffle. The search stops at the lower bound, when no swap improves the packing, or after
    `max_sweeps` passes over a group's bins.
    """
    spark = pieces.sparkSession
    prepare_workers(spark)
    indexed_df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"),
        F.greatest(F.col("length").cast("long"), F.lit(0)).alias("size"),
        F.monotonically_increasing_id().alias("row"),
    )
    materialized_df = materialize(indexed_df, "pieces")
    full_length_df = materialized_df.filter(F.col("size") >= capacity).select(
        "piece",
        F.col("row").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    short_df = materialized_df.filter(F.col("size") < capacity)
    num_groups = math.ceil(max(short_df.count(), 1) / group_pieces)

    def pack_group(group: pa.Table) -> pa.Table:
        placement = _compute_placement(
            group["row"].to_numpy(), group["size"].to_numpy(), capacity, max_sweeps
        )
        return pa.table([group["row"], *placement], ["row", "sequence_id", "offset"])

    # Send only sizes to the Python workers. Token ids are joined back later, as a join can spill.
    placements_df = (
        short_df.select(
            "row", "size", F.pmod(F.xxhash64("row"), F.lit(num_groups)).alias("group")
        )
        .repartition(min(4 * num_groups, shuffle_partitions(spark)), "group")
        .groupBy("group")
        .applyInArrow(pack_group, "row long, sequence_id long, offset long")
    )
    packed_df = short_df.join(placements_df, "row").select(*full_length_df.columns)
    return packed_df.union(full_length_df).select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' `doc_ids` and `lengths` in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", ids, "parts.doc_id", "parts.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


def _compute_placement(
    row_ids: np.ndarray, lengths: np.ndarray, capacity: int, max_sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence id (the row id of the sequence's first piece) and offset."""
    by_length = np.lexsort((-row_ids, lengths))
    sizes = lengths[by_length]
    bins = improve_by_swaps(
        sizes, best_fit_decreasing(sizes, capacity), capacity, max_sweeps
    )
    by_bin = np.argsort(bins, kind="stable")[::-1]
    order = by_length[by_bin]
    starts = np.cumsum(sizes[by_bin]) - sizes[by_bin]
    _, first_in_bin, bin_index = np.unique(
        bins[by_bin], return_index=True, return_inverse=True
    )
    sequence_ids = np.empty_like(row_ids)
    offsets = np.empty_like(row_ids)
    sequence_ids[order] = row_ids[order][first_in_bin][bin_index]
    offsets[order] = starts - starts[first_in_bin][bin_index]
    return sequence_ids, offsets


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each piece, largest first, to the fullest bin that fits. `sizes` must be ascending."""
    bins = np.empty(len(sizes), np.int64)
    num_bins = 0
    by_free_space = []
    for piece, size in reversed(list(enumerate(sizes.tolist()))):
        best_idx = bisect_left(by_free_space, (size, 0))
        free_space, bin_id = (
            by_free_space.pop(best_idx)
            if best_idx < len(by_free_space)
            else (capacity, num_bins)
        )
        insort(by_free_space, (free_space - size, bin_id))
        bins[piece], num_bins = bin_id, max(num_bins, bin_id + 1)
    return bins


def improve_by_swaps(
    sizes: np.ndarray, bins: np.ndarray, capacity: int, max_sweeps: int
) -> np.ndarray:
    """Improve a packing by local search. `sizes` must be ascending.

    The sum of squared bin loads never decreases, and the number of bins never increases.
    """
    bins = bins.copy()
    lower_bound = max(
        math.ceil(sizes.sum() / capacity), np.count_nonzero(2 * sizes > capacity)
    )
    for _ in range(max_sweeps):
        loads = np.bincount(bins, sizes).astype(np.int64)
        if np.count_nonzero(loads) <= lower_bound:
            break
        movable_pieces = np.flatnonzero(loads[bins] < capacity)
        search = UnderfullBins(
            sizes[movable_pieces], bins[movable_pieces], loads, capacity
        )
        if not search.sweep():
            break
        bins[movable_pieces] = search.bins
    return bins


class UnderfullBins:
    """Local search state. Pieces are sorted by size, so swap candidates form a contiguous slice."""

    def __init__(
        self, sizes: np.ndarray, bins: np.ndarray, loads: np.ndarray, capacity: int
    ):
        self.sizes = sizes
        self.bins = bins
        self.fills = loads
        self.capacity = capacity
        self.size_of = sizes.tolist().__getitem__
        self.first_of_size = np.searchsorted(sizes, np.arange(capacity + 2)).tolist()
        self.members = defaultdict(list)
        for piece, bin_id in enumerate(bins.tolist()):
            self.members[bin_id].append(piece)

    def sweep(self) -> int:
        """Apply the best swap for each bin, emptiest first, and return the number of swaps made."""
        return sum(
            map(self._exchange, sorted(self.members, key=self.fills.__getitem__))
        )

    def _exchange(self, bin_id: int) -> bool:
        if not 0 < self.fills[bin_id] < self.capacity:
            return False
        gain, incoming, outgoing = max(
            (*self._best_trade(bin_id, subset), subset)
            for subset in self._offers(bin_id)
        )
        if gain <= 0:
            return False
        other_bin = int(self.bins[incoming])
        self._move(incoming, other_bin, bin_id)
        for piece in outgoing:
            self._move(piece, bin_id, other_bin)
        return True

    def _offers(self, bin_id: int) -> Iterator[tuple[int, ...]]:
        """Yield subsets of zero, one or two pieces to swap out of a bin, deduplicated by size."""
        by_size = groupby(sorted(self.members[bin_id]), self.size_of)
        size_groups = [list(islice(pieces, 2)) for _, pieces in by_size]
        representatives = [pieces[0] for pieces in size_groups]
        yield ()
        yield from combinations(representatives, 1)
        yield from combinations(representatives, 2)
        yield from (tuple(pieces) for pieces in size_groups if len(pieces) == 2)

    def _best_trade(self, bin_id: int, outgoing: tuple[int, ...]) -> tuple[int, int]:
        """Find the best piece to swap in for `outgoing`; return (half the squared-load gain, piece).

        Only pairs are swapped for a smaller piece. For a single piece, that swap is evaluated when
        the other bin is processed.
        """
        outgoing_size = sum(map(self.size_of, outgoing))
        load = int(self.fills[bin_id])
        low = 0 if len(outgoing) == 2 else self.first_of_size[outgoing_size + 1]
        high = self.first_of_size[outgoing_size + self.capacity - load + 1]
        if low >= high:
            return 0, 0
        other_bins = self.bins[low:high]
        load_deltas = self.sizes[low:high] - outgoing_size
        other_loads = self.fills[other_bins] - load_deltas
        gains = (
            load_deltas
            * (load - other_loads)
            * ((other_bins != bin_id) & (other_loads <= self.capacity))
        )
        best_idx = int(gains.argmax())
        return int(gains[best_idx]), low + best_idx

    def _move(self, piece: int, source: int, target: int) -> None:
        self.members[source].remove(piece)
        self.members[target].append(piece)
        self.bins[piece] = target
        self.fills[source] -= self.sizes[piece]
        self.fills[target] += self.sizes[piece]
