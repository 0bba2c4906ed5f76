"""Hamming-distance similarity join over 64-bit fingerprints, using the anchor-points algorithm.

See Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (ICDT
2014). The anchors form a Hamming code: the words whose set-bit positions XOR to zero. Flipping the
bit indexed by this XOR (the syndrome) maps any word to its home anchor, so the covering radius is
1. A fingerprint within `d` bits of another is within `1 + d` bits of the other's home anchor. Each
fingerprint is therefore indexed under its home anchor (the build side, flagged `resident`) and
probes every anchor within `1 + d` bits. An anchor indexes at most 64 fingerprints, even under skew.

At `d = 2` a fingerprint probes about 680 anchors. To keep this fan-out out of the shuffle, anchors
are grouped into cells by their leading bits. A fingerprint is shuffled once to each cell containing
anchors it must probe, and is expanded to those anchors within the task.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail.llm.workers import expand_ranges, prepare_workers
from mailtrail.session import shuffle_partitions

BITS = 64
COVERING_RADIUS = 1
MAX_DISTANCE = 3

_FEWEST_CELL_BITS, _MOST_CELL_BITS = 4, 20
_PROBE_BATCH_SIZE = 2**18
# One mask per syndrome bit, selecting the positions whose index has that bit set.
_PARITY_MASKS = np.array(
    [sum(1 << pos for pos in range(BITS) if pos >> bit & 1) for bit in range(6)],
    np.uint64,
)


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, build_rows_per_task: int = 2**18
) -> DataFrame:
    """Return `(one, other)` edges between distinct `fingerprint` values within `max_distance` bits.

    Each task reduces its pairs to a spanning forest, so the edge count grows linearly with the size
    of a dense near-duplicate cluster. An edge may thus stand for a path of near pairs; the connected
    components are unchanged. The input is scanned three times and should be materialized.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    spark = fingerprints_df.sparkSession
    prepare_workers(spark)
    target_cells = 2 * max(fingerprints_df.count(), 1) / build_rows_per_task
    cell_bits = min(
        max(math.ceil(math.log2(target_cells)), _FEWEST_CELL_BITS), _MOST_CELL_BITS
    )
    reach = COVERING_RADIUS + max_distance
    return (
        _replicate_to_cells(fingerprints_df, reach, cell_bits, build_rows_per_task)
        .repartition(shuffle_partitions(spark), "cell", "slice")
        .sortWithinPartitions("cell", "slice", F.desc("resident"), "fingerprint")
        .mapInArrow(
            partial(_find_edges_in_cells, reach=reach, cell_bits=cell_bits),
            "one long, other long",
        )
    )


def compute_syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the positions of a word's set bits."""
    masks = enumerate(_PARITY_MASKS.view(np.int64).tolist())
    return sum(
        F.shiftleft(F.bit_count(word.bitwiseAND(mask)) % 2, bit) for bit, mask in masks
    )


@cache
def build_flip_masks_by_route(
    reach: int, cell_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all XOR masks with at most `reach` set bits and their routing keys, sorted by key.

    A mask maps a word to an anchor if both have the same syndrome. Its routing key is that syndrome
    concatenated with the mask's leading `cell_bits` bits, which give the change in cell id.
    """
    bit_combinations = (
        bits for count in range(reach + 1) for bits in combinations(range(BITS), count)
    )
    flip_masks = np.array(
        [sum(1 << pos for pos in bits) for bits in bit_combinations], np.uint64
    )
    syndromes = (np.bitwise_count(flip_masks[:, None] & _PARITY_MASKS) % 2) @ (
        1 << np.arange(6)
    )
    routing_keys = syndromes << cell_bits | _get_cell_ids(flip_masks, cell_bits)
    order = np.argsort(routing_keys, kind="stable")
    return flip_masks[order], routing_keys[order]


def _get_cell_ids(words: np.ndarray, cell_bits: int) -> np.ndarray:
    return (words >> np.uint64(BITS - cell_bits)).astype(np.int64)


def _replicate_to_cells(
    fingerprints_df: DataFrame, reach: int, cell_bits: int, build_rows_per_task: int
) -> DataFrame:
    """Replicate each fingerprint to every cell it probes, salting skewed cells into slices.

    Both broadcast tables have a fixed upper bound: 64 x 6,196 routing keys and 2^20 cells.
    """
    word = F.col("fingerprint")
    home_anchor = word.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("syndrome"))
    )
    assigned_df = fingerprints_df.select(
        word, compute_syndrome(word).alias("syndrome")
    ).withColumn("home_cell", F.shiftrightunsigned(home_anchor, BITS - cell_bits))
    syndromes, cell_deltas = np.divmod(
        np.unique(build_flip_masks_by_route(reach, cell_bits)[1]), 2**cell_bits
    )
    routing_df = fingerprints_df.sparkSession.createDataFrame(
        pa.table({"syndrome": syndromes.astype(np.int32), "change": cell_deltas})
    )
    skewed_cells_df = (
        assigned_df.groupBy(F.col("home_cell").alias("cell"))
        .agg(F.ceil(F.count("*") / build_rows_per_task).alias("slices"))
        .filter(F.col("slices") > 1)
    )
    source_cell = F.shiftrightunsigned(word, BITS - cell_bits)
    num_slices = F.coalesce("slices", F.lit(1))
    is_build_side = (F.col("cell") == F.col("home_cell")) & (
        F.col("slice") == F.pmod(F.xxhash64(word), num_slices)
    )
    return (
        assigned_df.join(F.broadcast(routing_df), "syndrome")
        .withColumn("cell", source_cell.bitwiseXOR(F.col("change")))
        .join(F.broadcast(skewed_cells_df), "cell", "left")
        .withColumn("slice", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .select(
            "cell",
            "slice",
            is_build_side.cast("int").alias("resident"),
            "fingerprint",
            "syndrome",
        )
    )


def _find_edges_in_cells(
    batches: Iterable[pa.RecordBatch], reach: int, cell_bits: int
) -> Iterator[pa.RecordBatch]:
    """Index the build side of one cell slice at a time, and stream its probe rows against it."""
    for (cell, _), slice_groups in groupby(
        _iter_key_groups(batches), key=lambda group: group[0][:2]
    ):
        index = None
        for is_build_side, side_groups in groupby(
            slice_groups, key=lambda group: group[0][2]
        ):
            chunks = (rows for _, rows in side_groups)
            if is_build_side:
                chunks = list(chunks)
                index = _AnchorIndex(np.concatenate(chunks), cell, reach, cell_bits)
            for probe_rows in chunks if index else ():
                src, dst = index.links(probe_rows).view(np.int64)
                yield pa.record_batch({"one": src, "other": dst})


def _iter_key_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield consecutive `(fingerprint, syndrome)` rows grouped by `[cell, slice, resident]`."""
    for batch in batches:
        rows = np.column_stack([column.to_numpy() for column in batch.columns])
        boundaries = np.flatnonzero(np.diff(rows[:, :3], axis=0).any(axis=1)) + 1
        for group in np.split(rows, boundaries):
            yield group[0, :3].tolist(), group[:, 3:]


class _AnchorIndex:
    """In-memory index of a cell's build-side fingerprints, keyed by home anchor."""

    def __init__(self, build_rows: np.ndarray, cell: int, reach: int, cell_bits: int):
        words, syndromes = build_rows.T.astype(np.uint64)
        home_anchors = words ^ (np.uint64(1) << syndromes)
        order = np.argsort(home_anchors)
        self.homes = home_anchors[order]
        self.residents = words[order]
        self.cell = cell
        self.cell_bits = cell_bits
        self.max_distance = reach - COVERING_RADIUS
        self.flips, self.routes = build_flip_masks_by_route(reach, cell_bits)

    def links(self, probe_rows: np.ndarray) -> np.ndarray:
        num_chunks = math.ceil(
            len(probe_rows) * len(self.flips) / BITS / _PROBE_BATCH_SIZE
        )
        forests = [
            _build_spanning_forest(self._near_pairs(chunk))
            for chunk in np.array_split(probe_rows, num_chunks)
        ]
        return _build_spanning_forest(np.concatenate(forests, axis=1))

    def _near_pairs(self, probe_rows: np.ndarray) -> np.ndarray:
        words = probe_rows[:, 0].astype(np.uint64)
        routing_keys = probe_rows[:, 1] << self.cell_bits | (
            _get_cell_ids(words, self.cell_bits) ^ self.cell
        )
        probe_idx, mask_idx = _find_matching_indices(routing_keys, self.routes)
        anchors = words[probe_idx] ^ self.flips[mask_idx]
        is_indexed = (
            self.homes.take(np.searchsorted(self.homes, anchors), mode="clip")
            == anchors
        )
        anchor_idx, build_idx = _find_matching_indices(anchors[is_indexed], self.homes)
        src = words[probe_idx[is_indexed][anchor_idx]]
        dst = self.residents[build_idx]
        is_match = (src > dst) & (np.bitwise_count(src ^ dst) <= self.max_distance)
        return np.stack([src[is_match], dst[is_match]])


def _find_matching_indices(
    probe_keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Equi-join two arrays and return the indices of the matching pairs in each."""
    return expand_ranges(
        sorted_keys.searchsorted(probe_keys),
        sorted_keys.searchsorted(probe_keys, "right"),
    )


def _build_spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Reduce pairs to one edge from each node to the smallest node in its connected component."""
    nodes, node_indices = np.unique(pairs, return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return np.stack([nodes[is_non_root], nodes[roots][is_non_root]])
