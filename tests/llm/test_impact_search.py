"""Tests that score-at-a-time search exactly matches brute-force search."""

import math

import numpy as np
import pytest

from mailtrail.llm import impact_search, queries
from mailtrail.llm.impact_search import Shard, build_index, to_fixed_point, search
from tests.compare import assert_tables_equal, rows
from tests.llm.corpus import run_sql_spec, make_df, add_extra_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_vectors, k):
    for query_id, query in sorted(query_vectors):
        costs = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(sorted(costs)[:k], 1)
        )


def test_nearest_embeddings_matches_sql_spec(spark, medium_data):
    expected = run_sql_spec(medium_data, "embeddings", "highest_inner_products")
    assert_tables_equal(queries.nearest_embeddings(spark, medium_data), expected)


def test_matches_brute_force_across_shards_and_blocks_with_ties(spark):
    matrix = np.random.default_rng(0).integers(-40, 40, (600, 6))
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist(), start=-300))
    index_df = build_index(
        make_df(spark, VECTORS_SCHEMA, vectors), shard_rows=130, levels=4
    )
    result_df = search(
        index_df, make_df(spark, VECTORS_SCHEMA, vectors[::20]), k=5, block_rows=8
    )
    assert index_df.count() == 5
    assert rows(result_df) == list(brute_force_top_k(vectors, vectors[::20], 5))


@pytest.mark.parametrize("largest, levels", [(1, 32), (3, 1), (200, 32), (10**8, 8)])
def test_shard_top_k_is_exact_regardless_of_quantization(largest, levels):
    matrix = np.random.default_rng(largest).integers(-largest, largest + 1, (2000, 12))
    shard = Shard(
        **impact_search.build_impact_ordered_postings(np.arange(2000), matrix, levels)
    )
    for query in [*matrix[:40], np.zeros(12, np.int64)]:
        expected_ids = np.argsort(-(matrix @ query), kind="stable")[:5]
        ids, scores = shard.top(-1, query, 5)
        assert list(ids) == list(expected_ids) and list(scores) == list(
            matrix[expected_ids] @ query
        )


def test_early_termination_skips_segments_and_prunes_candidates():
    matrix = (np.random.default_rng(1).normal(size=(4000, 64)) * 32).astype(np.int64)
    shard = Shard(
        **impact_search.build_impact_ordered_postings(np.arange(4000), matrix, 32)
    )
    candidates, skipped_segments = shard.possible_members(
        matrix[0], np.arange(1, 4000), 5
    )
    assert skipped_segments > 0 and 5 <= len(candidates) <= 500


def test_handles_null_ragged_oversized_and_duplicate_vectors(spark):
    valid_rows = [(1, [2, -1]), (2, []), (3, [-5]), (4, [1] * 3000), (5, [0, 1])]
    ignored_rows = [
        (6, None),
        (7, [1, None]),
        (None, [9]),
        (8, [2**31]),
        (1, [2, -1]),
        (5, [7, 7]),
    ]
    input_df = add_extra_columns(
        make_df(spark, VECTORS_SCHEMA, valid_rows + ignored_rows),
        "shard",
        "block",
        "own",
        "score",
    )
    assert rows(search(build_index(input_df), input_df, k=9)) == list(
        brute_force_top_k(valid_rows, valid_rows, 9)
    )


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    single_row_df = make_df(spark, VECTORS_SCHEMA, [(1, [0])])
    assert search(build_index(empty_df), single_row_df, 5).isEmpty()
    assert search(build_index(single_row_df), empty_df, 5).isEmpty()


def test_to_fixed_point_rounds_down_and_maps_non_finite_values_to_null(spark):
    input_df = make_df(
        spark, "x array<float>", [([0.5, -0.001, math.nan, -math.inf, None],)]
    )
    assert input_df.select(to_fixed_point("x", 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]
