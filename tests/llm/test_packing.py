"""Tests for tokenizing documents into pieces and bin-packing the pieces into sequences."""

import math
import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mailtrail.llm import queries, tokens
from mailtrail.llm.packing import (
    UnderfullBins,
    assemble_sequences,
    best_fit_decreasing,
    improve_by_swaps,
    pack_pieces,
)
from mailtrail.llm.tokens import get_text_encoder, tokenize_into_pieces
from tests.compare import rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document,
    make_documents_df,
    preserves_extra_columns,
    make_df,
    generate_text,
    add_extra_columns,
)

WORD_LEVEL_TOKENIZER_BYTES = Path(queries.get_tokenizer_path()).read_bytes()
TOKENIZER = Tokenizer.from_buffer(WORD_LEVEL_TOKENIZER_BYTES)
EDGE_CASE_FRAGMENTS = [
    *"aZéßÿªµİΣ .,!?'\n\t\x1c\x85\xa0\u0301\u20285世😀",
    "'s",
    "<|endoftext|>",
    "word" * 11,
]


def encode_token_ids(text, tokenizer=TOKENIZER):
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
    ).tobytes()


def get_sequence_lengths(packed):
    """Return sorted token counts per sequence, asserting pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in rows(packed, "sequence_id", "offset", "length"):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return sorted(lengths.values())


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
def test_cached_encoder_matches_tokenizer(text):
    assert get_text_encoder(WORD_LEVEL_TOKENIZER_BYTES)(
        text.encode()
    ) == encode_token_ids(text)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 9)
    get_text_encoder.cache_clear()
    text = ". ".join(generate_text(seed % 7, 5).title() for seed in range(40))
    assert get_text_encoder(WORD_LEVEL_TOKENIZER_BYTES)(
        text.encode()
    ) == encode_token_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_text():
    tokenizer_bytes = Path(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    ).read_bytes()
    text = "Two  spaces,\n\nthen more"
    assert get_text_encoder(tokenizer_bytes)(text.encode()) == encode_token_ids(
        text, Tokenizer.from_buffer(tokenizer_bytes)
    )


def test_query_packs_all_pieces_near_optimally(spark, medium_data):
    expected = []
    for doc_id, text, *_ in rows(
        queries.read_corpus_table(spark, medium_data, "documents")
    ):
        ids = encode_token_ids(text) + bytes(4)
        pieces = [ids[i : i + 4 * 2048] for i in range(0, len(ids), 4 * 2048)]
        expected += [
            (doc_id, n, 2048 * n, len(p) // 4, zlib.crc32(p))
            for n, p in enumerate(pieces)
        ]
    packed = queries.packed_sequences(spark, medium_data).toArrow()
    assert rows(packed, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    sizes = get_sequence_lengths(packed)
    assert sizes[-1] == 2048 and len(sizes) <= math.ceil(sum(sizes) / 2048) + 1


@pytest.mark.parametrize(
    "sizes, bins, fills",
    [
        pytest.param([3, 7], [0, 1], [10], id="move"),
        pytest.param([4, 5, 5], [0, 0, 1], [4, 10], id="one for one"),
        pytest.param([2, 2, 5, 5], [0, 0, 0, 1], [4, 10], id="two for a larger one"),
        pytest.param(
            [3, 3, 3, 3, 4, 4], [2, 1, 1, 1, 0, 0], [10, 10], id="until a bin is empty"
        ),
    ],
)
def test_local_search_moves_and_swaps_items(sizes, bins, fills):
    search = UnderfullBins(
        np.array(sizes), np.array(bins), np.bincount(bins, sizes).astype(int), 10
    )
    while search.sweep():
        assert search.fills.max() <= 10
    assert sorted(filter(None, np.bincount(search.bins, sizes))) == fills


def test_swaps_at_least_halve_best_fit_gap_to_lower_bound():
    gaps = []
    for min_size, max_size in [(400, 1000), (273, 1365), (200, 700)]:
        sizes = np.sort(np.random.default_rng(0).integers(min_size, max_size, 1500))
        initial = best_fit_decreasing(sizes, 2048)
        improved = improve_by_swaps(sizes, initial, 2048, 30)
        assert np.bincount(improved, sizes).max() <= 2048 and len(set(improved)) < len(
            set(initial)
        )
        gaps.append(
            [
                len(set(bins)) - math.ceil(sizes.sum() / 2048)
                for bins in (initial, improved)
            ]
        )
    gap_before, gap_after = np.sum(gaps, axis=0)
    assert gap_after <= gap_before / 2


@settings(deadline=None)
@given(st.lists(st.integers(0, 19), min_size=1, max_size=40))
def test_local_search_never_exceeds_capacity_or_lowers_squared_fill(item_sizes):
    sizes = np.sort(item_sizes)
    fills = np.bincount(improve_by_swaps(sizes, np.arange(len(sizes)), 20, 30), sizes)
    assert fills.max() <= 20 and (fills**2).sum() >= (sizes**2).sum()


def test_groups_are_packed_independently_with_distinct_sequence_ids(spark):
    lengths = np.random.default_rng(1).integers(1, 101, 3000).tolist()
    pieces = make_df(
        spark, "doc_id long, length long", [(7, length) for length in lengths]
    )
    packed = pack_pieces(
        add_extra_columns(pieces, "offset", "_row", "_group"), 100, group_pieces=500
    )
    sizes = get_sequence_lengths(packed)
    assert sum(sizes) == sum(lengths) and sizes[-1] == 100
    assert len(sizes) < 1.04 * sum(lengths) / 100
    assert preserves_extra_columns(packed, "_row", "_group")


def test_invalid_lengths_count_as_zero_and_oversized_pieces_get_own_sequence(spark):
    packed = pack_pieces(
        make_df(spark, "length long", [(None,), (-1,), (9,), (25,)]), 10
    )
    assert rows(packed, "length", "offset") == [(-1, 9), (9, 0), (25, 0), (None, 9)]


def test_edge_case_documents_round_trip_through_sequences(spark):
    input_rows = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        *[(5, "b")] * 2,
        (None, generate_text(0, 9000)),
    ]
    docs = add_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [make_document(*row) for row in input_rows]),
        "ids",
        "length",
    )
    packed = pack_pieces(
        tokenize_into_pieces(docs, queries.get_tokenizer_path(), capacity=16),
        capacity=16,
    )
    sequences = dict(rows(assemble_sequences(packed), "sequence_id", "ids"))
    actual = defaultdict(bytes)
    expected = defaultdict(bytes)
    placements = rows(packed, "doc_id", "piece", "sequence_id", "offset", "length")
    for doc_id, _, sequence_id, offset, length in placements:
        actual[doc_id] += sequences[sequence_id][4 * offset : 4 * (offset + length)]
    for doc_id, text in input_rows:
        expected[doc_id] += encode_token_ids(text or "") + bytes(4)
    assert actual == expected
    assert rows(packed.filter("doc_id IN (3, 4)"), "doc_id", "length") == [
        (3, 16),
        (4, 1),
        (4, 16),
    ]


def test_empty_input(spark):
    assert pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, []), queries.get_tokenizer_path())
    ).isEmpty()
