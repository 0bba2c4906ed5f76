"""Tests for SimHash fingerprints and anchor-based near-duplicate grouping."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from mailtrail.llm import anchors, queries
from mailtrail.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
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


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_pairs(fingerprints, max_distance):
    unsigned = np.array(
        [fingerprint % 2**64 for fingerprint in fingerprints], np.uint64
    )
    return np.argwhere(
        np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    ).tolist()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\r\n",
        "One",
        "ÉA  b",
        "a b c d",
        "a\x0bb\x0cc\x1cd\xa0e",
        "a b " * 40_000,
    ],
    ids=len,
)
def test_simhash_matches_reference(text):
    assert simhash(text.encode(), 3) % 2**64 == reference_simhash(text)


def test_every_fingerprint_has_anchor_within_covering_radius(spark):
    fingerprint = F.xxhash64("id")
    anchor = fingerprint.bitwiseXOR(
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), anchors.compute_syndrome(fingerprint)
        )
    )
    anchors_df = spark.range(500).select(anchor.alias("home"))
    assert rows(
        anchors_df.select(anchors.compute_syndrome(F.col("home"))).distinct()
    ) == [(0,)]


@pytest.mark.parametrize(
    "distance, residents", [(0, 999), (1, 999), (2, 999), (2, 10), (3, 999)]
)
def test_edges_yield_same_components_as_brute_force(spark, distance, residents):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1}
    for _ in range(25):
        fingerprint = rng.getrandbits(64)
        for _ in range(25):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            fingerprints.add(fingerprint)
    signed = [
        fingerprint - (fingerprint >> 63 << 64)
        for fingerprint in fingerprints | set(range(200))
    ]
    fingerprints_df = make_df(
        spark, "fingerprint long", [(fingerprint,) for fingerprint in signed]
    )
    edges = rows(
        anchors.find_near_duplicate_edges(fingerprints_df, distance, residents)
    )
    expected = [
        (signed[i], signed[j]) for i, j in brute_force_near_pairs(signed, distance)
    ]
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected)


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    dense_cluster = spark.range(4096).toDF("fingerprint")
    assert anchors.find_near_duplicate_edges(dense_cluster, 2).count() < 3 * 4096


def test_query_matches_brute_force(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    ids, texts = zip(
        *rows(queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    fingerprints = [reference_simhash(text) for text in texts]
    component_ids = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in brute_force_near_pairs(fingerprints, 2)]
    )
    expected = [
        (n, f"{fingerprint:016x}", component_ids[n])
        for n, fingerprint in zip(ids, fingerprints)
    ]
    assert rows(queries.near_duplicates(spark, data_dir)) == expected


@pytest.fixture
def odd(spark):
    long_text = generate_text(1, 30_000)
    other_text = generate_text(2)
    input_rows = [
        (7, long_text),
        (3, long_text.replace("a", "A") + " more"),
        (5, None),
        (4, " "),
        (None, long_text),
    ]
    input_rows += [(8, other_text), (8, other_text), (None, generate_text(3))]
    return add_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [make_document(*row) for row in input_rows]),
        "fingerprint",
        "stays",
        "_place",
    )


def test_groups_near_duplicates_blank_texts_and_null_or_duplicate_ids(odd):
    actual = rows(find_near_duplicate_groups(odd), "doc_id", "component_id")
    assert actual == [
        (3, 3),
        (4, 4),
        (5, 4),
        (7, 3),
        (8, 8),
        (8, 8),
        (None, 3),
        (None, None),
    ]


def test_keeps_one_document_per_group_and_preserves_columns(odd):
    deduplicated = drop_near_duplicates(odd)
    assert rows(deduplicated, "doc_id") == [(3,), (4,), (8,), (None,), (None,)]
    assert deduplicated.columns == odd.columns and preserves_extra_columns(
        deduplicated, "fingerprint", "stays", "_place"
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
