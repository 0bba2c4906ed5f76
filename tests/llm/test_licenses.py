"""Tests for license scanning, including that pruning misses no match found by brute force."""

import random
import textwrap

import pytest

from mailtrail.llm import queries
from mailtrail.llm.license_templates import LICENSE_TEMPLATES
from mailtrail.llm.licenses import scan_licenses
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

LICENSE_TEXTS = dict(reversed(LICENSE_TEMPLATES))


def best_dice_score(text, template, threshold):
    text_bigrams, template_bigrams = (
        list(zip(words, words[1:])) for words in (text.split(), template.split())
    )
    max_length = len(template_bigrams) * (2 - threshold) / threshold
    passages = [
        set(text_bigrams[start:end])
        for end in range(len(text_bigrams) + 1)
        for start in range(end)
        if end - start <= max_length
    ]
    best_score = max(
        (
            2 * len(p & set(template_bigrams)) / (len(p) + len(set(template_bigrams)))
            for p in passages
        ),
        default=0,
    )
    return best_score if best_score >= threshold else None


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_best_dice_score_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    template = "a b c d a b e f g c h"
    texts = []
    for _ in range(300):
        words = template.split()
        for _ in range(rng.randint(0, 7)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randint(0, 2)] = rng.choices(
                "abcdefxyz", k=rng.randint(0, 4)
            )
        texts.append(" ".join(words))
    actual = rows(
        scan_licenses(make_documents_df(spark, texts), [("T", template)], threshold),
        "doc_id",
        "dice",
    )
    assert actual == [
        (doc_id, best_dice_score(text, template, threshold))
        for doc_id, text in enumerate(texts)
    ]
    assert 30 < sum(dice is not None for _, dice in actual) < 295


def test_distinguishes_similar_templates_inside_code_comments(spark):
    comments = [
        textwrap.indent(textwrap.fill(text.upper(), 40), " * ")
        for _, text in LICENSE_TEMPLATES
    ]
    result_df = scan_licenses(
        make_documents_df(
            spark, [f"{generate_text(1)}\n{c}\n{generate_text(2)}" for c in comments]
        )
    )
    actual = rows(result_df.select("doc_id", "matches.license", "dice"))
    assert actual == [
        (doc_id, [license_id], 1.0)
        for doc_id, (license_id, _) in enumerate(LICENSE_TEMPLATES)
    ]


def test_detects_modified_and_multiple_licenses_but_ignores_mentions(spark):
    modified_text = LICENSE_TEXTS["BSD-3-Clause"].replace(
        "THE COPYRIGHT HOLDER", "NORTHWIND LTD"
    )
    texts = [
        modified_text,
        f"All rights reserved. Released under the MIT Licence. {LICENSE_TEXTS['GPL-2.0']}",
        "The MIT License is shorter than the GNU General Public License, and all rights matter.",
    ]
    actual = rows(
        scan_licenses(make_documents_df(spark, texts)).select(
            "doc_id", "matches.license", "restricted"
        )
    )
    assert actual == [
        (0, ["BSD-3-Clause"], False),
        (1, ["GPL-2.0", "MIT", "LicenseRef-All-Rights-Reserved"], True),
        (2, [], False),
    ]


def test_license_findings_flags_exactly_the_documents_with_a_notice(spark, medium_data):
    docs_df = queries.read_corpus_table(spark, medium_data, "documents")
    licensed_df = queries.license_findings(spark, medium_data).filter(
        "license IS NOT NULL"
    )
    assert rows(licensed_df, "doc_id") == rows(
        docs_df.filter("text RLIKE '(?i)license|rights reserved'"), "doc_id"
    )


def test_handles_nulls_long_text_ties_duplicates_and_column_collisions(spark):
    input_rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        *[(4, "a b c")] * 2,
        (None, generate_text(0, 150_000) + " a b c"),
    ]
    docs_df = add_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [make_document(*row) for row in input_rows]),
        "license",
        "_hits",
    )
    result_df = scan_licenses(
        docs_df, [("B", "a b c"), ("A", "a, b, c"), ("too short", "a")]
    )
    assert rows(result_df, "doc_id", "license") == [
        (1, None),
        (2, None),
        (3, None),
        (4, "B"),
        (4, "B"),
        (None, "B"),
    ]
    assert preserves_extra_columns(result_df, "_hits")


def test_handles_empty_input_and_empty_template_list(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    assert rows(scan_licenses(make_documents_df(spark, ["a b"]), []), "license") == [
        (None,)
    ]
