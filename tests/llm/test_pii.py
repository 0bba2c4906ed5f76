"""Tests for PII detection and masking. All names, numbers, addresses and keys are synthetic."""

import hashlib
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailtrail.llm import pii, pii_candidates, queries, semi_crf
from mailtrail.llm.pii_examples import generate_synthetic_lines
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


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(digits):
    terms = (
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])
    )
    return sum(terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19
        and is_luhn_valid(extract_digits(v)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def enumerate_segmentations(num_tokens, num_labels, start=0):
    if start == num_tokens:
        yield []
    for end in range(start + 1, num_tokens + 1):
        for label in range(end > start + 1, num_labels):
            yield from (
                [(start, end, label), *rest]
                for rest in enumerate_segmentations(num_tokens, num_labels, end)
            )


def path_score(path, scores, transitions):
    labels = [0, *(label for _, _, label in path)]
    emission_score = sum(
        scores[start, end - start - 1, label] for start, end, label in path
    )
    return emission_score + transitions[labels[:-1], labels[1:]].sum()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (0é٣", "b.c", "255.", "256", "4111 1111 ", "+1 5550"]
        ),
        max_size=25,
    )
)
def test_pattern_spans_match_reference(fragments):
    assert list(pii.find_pattern_spans("".join(fragments))) == reference_spans(
        "".join(fragments)
    )


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    num_tokens = 5
    num_labels = 3
    scores = rng.normal(size=(num_tokens, semi_crf.MAX_SEGMENT_TOKENS, num_labels))
    scores[:, 0, 0], scores[:, 1:, 0] = 0, -1e4
    transitions = rng.normal(size=(num_labels, num_labels))
    paths = list(enumerate_segmentations(num_tokens, num_labels))
    path_scores = np.array([path_score(path, scores, transitions) for path in paths])

    feature_index = {
        str(position): row for row, position in enumerate(np.ndindex(scores.shape[:2]))
    }
    model = semi_crf.SemiCrf(feature_index, scores.reshape(-1, num_labels), transitions)
    lattice = [
        {n: [str((end - n, n - 1))] for n in range(1, end + 1)}
        for end in range(1, num_tokens + 1)
    ]
    best_path = paths[
        np.argmax(path_scores + [transitions[path[-1][2], 0] for path in paths])
    ]
    assert model.decode(lattice) == [segment for segment in best_path if segment[2]]

    expected = np.zeros_like(scores)
    for path, probability in zip(
        paths, np.exp(path_scores) / np.exp(path_scores).sum()
    ):
        for start, end, label in path:
            expected[start, end - start - 1, label] += probability
    assert np.allclose(
        semi_crf.compute_marginals(scores[None], transitions)[0][0], expected
    )


def test_token_features_are_reused_across_candidates():
    [window] = pii_candidates.find_candidate_windows(" ".join(map(str, range(100))))
    with patch.object(
        pii_candidates, "_sketch", wraps=pii_candidates._sketch
    ) as sketch_spy:
        assert sum(map(len, window.lattice())) == 772
    assert sketch_spy.call_count <= 4 * 100


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"aB7٣é½_@.+( \t\n", " and ", "Ada ", "[at]"]), max_size=30
    )
)
def test_overlapping_span_features_match_reference(fragments):
    text = "".join(fragments)
    for window in pii_candidates.find_candidate_windows(text):
        words = [
            text[start:end] for start, end in window.spans[window.first : window.end]
        ]
        for end, candidates in enumerate(window.lattice(), start=1):
            for length, features in candidates.items():
                span = text[slice(*window.characters(end - length, end))]
                shape = re.sub(
                    r"(.)\1+", r"\1", span.translate(pii_candidates._CHARACTER_CLASSES)
                )
                inner_words = words[end - length + 1 : end - 1]
                assert {
                    f"shape {shape[:30]}",
                    f"classes {''.join(sorted(set(shape)))}",
                    f"plain words {sum(word.isalpha() and word.islower() for word in inner_words)}",
                } <= set(features)


@pytest.mark.parametrize("block_tokens", [1, 3, 8, 50])
def test_decoding_is_independent_of_block_size(block_tokens):
    model = pii.get_default_model()
    line = " ".join(text for text, _ in generate_synthetic_lines(40, seed=2))
    with patch.object(semi_crf, "_BLOCK_TOKENS", len(line)):
        single_block_spans = list(model.spans(line))
    with patch.object(semi_crf, "_BLOCK_TOKENS", block_tokens):
        assert list(model.spans(line)) == single_block_spans != []
    assert model.crf.decode([]) == model.crf.decode([{}, {}]) == []


def test_exact_match_precision_and_recall_on_held_out_lines():
    counts = Counter()
    for text, spans in generate_synthetic_lines(1000, seed=1):
        predicted = set(pii.get_default_model().spans(text))
        counts.update(
            right=len(predicted & set(spans)), found=len(predicted), true=len(spans)
        )
    assert counts["right"] > 0.97 * max(counts["found"], counts["true"])


REDACTION_CASES = {
    "Ring the office on (415) 555-0132 before noon.": "Ring the office on [TELEPHONE] before noon.",
    "😀 jo@example.org, 192.0.2.7 and +44 20 7946 0958": "😀 [EMAIL], [IP] and [PHONE]",
    "Paid by 4111 1111 1111 1111, not 4111111111111112.": "Paid by [CARD], not [ACCOUNT].",
    "Write to jo [at] example [dot] org today": "Write to [MAILBOX] today",
    "We met Dr. Ada Quill, born on 12 March 1984.": "We met Dr. [PERSON], born on [BIRTHDATE].",
    "The parcel went to 221 Maple Street last week.": "The parcel went to [ADDRESS] last week.",
    "Their SSN 078-05-1120 was on the form": "Their SSN [IDENTIFIER] was on the form",
    "set password=Zk8qLm2Vw9Xc4Rt7Yb and go": "set password=[SECRET] and go",
}
NON_PII_TEXTS = [
    "In 1998 the town had 12,400 people, 3.5% more than in 1990.",
    "Licensed under the Apache License, Version 2.0.",
    "The meeting on 2024-03-11 starts at 10:30 in room 214.",
    "It costs $19.99; see pages 33-140 of volume 2.",
]


def test_masking_generalizes_to_unseen_sentences(spark):
    actual = rows(
        pii.mask_personal_data(
            make_documents_df(spark, [*REDACTION_CASES, *NON_PII_TEXTS])
        )
    )
    assert actual == [
        make_document(*pair)
        for pair in enumerate([*REDACTION_CASES.values(), *NON_PII_TEXTS])
    ]


def test_query_reports_pattern_spans_and_ignores_plain_prose(spark, medium_data):
    texts = rows(
        queries.read_corpus_table(spark, medium_data, "documents"), "doc_id", "text"
    )
    actual = rows(queries.personal_data(spark, medium_data))
    assert len(actual) == len(texts)
    for (doc_id, text), (*summary, spans) in zip(texts, actual):
        pattern_spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in pattern_spans
        )
        counts = [sum(span[0] == kind for span in pattern_spans) for kind in PII_RULES]
        assert summary == [
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ]
        assert spans.startswith(serialized_spans) and (
            re.search("[0-9@=]", text) or not spans
        )


def test_model_fitted_on_custom_labels_learns_new_entity_type(spark):
    badges = [
        (f"badge X{n} seen in room {n}", [("badge", 6, 10)]) for n in range(100, 400)
    ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    model = pii.fit_pii_model(
        make_df(spark, schema, [*badges, (None, None), ("@", None)]), 200
    )
    assert list(model.spans("the badge X777 was in room 12")) == [("badge", 10, 14)]


def test_masks_accented_names_untitled_names_and_spelled_out_emails(spark):
    # The names and the email address are synthetic.
    cases = {
        "Ask Mme Élodie Durand about it": "Ask Mme [PERSON] about it",
        "Guten Tag Herr Özdemir, wie geht es": "Guten Tag Herr [PERSON], wie geht es",
        "We met Maria Quill at the fair.": "We met [PERSON] at the fair.",
        "Write to jo at example dot org today": "Write to [MAILBOX] today",
    }
    actual = rows(
        pii.mask_personal_data(make_documents_df(spark, list(cases))), "doc_id", "text"
    )
    assert actual == list(enumerate(cases.values()))


def test_fitted_model_learns_spans_without_built_in_trigger(spark):
    # The usernames are synthetic.
    names = [generate_text(n, 1) for n in range(200)]
    posts = [
        (f"posted by {name} last night", [("user", 10, 10 + len(name))])
        for name in names
    ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    model = pii.fit_pii_model(make_df(spark, schema, posts))
    masked = pii.mask_personal_data(
        make_documents_df(spark, ["\nposted by quillon last night"]), model
    )
    assert rows(masked, "text") == [("\nposted by [USER] last night",)]


def test_handles_nulls_long_tokens_overlaps_duplicates_and_column_collisions(spark):
    filler = f"{generate_text(0, 100_000)} {'a' * 200_000}\n{'0' * 9000}.1.1.256\n"
    input_rows = [
        (1, None),
        (2, ""),
        *[(3, "a@1.2.3.4")] * 2,
        (None, filler + "z@example.org"),
    ]
    docs = add_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [make_document(*row) for row in input_rows]),
        "spans",
        "kind",
    )
    masked = pii.mask_personal_data(docs)
    *short_rows, (_, long_text) = rows(masked, "doc_id", "text")
    assert short_rows == [(1, None), (2, ""), (3, "[EMAIL]"), (3, "[EMAIL]")]
    assert long_text.startswith(filler.split("\n")[0]) and long_text.endswith(
        "\n[EMAIL]"
    )
    assert masked.columns == docs.columns and preserves_extra_columns(
        masked, "spans", "kind"
    )
    [spans] = pii.find_personal_data(docs).filter("doc_id = 3").select("spans").first()
    assert [tuple(span) for span in spans] == [("email", 0, 9), ("ip", 2, 9)]


def test_empty_input(spark):
    assert pii.find_personal_data(make_documents_df(spark, [])).isEmpty()
