"""Tests for raking token weights to target margins and sampling with the fitted probabilities."""

import random

import numpy as np
import pytest

from mailtrail.llm import mixing, queries
from mailtrail.llm.mixing import (
    MixtureConfig,
    with_sampling_decision,
    sample_documents,
    with_tokens_and_topic,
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

DOC_METADATA_SCHEMA = (
    "doc_id long, source string, lang string, topic int, n_tokens long"
)


def compute_token_shares(pdf, margin, weight_col="probability"):
    tokens = (pdf.n_tokens * pdf[weight_col]).groupby(pdf[margin].fillna("null")).sum()
    return (tokens / tokens.sum()).to_dict()


@pytest.fixture(scope="module")
def skewed(spark):
    rng, input_rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choice("aaaabbc")
        lang = rng.choice(["en", "en", "de" if source == "a" else None, "de"])
        input_rows.append(
            (
                doc_id,
                source,
                lang,
                rng.randrange(2 + (lang == "en")),
                rng.randint(1, 99),
            )
        )
    return make_df(spark, DOC_METADATA_SCHEMA, input_rows)


def test_meets_target_margins_in_expectation_and_approximately_in_sample(skewed):
    targets = {
        "source": {"a": 2, "b": 1, "c": 1, "absent": 9},
        "lang": {"en": 5, "de": 3, None: 2},
    }
    result_pdf = with_sampling_decision(
        skewed, MixtureConfig(targets | {"topic": 0}, keep_share=0.3)
    ).toPandas()
    expected_shares = {
        "source": {"a": 0.5, "b": 0.25, "c": 0.25},
        "lang": {"en": 0.5, "de": 0.3, "null": 0.2},
        "topic": dict.fromkeys(range(3), 1 / 3),
    }
    for margin, expected in expected_shares.items():
        assert compute_token_shares(result_pdf, margin) == pytest.approx(
            expected, rel=0.01
        )
        assert compute_token_shares(result_pdf, margin, "selected") == pytest.approx(
            expected, abs=0.02
        )
    assert result_pdf.probability.between(0, 1).all()
    assert np.average(
        result_pdf.probability, weights=result_pdf.n_tokens
    ) == pytest.approx(0.3, rel=0.01)


def test_fully_samples_rare_value_and_excludes_unlisted_value(skewed):
    result_pdf = with_sampling_decision(
        skewed, MixtureConfig({"source": {"a": 1, "c": 9}})
    ).toPandas()
    max_probability = result_pdf.groupby("source").probability.max()
    assert (max_probability.b, max_probability.c) == (0, pytest.approx(1))
    assert np.average(
        result_pdf.probability, weights=result_pdf.n_tokens
    ) == pytest.approx(0.5)


@pytest.mark.parametrize("cells_in_one_task", [0, 100])
def test_weights_match_reference_raking(spark, monkeypatch, cells_in_one_task):
    monkeypatch.setattr(mixing, "CELLS_IN_ONE_TASK", cells_in_one_task)
    tokens = np.array([[700.0, 100.0], [150.0, 50.0]])
    fitted = tokens.copy()
    for axis in (1, 0, 1, 0):
        fitted *= 50 / fitted.sum(axis, keepdims=True)
    input_rows = [
        (2 * source + lang, str(source), str(lang), 0, int(tokens[source, lang]))
        for source in (0, 1)
        for lang in (0, 1)
    ]
    config = MixtureConfig({"source": 0, "lang": 0}, keep_share=0.1, max_sweeps=2)
    actual = rows(
        with_sampling_decision(make_df(spark, DOC_METADATA_SCHEMA, input_rows), config),
        "doc_id",
        "probability",
    )
    assert [probability for _, probability in actual] == pytest.approx(
        (fitted / tokens).ravel()
    )


def test_logs_conflicting_margins(spark, caplog):
    docs_df = make_df(
        spark, DOC_METADATA_SCHEMA, [(1, "a", "en", 0, 100), (2, "b", "de", 0, 100)]
    )
    config = MixtureConfig(
        {"source": {"a": 3, "b": 1}, "lang": {"en": 1, "de": 3}}, keep_share=0.2
    )
    actual = dict(rows(with_sampling_decision(docs_df, config), "lang", "probability"))
    assert (
        actual == pytest.approx({"en": 0.1, "de": 0.3})
        and "margins conflict" in caplog.text
    )


def test_mixture_draws_smooths_every_margin(spark, large_data):
    result_pdf = (
        queries.mixture_draws(spark, large_data)
        .toPandas()
        .assign(all=1)
        .fillna({"topic": -1})
    )
    for margin in ("source", "lang"):
        target_weights = {
            value: share ** MixtureConfig().targets[margin]
            for value, share in compute_token_shares(result_pdf, margin, "all").items()
        }
        expected = {
            value: weight / sum(target_weights.values())
            for value, weight in target_weights.items()
        }
        assert compute_token_shares(result_pdf, margin) == pytest.approx(
            expected, rel=0.01
        )
    assert max(compute_token_shares(result_pdf, "topic").values()) < max(
        compute_token_shares(result_pdf, "topic", "all").values()
    )


def test_derives_topic_from_long_words(spark):
    texts = ["galaxies and galaxies of nebulas", "so galaxies", "a b", "", None]
    actual = rows(
        with_tokens_and_topic(make_documents_df(spark, texts)),
        "doc_id",
        "n_tokens",
        "topic",
    )
    topic = actual[0][2]
    assert topic is not None
    assert actual == [
        (0, 5, topic),
        (1, 2, topic),
        (2, 2, None),
        (3, 0, None),
        (4, 0, None),
    ]


def test_handles_nulls_long_text_duplicates_and_column_collisions(spark):
    non_empty_docs = [
        make_document(1, generate_text(1, 100_000), None, None),
        *[make_document(2, "a b")] * 2,
        make_document(None, "c"),
    ]
    extra_columns = (
        "topic",
        "n_tokens",
        "probability",
        "selected",
        "_margin_0",
        "weight",
    )
    docs_df = add_extra_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [*non_empty_docs, make_document(3, None), make_document(4, " ")],
        ),
        *extra_columns,
    )
    sampled_df = sample_documents(docs_df, MixtureConfig(keep_share=1))
    assert [row[:5] for row in rows(sampled_df)] == non_empty_docs
    assert sampled_df.columns == docs_df.columns and preserves_extra_columns(
        sampled_df, *extra_columns
    )


def test_handles_empty_input(spark):
    assert sample_documents(make_documents_df(spark, [])).isEmpty()
