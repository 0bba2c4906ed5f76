"""Tests for text statistics, quality filtering and per-host boilerplate removal."""

import random
import re
from collections import Counter

from mailtrail.llm import queries
from mailtrail.llm.quality import (
    QualityRules,
    evaluate_quality,
    filter_quality_documents,
    with_text_statistics,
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

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_statistics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference(spark):
    rng, fragments = random.Random(0), [*"ab😀# \n\n \t\r\x0b\xa0\u2028", "a b ", "a\n"]
    texts = ["".join(rng.choices(fragments, k=size % 60)) for size in range(300)]
    # The last text has enough distinct trigrams to cause 32-bit hash collisions.
    texts += [None, "a a a a", " ".join(map(str, range(250_000)))]
    actual = rows(
        with_text_statistics(make_documents_df(spark, texts)),
        "doc_id",
        *STATISTIC_COLUMNS,
    )
    assert actual == [
        (n, *reference_statistics(text or "")) for n, text in enumerate(texts)
    ]


def test_query_keeps_nearly_all_documents_passing_base_rules(spark, medium_data):
    texts = rows(
        queries.read_corpus_table(spark, medium_data, "documents"), "doc_id", "text"
    )
    actual = queries.quality_verdicts(spark, medium_data).toArrow()
    assert rows(actual, "doc_id", *STATISTIC_COLUMNS) == [
        (n, *reference_statistics(text)) for n, text in texts
    ]
    verdict_counts = Counter(rows(actual, "base_failed", "kept"))
    assert (
        not verdict_counts[True, True]
        and verdict_counts[False, False] <= 0.01 * verdict_counts[False, True]
    )


def test_word_count_and_repetition_thresholds_are_inclusive(spark):
    repeated_text = f"{generate_text(0, 15)} " * 2
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        repeated_text + generate_text(2, 30),
        repeated_text + generate_text(2, 29),
        None,
        "",
    ]
    actual = rows(evaluate_quality(make_documents_df(spark, texts)), "doc_id", "kept")
    assert [kept for _, kept in actual] == [False, True, True, False, False, False]


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(spark):
    notice = generate_text("notice", 60)
    rare_line = generate_text("rare", 5)
    input_rows = [
        make_document(
            n, f"{generate_text(n)}\n\n© {n} {notice.upper() if n % 2 else notice}!"
        )
        for n in range(5)
    ]
    input_rows += [
        make_document(5, f"{notice}\n{generate_text(5, 6)}"),
        make_document(6, notice, source=None),
    ]
    input_rows += [
        make_document(n, f"{rare_line}\n{generate_text(n)}\n{rare_line}")
        for n in range(10, 15)
    ]
    input_rows += [make_document(n, generate_text("copied")) for n in range(20, 30)]
    docs = make_df(spark, DOCUMENTS_SCHEMA, input_rows)
    expected = [
        make_document(n, f"{generate_text(n)}\n") for n in range(5)
    ] + input_rows[6:]
    assert rows(filter_quality_documents(docs)) == expected
    assert (
        rows(filter_quality_documents(docs, QualityRules(max_line_share=0.5)))
        == input_rows
    )


def test_removes_boilerplate_from_skewed_source(spark):
    footers = ["\nAll rights reserved"] * 11 + ["\nA rare remark"] * 10 + [""] * 5979
    input_rows = [
        make_document(
            n, generate_text(n) + footer, source="hot" if n < 2000 else f"s{n % 8}"
        )
        for n, footer in enumerate(footers)
    ]
    actual = rows(
        filter_quality_documents(make_df(spark, DOCUMENTS_SCHEMA, input_rows))
    )
    assert (
        actual
        == [make_document(n, generate_text(n), source="hot") for n in range(11)]
        + input_rows[11:]
    )


def test_removes_only_boilerplate_from_near_duplicates(spark):
    def make_near_duplicate(n):
        rng = random.Random(n)
        lines = [generate_text(f"part {i}", 40).split() for i in range(5)]
        for words in rng.sample(lines, n % 4):
            words[rng.randrange(40)] = generate_text(f"edit {n}", 1)
        return "\n".join(map(" ".join, lines))

    bodies = [*map(make_near_duplicate, range(600)), *map(generate_text, range(12))]
    docs = make_documents_df(spark, [f"{body}\nAll rights reserved" for body in bodies])
    assert rows(filter_quality_documents(docs), "doc_id", "text") == list(
        enumerate(bodies)
    )


def test_long_shared_footer_does_not_make_documents_near_duplicates(spark):
    docs = make_documents_df(
        spark, [f"{generate_text(n)}\n{generate_text('footer', 240)}" for n in range(6)]
    )
    assert rows(filter_quality_documents(docs)) == [
        make_document(n, generate_text(n)) for n in range(6)
    ]


def test_handles_duplicates_null_ids_and_column_collisions(spark):
    ids = [1, 1, None, None, 2, 2, 3, 4]
    input_rows = [
        make_document(n, f"Menu\n{generate_text(i or 1)}", None, None)
        for i, n in enumerate(ids)
    ]
    extra_columns = "kept", "n_words", "clean_text", "_row", "_words", "_rest", "line"
    docs = add_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, input_rows), *extra_columns
    )
    filtered = filter_quality_documents(docs)
    assert Counter(rows(filtered, "doc_id", "text")) == Counter(
        (n, text[5:]) for n, text, *_ in input_rows
    )
    assert filtered.columns == docs.columns and preserves_extra_columns(
        filtered, *extra_columns
    )


def test_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()
