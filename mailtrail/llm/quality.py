"""Document quality filters based on per-document statistics and per-host boilerplate detection.

Menus, footers and notices show up as lines shared by many documents from the same host. These lines
are removed, and documents with too little remaining text are rejected. Near-duplicates also share
lines, so they count as one document. Only hashes are shuffled to compute the counts, and all logic
uses built-in Spark expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail.llm.columns import (
    bind_once,
    null_to_empty,
    unpack_doc_columns,
    pack_doc_columns,
    unique_column_names,
    replace_text,
    with_temp_column,
    split_words,
)
from mailtrail.scale.joins import join_skewed
from mailtrail.sources.folders import materialize

_SHINGLE_SIZE = 3
_SKETCH_SIZE = 8
_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `evaluate_quality`.

    A document fails the base checks if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of them are in repeated shingles. A line is boilerplate if it appears in
    more than `max_line_documents` and more than `max_line_share` of its host's distinct documents.
    The share-based threshold is capped at `line_documents_ceiling` regardless of host size. A
    document that has lines removed is marked `depleted` if fewer than `min_chars_left` characters
    or less than `min_share_left` of its length remain.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_chars_left: int = 100
    min_share_left: float = 0.2
    line_documents_ceiling: int = 10


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: Column | str = "source"
) -> DataFrame:
    """Add text statistics, `base_failed`, `n_removed_lines`, `depleted`, `kept` and `clean_text`.

    Returns one row per input row, including duplicate rows and null ids, and overwrites existing
    columns with these names. Null and empty texts have no words and fail. Null hosts are grouped
    as one host. Exact and near-duplicates count as one document, so duplication alone does not
    turn a document's lines into boilerplate. A count equal to a threshold passes. Texts are never
    truncated, and empty input produces an empty result.
    """
    content_hash_col, id_hash_col, length_col, removed_lines_col, removed_chars_col = (
        unique_column_names(docs, "content", "row", "length", "removed", "lost")
    )
    join_keys = {
        content_hash_col: F.xxhash64(host, "text"),
        id_hash_col: F.xxhash64("doc_id"),
    }
    lines = materialize(_hash_lines(docs, host, *join_keys.values()), "lines")
    frequent_lines = materialize(_find_frequent_lines(lines, rules), "frequent")
    boilerplate = materialize(
        _find_boilerplate_lines(lines, frequent_lines, rules), "boilerplate"
    )
    removals = materialize(_collect_line_removals(lines, boilerplate), "removals")

    stats_df = with_text_statistics(
        docs.withColumns({**join_keys, length_col: F.length("text")})
    )
    joined_df = stats_df.join(
        removals.toDF(
            content_hash_col, id_hash_col, removed_lines_col, removed_chars_col
        ),
        [content_hash_col, id_hash_col],
        "left",
    )
    n_words = F.col("n_words")
    remaining_chars = F.col(length_col) - F.col(removed_chars_col)
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_too_short = (remaining_chars < rules.min_chars_left) | (
        remaining_chars < rules.min_share_left * F.col(length_col)
    )
    depleted = F.coalesce(is_too_short, F.lit(False))
    return joined_df.withColumns(
        {
            "base_failed": base_failed,
            "n_removed_lines": F.coalesce(
                F.array_size(removed_lines_col), F.lit(0)
            ).cast("long"),
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
            "clean_text": _remove_lines(F.col("text"), F.col(removed_lines_col)),
        }
    ).drop(
        content_hash_col, id_hash_col, length_col, removed_lines_col, removed_chars_col
    )


def filter_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: Column | str = "source"
) -> DataFrame:
    """Return rows that pass `evaluate_quality`, with the input columns and boilerplate removed."""
    (packed_col,) = unique_column_names(docs, "rest")
    evaluated_df = evaluate_quality(
        docs.withColumn(packed_col, pack_doc_columns()), rules, host
    )
    return replace_text(
        unpack_doc_columns(
            evaluated_df.filter("kept"), packed_col, F.col("clean_text")
        ),
        F.col("text"),
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add per-document text statistics without a shuffle.

    The columns are `n_words`; `word_chars`, the number of code points in those words; `n_symbols`,
    the number of markup-like characters; `n_dup_lines`, the number of non-blank lines that
    duplicate an earlier line; and `n_repeat_words`, the number of words in three-word shingles
    that occur more than once. All are 0 for a null text.
    """
    words_col, keys_col, sorted_keys_col, counts_col = unique_column_names(
        docs, "words", "unsorted", "keys", "counts"
    )
    text = null_to_empty("text")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    statistics = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.concat_ws("", words_col)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": bind_once(non_blank_lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(
            F.col(words_col), F.col(sorted_keys_col)
        ),
    }
    docs = with_temp_column(docs, words_col, split_words(text))
    docs = with_temp_column(docs, keys_col, _shingle_sort_keys(F.col(words_col)))
    docs = with_temp_column(docs, sorted_keys_col, F.sort_array(keys_col))
    docs = with_temp_column(
        docs, counts_col, F.array(*statistics.values()).cast("array<long>")
    )
    stat_columns = {name: F.col(counts_col)[i] for i, name in enumerate(statistics)}
    return docs.withColumns(stat_columns).drop(
        words_col, keys_col, sorted_keys_col, counts_col
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _shingle_at(words: Column, start: Column) -> list[Column]:
    return [
        words[start],
        *(words[start + offset] for offset in range(1, _SHINGLE_SIZE)),
    ]


def _shingle_sort_keys(words: Column) -> Column:
    """Pack each shingle's hash (high bits) and position (low bits) into a long.

    Longs sort much faster than strings.
    """
    starts = F.when(
        F.size(words) >= _SHINGLE_SIZE,
        F.sequence(F.lit(0), F.size(words) - _SHINGLE_SIZE),
    ).otherwise(F.array())
    return F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*_shingle_at(words, start)), 32).bitwiseOR(
            start
        ),
    )


def _count_repeated_words(words: Column, sorted_keys: Column) -> Column:
    """Count words in repeated shingles, comparing shingle text to rule out hash collisions."""

    def key_to_shingle(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *_shingle_at(words, start)).alias("text"),
            start.alias("at"),
        )

    candidate_keys = _filter_adjacent_duplicates(
        sorted_keys, lambda key: F.shiftright(key, 32)
    )
    repeated_shingles = bind_once(
        F.sort_array(F.transform(candidate_keys, key_to_shingle)),
        lambda shingles: _filter_adjacent_duplicates(
            shingles, lambda shingle: shingle["text"]
        ),
    )
    word_positions = F.transform(
        repeated_shingles,
        lambda shingle: F.array(
            *(shingle["at"] + offset for offset in range(_SHINGLE_SIZE))
        ),
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _filter_adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    return F.filter(
        sorted_items,
        lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
        | (key(item) == key(F.get(sorted_items, i + 1))),
    )


def _hash_lines(
    docs: DataFrame, host: Column | str, content_hash: Column, id_hash: Column
) -> DataFrame:
    """Return one row per line that contains a letter, hashed on its lowercased letters only.

    `sketch` is a bottom-k sketch of the line's shingle hashes, most of which are unaffected by
    editing a few words.
    """
    keyed_df = docs.select(
        F.xxhash64(host).alias("host"),
        content_hash.alias("content"),
        id_hash.alias("row"),
        "text",
    ).withColumn("length", F.length("text"))
    lines = keyed_df.select(
        "*", F.posexplode(F.split("text", "\n")).alias("position", "raw")
    )
    letters = F.lower(F.regexp_replace("raw", r"[^\p{L}\p{M}]+", ""))
    smallest_keys = F.slice(
        F.sort_array(bind_once(split_words("raw"), _shingle_sort_keys)), 1, _SKETCH_SIZE
    )
    sketch = F.array_distinct(
        F.transform(smallest_keys, lambda key: F.shiftright(key, 32).cast("int"))
    )
    return (
        with_temp_column(lines.drop("text"), "letters", letters)
        .filter(F.col("letters") != "")
        .withColumns(
            {
                "line": F.xxhash64("letters"),
                "chars": F.length("raw") + 1,
                "sketch": sketch,
            }
        )
        .drop("raw", "letters")
    )


def _find_frequent_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return lines whose document frequency exceeds their host's threshold.

    Distinct counts include the document in their first shuffle key, which mitigates skew from a
    hot host or line.
    """
    doc_count = F.count_distinct("content")
    host_counts = lines.groupBy("host").agg(doc_count.alias("host_documents"))
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
    share_threshold = F.least(
        rules.max_line_share * F.col("host_documents"),
        F.lit(rules.line_documents_ceiling),
    )
    return (
        join_skewed(
            line_counts.filter(F.col("documents") > rules.max_line_documents),
            host_counts,
            "host",
        )
        .withColumn(
            "limit", F.greatest(share_threshold, F.lit(rules.max_line_documents))
        )
        .filter(F.col("documents") > F.col("limit"))
        .select("host", "line", "limit")
    )


def _find_boilerplate_lines(
    lines: DataFrame, frequent_lines: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return frequent lines that still exceed their threshold when near-duplicates count once.

    A document is a near-duplicate if less than `min_share_left` of it remains after excluding
    frequent lines and edited versions of canonical documents' lines.
    """
    flagged_lines = lines.join(frequent_lines, ["host", "line"], "left")
    is_frequent = F.col("limit").isNotNull()
    frequent_ratio = F.sum(F.when(is_frequent, F.col("chars"))) / F.sum("chars")
    frequent_line_set = F.collect_set(F.when(is_frequent, F.struct("line", "limit")))
    texts = flagged_lines.groupBy("host", "content", "length").agg(
        (frequent_ratio * F.col("length")).alias("shared"),
        frequent_line_set.alias("held"),
    )
    texts = materialize(texts.filter(F.col("shared") > 0), "sharing")

    min_chars = rules.min_share_left * F.col("length")
    canonical_texts = materialize(
        _select_canonical_texts(texts.filter(F.col("shared") > min_chars)), "originals"
    )
    canonical_lines = lines.join(canonical_texts, "content", "left_semi")
    edited_counts = _count_edited_chars(
        flagged_lines.filter(~is_frequent), canonical_lines
    )
    unique_chars = F.col("length") - F.col("shared") - F.coalesce("edited", F.lit(0))
    doc_count = F.count_if(~F.col("copy")) + F.max("copy").cast("int")
    return (
        texts.join(edited_counts, "content", "left")
        .select("host", (unique_chars < min_chars).alias("copy"), F.inline("held"))
        .groupBy("host", "line", "limit")
        .agg(doc_count.alias("documents"))
        .filter(F.col("documents") > F.col("limit"))
        .select("host", "line")
    )


def _select_canonical_texts(texts: DataFrame) -> DataFrame:
    """For each frequent line, select the text with the most shared characters.

    Among near-duplicates, this is the least edited one.
    """
    return (
        texts.select("host", "content", "shared", F.inline("held"))
        .groupBy("host", "line")
        .agg(F.max(F.struct("shared", "content"))["content"].alias("content"))
        .select("content")
    )


def _count_edited_chars(lines: DataFrame, canonical_lines: DataFrame) -> DataFrame:
    """Count each text's characters in edited lines.

    A line counts as edited if at least half of its sketch appears in other canonical texts.
    """
    canonical_shingles = (
        canonical_lines.select("host", "content", F.explode("sketch").alias("window"))
        .groupBy("host", "window")
        .agg(
            F.when(F.min("content") == F.max("content"), F.min("content")).alias(
                "only_in"
            )
        )
    )
    shingles = lines.withColumn("size", F.size("sketch")).withColumn(
        "window", F.explode("sketch")
    )
    return (
        shingles.join(materialize(canonical_shingles, "windows"), ["host", "window"])
        .filter(~F.col("content").eqNullSafe(F.col("only_in")))
        .groupBy("content", "position", "chars", "size")
        .agg(F.size(F.collect_set("window")).alias("found"))
        .filter(2 * F.col("found") >= F.col("size"))
        .groupBy("content")
        .agg(F.sum("chars").alias("edited"))
    )


def _collect_line_removals(lines: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Return the positions and total length of the boilerplate lines in each affected document."""
    removals = (
        lines.join(boilerplate, ["host", "line"], "left_semi")
        .groupBy("content", "row")
        .agg(F.collect_set(F.struct("position", "chars")).alias("gone"))
    )
    removed_chars = F.aggregate("gone.chars", F.lit(0), lambda acc, x: acc + x)
    return removals.select(
        "content", "row", "gone.position", removed_chars.alias("chars")
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(F.transform(remaining_positions, lambda i: lines[i]), "\n")

    return F.when(positions.isNull(), text).otherwise(
        bind_once(F.split(text, "\n"), join_remaining_lines)
    )
