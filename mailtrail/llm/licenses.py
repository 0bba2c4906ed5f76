"""Detect licences by the Dice coefficient of word bigrams between passages and licence templates.

A licence is usually a small part of its document, so each template is compared with its
best-matching passage. For bigram sets A and T, a Dice score of at least `t` requires both |A| and
the size of their intersection to be at least `t / (2 - t)` times |T|, and |A| to be at most
`(2 - t) / t` times |T|. These bounds prune nearly all templates for a document, and nearly all
passages for a template, before scoring.

The scan uses only row-level built-in Spark expressions and needs no shuffle.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail.llm.columns import (
    bind_once,
    null_to_empty,
    unique_column_names,
    with_temp_column,
)
from mailtrail.llm.license_templates import PERMISSIVE_LICENSES, LICENSE_TEMPLATES

# Templates are sent to the tasks as literals in the query plan, so their total size is capped.
MAX_TEMPLATE_CHARS = 4_000_000

_TEMPLATES_SCHEMA = "array<struct<license: string, bigrams: array<string>, fewest: int, most: int, longest: int>>"
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    threshold: float = 0.85,
    allowed_licenses: Sequence[str] = PERMISSIVE_LICENSES,
) -> DataFrame:
    """Add `matches`, the primary `license` with its `dice` score, and `restricted` to every row.

    A match is a `(license, text)` template's best passage at or above the threshold, with its first
    and last word positions. Overlapping matches are resolved by highest Dice score, then most shared
    bigrams, earliest start and greatest licence id. The primary match has the most shared bigrams.
    `restricted` is true if any match is not in `allowed_licenses`.

    Null, empty and one-word texts have no matches and a null licence. Texts are not truncated,
    duplicate rows are preserved, and existing columns with the output names are overwritten. Empty
    input gives an empty result.
    """
    compiled_templates = _compile_templates(docs.sparkSession, templates, threshold)
    vocabulary = sorted(
        {bigram for template in compiled_templates for bigram in template["bigrams"]}
    )
    temp_cols = unique_column_names(docs, "bigrams", "hits", "known", "found", "best")
    bigrams, hit_positions, hit_bigrams, all_matches, best_matches = map(
        F.col, temp_cols
    )

    def is_candidate(template: Column) -> Column:
        shared_count = F.size(F.array_intersect(template["bigrams"], hit_bigrams))
        return (F.size(hit_bigrams) >= template["fewest"]) & (
            shared_count >= template["fewest"]
        )

    candidates = F.filter(
        F.from_json(F.lit(json.dumps(compiled_templates)), _TEMPLATES_SCHEMA),
        is_candidate,
    )
    passages = F.transform(
        candidates,
        lambda template: _find_best_passage(bigrams, hit_positions, template),
    )
    temp_exprs = (
        word_bigrams("text"),
        F.filter(_index_range(bigrams), lambda pos: bigrams[pos].isin(vocabulary)),
        F.array_distinct(F.transform(hit_positions, lambda pos: bigrams[pos])),
        F.filter(passages, lambda passage: passage["dice"] >= threshold - _EPSILON),
        _suppress_overlapping_matches(all_matches),
    )
    for name, expr in zip(temp_cols, temp_exprs):
        docs = with_temp_column(docs, name, expr)
    return docs.withColumns(
        {
            "matches": best_matches,
            "license": F.get(best_matches, 0)["license"],
            "dice": F.get(best_matches, 0)["dice"],
            "restricted": F.exists(
                best_matches,
                lambda match: ~match["license"].isin(list(allowed_licenses)),
            ),
        }
    ).drop(*temp_cols)


def word_bigrams(text: Column | str) -> Column:
    """Return word bigrams, normalising case, punctuation, whitespace and the spelling of "licence"."""
    cleaned = F.lower(F.regexp_replace(null_to_empty(text), r"[^\p{L}\p{N} ]", " "))
    normalised = F.replace(cleaned, F.lit("licenc"), F.lit("licens"))
    return bind_once(
        F.array_remove(F.split(normalised, " "), ""),
        lambda words: F.transform(
            _index_range(words, leaving=1),
            lambda pos: F.concat_ws(" ", words[pos], words[pos + 1]),
        ),
    )


def _index_range(items: Column, leaving: int = 0) -> Column:
    count = F.size(items) - leaving
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float
) -> list[dict]:
    """Return each template's distinct bigrams and bounds on a passage's distinct and total bigrams."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = [text for _, text in templates]
    if sum(map(len, texts)) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    template_bigrams = F.transform(
        F.from_json(F.lit(json.dumps(texts)), "array<string>"), word_bigrams
    )
    min_size_ratio = threshold / (2 - threshold) - _EPSILON
    return [
        {
            "license": license_id,
            "bigrams": sorted(set(bigrams)),
            "fewest": math.ceil(len(set(bigrams)) * min_size_ratio),
            "most": math.floor(len(set(bigrams)) / min_size_ratio),
            "longest": math.floor(len(bigrams) / min_size_ratio),
        }
        for (license_id, _), bigrams in zip(
            templates, spark.range(1).select(template_bigrams).first()[0]
        )
        if bigrams
    ]


def _find_best_passage(
    bigrams: Column, hit_positions: Column, template: Column
) -> Column:
    """Return the passage with the highest Dice score, or null if none is within the size bounds.

    The score never decreases when a template bigram is added or a non-template bigram is removed,
    so only passages from the start of a run of template bigrams to the end of a run are scored.
    """

    def score_passage(start: Column, end: Column) -> Column:
        passage = F.array_distinct(
            F.transform(F.sequence(start, end), lambda pos: bigrams[pos])
        )
        in_bounds = (end - start + 1).between(template["fewest"], template["longest"])
        return F.when(
            in_bounds,
            bind_once(
                passage,
                lambda distinct: _build_match_struct(distinct, template, start, end),
            ),
        )

    def find_best_from_start(
        start: Column, run_index: Column, run_ends: Column
    ) -> Column:
        end_indices = F.sequence(
            run_index, F.least(run_index + template["longest"], F.size(run_ends)) - 1
        )
        return F.array_max(
            F.transform(end_indices, lambda i: score_passage(start, run_ends[i]))
        )

    def find_best_across_runs(positions: Column) -> Column:
        def find_run_boundaries(offset: int) -> Column:
            return F.filter(
                positions,
                lambda pos, i: ~F.get(positions, i + offset).eqNullSafe(pos + offset),
            )

        return bind_once(
            find_run_boundaries(1),
            lambda run_ends: F.array_max(
                F.transform(
                    find_run_boundaries(-1),
                    lambda start, i: find_best_from_start(start, i, run_ends),
                )
            ),
        )

    template_hits = F.filter(
        hit_positions, lambda pos: F.array_contains(template["bigrams"], bigrams[pos])
    )
    return bind_once(template_hits, find_best_across_runs)


def _build_match_struct(
    passage: Column, template: Column, start: Column, end: Column
) -> Column:
    """Build a match struct with its fields ordered so that better matches compare greater."""
    shared_count = F.size(F.array_intersect(passage, template["bigrams"]))
    match = F.struct(
        (2 * shared_count / (F.size(passage) + F.size(template["bigrams"]))).alias(
            "dice"
        ),
        shared_count.alias("shared"),
        (-start).alias("earliness"),
        template["license"].alias("license"),
        start.alias("first_word"),
        (end + 1).alias("last_word"),
    )
    return F.when(F.size(passage).between(template["fewest"], template["most"]), match)


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Drop matches that overlap a better one and sort the rest by shared bigram count, descending."""

    def overlaps_better_match(match: Column) -> Column:
        return F.exists(
            matches,
            lambda other: (other > match)
            & (other["first_word"] <= match["last_word"])
            & (match["first_word"] <= other["last_word"]),
        )

    fields = "shared", "dice", "license", "first_word", "last_word"
    best_matches = F.filter(matches, lambda match: ~overlaps_better_match(match))
    projected = F.transform(
        best_matches, lambda match: F.struct(*(match[f].alias(f) for f in fields))
    )
    return F.sort_array(projected, asc=False)
