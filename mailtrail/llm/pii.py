"""Detect and mask personally identifiable information (PII).

Regular expressions detect email addresses, IPv4 addresses, card numbers and international phone
numbers. A semi-Markov CRF covers what they miss, such as local phone formats, mistyped card numbers,
obfuscated addresses, secrets and names. It predicts boundaries and entity kinds jointly from
span-level features. Texts are scanned within their partitions, so no shuffle is needed.
"""

import re
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from mailtrail.llm import semi_crf
from mailtrail.llm.columns import null_to_empty, replace_text
from mailtrail.llm.pii_candidates import (
    TRIGGER_PATTERN,
    find_missing_trigger_shapes,
    passes_luhn,
    find_candidate_windows,
)
from mailtrail.llm.pii_examples import Span, generate_synthetic_lines
from mailtrail.llm.workers import prepare_workers

# A match counts only if group 1 is captured. To stay linear-time on long runs, the email pattern
# also consumes words without an "@", and the IP pattern starts only at a number's first digit.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"(?<![0-9])([0-9]++(?:\.[0-9]++){3})"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
PATTERN_KINDS = tuple(_PATTERNS)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class PiiModel:
    """A fitted CRF where label n maps to `kinds[n - 1]`. The training sample bounds its size.

    Tokens whose word shape is in `shapes` act as triggers in addition to the fixed triggers.
    """

    kinds: tuple[str, ...]
    crf: semi_crf.SemiCrf
    shapes: frozenset[str] = frozenset()

    def spans(self, text: str) -> Iterator[Span]:
        for window in find_candidate_windows(text, self.shapes):
            for start, end, label in self.crf.decode(window.lattice()):
                yield self.kinds[label - 1], *window.characters(start, end)


def find_personal_data(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Add `spans`, an array of `(kind, start, end)` with code point offsets and an exclusive end.

    Regex spans come first, sorted by `PATTERN_KINDS` order and then by start. Model spans follow,
    sorted by kind and start, excluding those fully covered by regex spans. Null and empty texts get
    an empty array. Texts are not truncated, duplicate rows are preserved, and an existing `spans`
    column is overwritten. Ties between segmentations are resolved in favour of no entity. Empty
    input returns no rows.
    """
    detected_spans = _apply_span_udf(
        docs.sparkSession, model, lambda text, spans: spans, _SPANS_TYPE
    )
    return docs.withColumn("spans", F.coalesce(detected_spans, F.array()))


def mask_personal_data(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    All rows and columns are preserved. Overlapping spans are merged into one mask. Null texts and
    texts without spans are unchanged.
    """
    masked_text = _apply_span_udf(docs.sparkSession, model, _mask_spans, pa.string())
    return replace_text(docs, F.coalesce(masked_text, "text"))


def fit_pii_model(
    labelled_df: DataFrame, max_examples: int = 5000, max_chars: int = 2000
) -> PiiModel:
    """Fit a model on `text` and ground-truth `spans`, in the `find_personal_data` output format.

    Training uses the first `max_examples` rows in hash order among texts of at most `max_chars`
    characters. If the fixed triggers miss a labelled span, the shapes of its first and last tokens
    are added as triggers. A model with such triggers must scan every line, which is slower.
    """
    eligible_df = labelled_df.where(F.length("text") <= max_chars).select(
        "text", "spans"
    )
    sample = (
        eligible_df.orderBy(F.xxhash64("text"), "spans").limit(max_examples).collect()
    )
    passages = [(text, [tuple(span) for span in spans or ()]) for text, spans in sample]
    missing_shapes = (
        find_missing_trigger_shapes(text, (span[1:] for span in spans))
        for text, spans in passages
    )
    return _fit_crf(passages, frozenset().union(*missing_shapes))


@cache
def get_default_model(examples: int = 4000) -> PiiModel:
    """Return a deterministic model fitted on synthetic lines, cached per process."""
    return _fit_crf(generate_synthetic_lines(examples))


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost regex matches that pass validation. Invalid ones are not retried."""
    for kind, pattern in _PATTERNS.items():
        if kind != "email" or "@" in text:
            matches = (match for match in pattern.finditer(text) if match[1])
            yield from (
                (kind, *match.span())
                for match in matches
                if _is_valid_match(kind, match[0])
            )


def _is_valid_match(kind: str, value: str) -> bool:
    digits = "".join(filter(str.isdigit, value))
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _apply_span_udf(
    spark: SparkSession,
    model: PiiModel | None,
    result_fn: Callable[[str, list[Span]], object],
    return_type: pa.DataType,
) -> Column:
    """Return a column with `result_fn(text, spans)` for texts that have spans, and null otherwise."""
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model or get_default_model())

    @F.arrow_udf(from_arrow_type(return_type))
    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        prefilter_pattern = "." if broadcast_model.value.shapes else TRIGGER_PATTERN
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        ).to_pylist():
            text = texts[i].as_py()
            if spans := _find_all_spans(text, broadcast_model.value):
                results[i] = result_fn(text, spans)
        return pa.array(results, return_type)

    return scan_batch(F.make_valid_utf8(null_to_empty("text")))


def _find_all_spans(text: str, model: PiiModel) -> list[Span]:
    pattern_spans = list(find_pattern_spans(text))
    covered = bytearray(len(text))
    for _, start, end in pattern_spans:
        covered[start:end] = b"\1" * (end - start)
    return pattern_spans + sorted(
        span for span in model.spans(text) if 0 in covered[span[1] : span[2]]
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _fit_crf(
    labelled_texts: Iterable[tuple[str, list[Span]]],
    shapes: frozenset[str] = frozenset(),
) -> PiiModel:
    """Fit the CRF. Labelled spans that are not candidates can't be learned and count as plain text."""
    label_ids, examples = {}, []
    for text, spans in labelled_texts:
        kind_by_offsets = {(start, end): kind for kind, start, end in spans}
        for window in find_candidate_windows(text, shapes):
            lattice = [
                {
                    length: list(map(sys.intern, features))
                    for length, features in candidates.items()
                }
                for candidates in window.lattice()
            ]
            segments = [
                (end - length, end, label_ids.setdefault(kind, len(label_ids) + 1))
                for end, candidates in enumerate(lattice, start=1)
                for length in candidates
                if (kind := kind_by_offsets.get(window.characters(end - length, end)))
            ]
            examples.append((lattice, segments))
    return PiiModel(
        tuple(label_ids), semi_crf.fit(examples, len(label_ids) + 1), shapes
    )
