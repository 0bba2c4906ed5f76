"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Documents with the same value for every margin form a cell. Iterative proportional fitting (raking;
Deming and Stephan, 1940) rescales the cell weights to each margin in turn until all targets are met.
The effective weight is capped at 1 during fitting, so it can be used as a sampling probability.
Fitting operates only on per-cell token totals and uses only built-in Spark expressions.
"""

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtrail.llm.columns import (
    unpack_doc_columns,
    pack_doc_columns,
    unique_column_names,
    with_temp_column,
    split_words,
)
from mailtrail.scale.joins import join_skewed
from mailtrail.sources.folders import materialize

Target = float | Mapping[str | None, float]

# Up to this many cells, run several iterations in one task to avoid shuffles. Results are the same.
CELLS_IN_ONE_TASK = 200_000
_ITERATIONS_PER_CHECK = 4
# Stop early if more than this fraction of the error remains since the previous convergence check.
_STALL_RATIO = 0.95
_MAX_WEIGHT = 1e12
_CONTENT_WORD_BYTES = 7

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling targets and convergence settings.

    `targets` maps each margin column to either per-value weights or an exponent. With weights,
    omitted values get zero weight and values without tokens are ignored. An exponent is applied to
    the observed token counts: 1 preserves the shares and 0 makes them uniform. `keep_share` is the
    fraction of all tokens to keep. Fitting converges when the relative error of every target is
    within `tolerance`.
    """

    targets: Mapping[str, Target] = field(
        default_factory=lambda: {"source": 0.5, "lang": 0.7, "topic": 0.8}
    )
    keep_share: float = 0.5
    seed: int = 0
    tolerance: float = 0.005
    max_sweeps: int = 40

    def __post_init__(self):
        if not self.targets or not 0 < self.keep_share <= 1 or self.max_sweeps < 1:
            raise ValueError(
                "a mixture needs a margin, a sweep, and a keep_share in (0, 1]"
            )


def with_tokens_and_topic(docs: DataFrame, num_topics: int = 8) -> DataFrame:
    """Add `n_tokens` and `topic` to a corpus that has no token counts or topic labels.

    The token count is the word count. Longer words are hashed into `num_topics` buckets, and the
    topic is the most frequent bucket, with ties going to the highest. Texts with similar vocabulary
    therefore tend to share a topic, which makes this a cheap substitute for a classifier. The topic
    is null for a text with no long words.
    """
    (buckets_col,) = unique_column_names(docs, "classes")

    def hash_to_bucket(word: Column) -> Column:
        is_content = F.octet_length(word) >= _CONTENT_WORD_BYTES
        return F.when(
            is_content, F.pmod(F.xxhash64(word), F.lit(num_topics)).cast("int")
        ).otherwise(-1)

    def count_topic_words(topic: int) -> Column:
        count = F.size(buckets_col) - F.size(F.array_remove(buckets_col, topic))
        return F.struct(count.alias("count"), F.lit(topic).alias("topic"))

    docs = with_temp_column(
        docs, buckets_col, F.transform(split_words("text"), hash_to_bucket)
    )
    topic_counts = F.filter(
        F.array(*map(count_topic_words, range(num_topics))), lambda x: x["count"] > 0
    )
    new_columns = {
        "n_tokens": F.size(buckets_col).cast("long"),
        "topic": F.array_max(topic_counts)["topic"],
    }
    return docs.withColumns(new_columns).drop(buckets_col)


def with_sampling_decision(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add a calibrated sampling `probability` and a `selected` flag to each row.

    Requires `doc_id`, `n_tokens` and the margin columns. Existing output columns are overwritten.
    Null is treated as a regular margin value. Rows with a null or zero token count have probability
    0. Selection uses a hash of the seed and id, so it is deterministic across runs and task retries;
    rows with the same id, or with null ids, get the same random value. Rows are never oversampled:
    a value too rare to meet its target is kept in full, and the shortfall is redistributed to the
    other values. If the margins conflict, the last one is matched most closely and a warning is
    logged.
    """
    probability_col, *join_keys = unique_column_names(
        docs, "chance", *_margin_key_names(mixture)
    )
    cells = fit_probabilities(docs, mixture).select(
        *_margin_key_names(mixture), "probability"
    )
    keyed_df = docs.withColumns(dict(zip(join_keys, map(_key, mixture.targets))))
    joined_df = keyed_df.join(
        cells.toDF(*join_keys, probability_col), join_keys, "left"
    )
    probability = F.coalesce(
        F.when(F.col("n_tokens") > 0, F.col(probability_col)), F.lit(0.0)
    )
    random_value = (
        F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), "doc_id"), 11) / 2.0**53
    )
    flagged_df = joined_df.withColumns(
        {"probability": probability, "selected": random_value < probability}
    )
    return flagged_df.drop(probability_col, *join_keys)


def sample_documents(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the documents selected by `with_sampling_decision` after `with_tokens_and_topic`.

    Null texts and texts with no words are never selected. Long texts are counted without truncation.
    All input columns are preserved, regardless of name. Empty input returns no rows.
    """
    (packed_col,) = unique_column_names(docs, "rest")
    flagged_df = with_sampling_decision(
        with_tokens_and_topic(docs.withColumn(packed_col, pack_doc_columns())), mixture
    )
    return unpack_doc_columns(flagged_df.filter("selected"), packed_col, F.col("text"))


def fit_probabilities(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the margin values, `tokens` and fitted `probability` of each cell that has tokens."""
    keys = _margin_key_names(mixture)
    token_counts_df = docs.groupBy(*mixture.targets).agg(
        F.sum(F.greatest("n_tokens", F.lit(0))).cast("double").alias("tokens")
    )
    keyed_df = token_counts_df.withColumns(dict(zip(keys, map(_key, mixture.targets))))
    cells = materialize(keyed_df.filter(F.col("tokens") > 0), "cells")
    num_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    raking = _Raking(keys, in_one_task=num_cells <= CELLS_IN_ONE_TASK)

    cells = raking.with_goals(
        cells, mixture, budget=mixture.keep_share * (total_tokens or 0)
    )
    error = math.inf
    for iteration in range(0, mixture.max_sweeps, _ITERATIONS_PER_CHECK):
        cells = raking.sweep(
            cells, min(_ITERATIONS_PER_CHECK, mixture.max_sweeps - iteration)
        )
        error, previous_error = raking.largest_gap(cells), error
        if error <= mixture.tolerance or error > _STALL_RATIO * previous_error:
            break
    if error > mixture.tolerance:
        _logger.warning(
            "the mixture's margins conflict; one target is off by %.1f%%", 100 * error
        )
    fitted_df = cells.select(
        *mixture.targets, "tokens", _sampling_probability().alias("probability"), *keys
    )
    return materialize(fitted_df, "cells")


def _margin_key_names(mixture: MixtureConfig) -> list[str]:
    return [f"margin_{i}" for i in range(len(mixture.targets))]


def _key(margin: str) -> Column:
    """Hash a margin column into a null-safe join key."""
    return F.xxhash64(margin)


def _sampling_probability() -> Column:
    return F.least(F.col("weight"), F.lit(1.0))


@dataclass(frozen=True)
class _Raking:
    keys: Sequence[str]
    in_one_task: bool

    def with_goals(
        self, cells: DataFrame, mixture: MixtureConfig, budget: float
    ) -> DataFrame:
        """Add the initial `weight` and, per margin, the target token count for the cell's value."""
        for key, (margin, target) in zip(self.keys, mixture.targets.items()):
            cells = self._with_total(cells, key, F.col("tokens"))
            target_weight = _target_weight(F.col(margin), F.col("total"), target)
            cells = cells.withColumn(
                f"goal_{key}", _allocate_token_budget(cells, target_weight, budget)
            )
        return cells.withColumn("weight", F.lit(float(mixture.keep_share)))

    def sweep(self, cells: DataFrame, iterations: int) -> DataFrame:
        for key in [*self.keys] * iterations:
            cells = self._with_total(
                cells, key, F.col("tokens") * _sampling_probability()
            )
            scale = F.coalesce(F.try_divide(f"goal_{key}", "total"), F.lit(0.0))
            weight = F.least(F.col("weight") * scale, F.lit(_MAX_WEIGHT))
            cells = cells.withColumn("weight", weight)
        return materialize(cells, "cells")

    def largest_gap(self, cells: DataFrame) -> float:
        """Return the maximum relative error of expected vs. target tokens over all margin values."""
        cells = cells.withColumn("gap", F.lit(0.0))
        for key in self.keys:
            cells = self._with_total(
                cells, key, F.col("tokens") * _sampling_probability()
            )
            relative_error = F.abs(F.try_divide("total", f"goal_{key}") - 1)
            cells = cells.withColumn("gap", F.greatest("gap", relative_error))
        return cells.agg(F.max("gap")).first()[0] or 0.0

    def _with_total(self, cells: DataFrame, key: str, amount: Column) -> DataFrame:
        """Set `total` to the sum of `amount` over all cells with the same margin `key`."""
        if self.in_one_task:
            total = F.sum(amount).over(Window.partitionBy(key))
            return cells.coalesce(1).withColumn("total", total)
        cells = materialize(cells.drop("total"), "cells")
        return join_skewed(
            cells, cells.groupBy(key).agg(F.sum(amount).alias("total")), key
        )


def _allocate_token_budget(
    cells: DataFrame, target_weight: Column, budget: float
) -> Column:
    """Allocate the budget by weight, capping each value at its tokens and redistributing the rest."""
    # Prorate each value's weight across its cells so that it is counted only once.
    prorated_weight = target_weight * F.col("tokens") / F.col("total")
    scale = 0.0
    while True:
        is_capped = target_weight * scale >= F.col("total")
        capped_tokens, uncapped_weight = cells.agg(
            F.sum(F.when(is_capped, F.col("tokens"))),
            F.sum(F.when(~is_capped, prorated_weight)),
        ).first()
        next_scale = (
            (budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_scale <= scale * (1 + 1e-6):
            return F.least(target_weight * scale, F.col("total"))
        scale = next_scale


def _target_weight(value: Column, tokens: Column, target: Target) -> Column:
    """Return a margin value's target weight, before scaling to the token budget."""
    if not isinstance(target, Mapping):
        return F.pow(tokens, float(target))
    weights_by_value = {
        str(name): float(weight) for name, weight in target.items() if name is not None
    }
    weight_map = F.from_json(F.lit(json.dumps(weights_by_value)), "map<string, double>")
    null_weight = F.when(value.isNull(), float(target.get(None, 0)))
    return F.greatest(
        null_weight.otherwise(weight_map[value.cast("string")]), F.lit(0.0)
    )
