"""Open propensity and unsubscribe risk models that score emails before they are sent.

Features are the historical response rates of an email's user and category. To avoid
training-serving skew, all history before the cutoff is split into time-based folds, and each fold's
features use only data available at its start. Fold 0 is the history as of the cutoff and is used
for scoring.
"""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailtrail.functions.columns import all_not_null, holds, explode_rows, sum_or_zero
from mailtrail.functions.times import DAY, timestamp_literal, to_micros, micros_between
from mailtrail.models.features import HALF_LIFE, recency_weight, with_first_engagement
from mailtrail.models.logistic import Features, fit_logistic, probability
from mailtrail.operators.engagement import filter_sent_emails, with_opt_out_time
from mailtrail.scale.joins import join_skewed
from mailtrail.sources.folders import materialize

_FOLD_MICROS = to_micros(30 * DAY)
_SCOPE_COLUMNS = {"user": "user_id", "category": "category"}


@dataclass(frozen=True)
class _History:
    """Raw and recency-weighted email and signal counts per fold, by user and by category."""

    tables: dict[str, DataFrame]

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> "_History":
        return cls(
            {
                scope: spark.read.parquet(f"{model_path}/by_{scope}")
                for scope in _SCOPE_COLUMNS
            }
        )

    @classmethod
    def store(
        cls,
        past_emails_df: DataFrame,
        signals: list[str],
        cutoff: datetime,
        model_path: str,
    ) -> "_History":
        """Compute point-in-time counts and write them under `model_path`.

        Each send or signal counts towards the first fold in which it is known and all later folds.
        This is a running total per key, with the window size bounded by the number of periods.
        Rows are also emitted for the email's own fold (for training) and fold 0 (for scoring).
        """
        email_fold = _periods_before_cutoff("created_at", cutoff)
        first_known_folds = {"sent": email_fold - 1}
        for name in signals:
            signal_fold = _periods_before_cutoff(f"{name}_at", cutoff)
            first_known_folds[name] = F.when(
                signal_fold.isNotNull(), F.least(email_fold, signal_fold) - 1
            )
        facts_df = past_emails_df.select(
            "user_id",
            _category_join_key(),
            recency_weight(F.col("created_at"), timestamp_literal(cutoff)).alias(
                "weight"
            ),
            explode_rows(
                ["fact", "fold"],
                ("trained", email_fold),
                ("scored", 0),
                *first_known_folds.items(),
            ),
        ).filter(F.col("fold") >= 0)
        count_aggs = [
            _counts(F.col("fact") == name, F.col("weight")).alias(name)
            for name in first_known_folds
        ]
        # Don't decay weights between the last email and the cutoff. Otherwise, scoring features
        # would drift from the training distribution after a gap in sending.
        idle_periods = (
            micros_between(F.max("created_at"), timestamp_literal(cutoff))
            / _FOLD_MICROS
        )
        periods_back = F.greatest(
            "fold", F.lit(past_emails_df.agg(idle_periods).first()[0] or 0.0)
        )
        for scope, key in _SCOPE_COLUMNS.items():
            running_totals = F.struct(
                *(
                    _cumulative_counts(name, key, periods_back).alias(name)
                    for name in first_known_folds
                )
            )
            fold_counts_df = facts_df.groupBy("fold", key).agg(*count_aggs)
            history_df = fold_counts_df.select(
                "fold", key, running_totals.alias(f"by_{scope}")
            )
            history_df.write.parquet(f"{model_path}/by_{scope}")
        return cls.load(past_emails_df.sparkSession, model_path)

    def attach(self, emails_df: DataFrame, fold: Column) -> DataFrame:
        """Left join each email to its user and category history for the given fold."""
        enriched_df = emails_df.select("*", _category_join_key(), fold.alias("fold"))
        for scope, key in _SCOPE_COLUMNS.items():
            enriched_df = join_skewed(
                enriched_df, self.tables[scope], ["fold", key], "left"
            )
        return enriched_df

    def at_cutoff(self) -> "_History":
        return _History(
            {scope: df.filter("fold = 0") for scope, df in self.tables.items()}
        )

    def features(self) -> Features:
        """Build features for user email volume and each signal's log odds ratio to its base rate."""
        category_counts_df = self.at_cutoff().tables["category"].select("by_category.*")
        totals = category_counts_df.agg(
            *(sum_or_zero(f"{n}.all").alias(n) for n in category_counts_df.columns)
        ).first()
        features = {
            span: F.log1p(_history_count("user", "sent", span))
            for span in ("all", "recent")
        }
        for signal in category_counts_df.drop("sent").columns:
            prior = (totals[signal] + 1) / (totals["sent"] + 2)
            for scope, span in [
                ("user", "all"),
                ("user", "recent"),
                ("category", "all"),
            ]:
                signal_count = _history_count(scope, signal, span)
                sent_count = _history_count(scope, "sent", span)
                features[f"{scope}_{span}_{signal}"] = _smoothed_log_odds_ratio(
                    signal_count, sent_count, prior
                )
        return features


def train_open_propensity(
    queue: DataFrame, events: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train and save an open-or-click model, then score emails created at or after the cutoff.

    `model_path` must be a new directory; a saved model is never overwritten.
    """
    return _train_and_score(
        _prepare_emails(queue, events), ["engaged"], cutoff, model_path
    )


def train_unsubscribe_risk(
    queue: DataFrame,
    events: DataFrame,
    opt_outs: DataFrame,
    cutoff: datetime,
    model_path: str,
) -> DataFrame:
    """Train and save an opt-out model, then score emails created at or after the cutoff.

    `model_path` must be a new directory; a saved model is never overwritten.
    """
    emails_df = with_opt_out_time(_prepare_emails(queue, events), opt_outs)
    return _train_and_score(emails_df, ["unsubscribed", "engaged"], cutoff, model_path)


def score_emails(queue: DataFrame, model_path: str) -> DataFrame:
    """Score outbound emails with a saved open or opt-out model."""
    model = LogisticRegressionModel.load(f"{model_path}/weights")
    history = _History.load(queue.sparkSession, model_path).at_cutoff()
    score = probability(model, history.features())
    return history.attach(queue, F.lit(0)).select("id", score.alias("score"))


def _prepare_emails(queue: DataFrame, events: DataFrame) -> DataFrame:
    """Return sent emails with their first engagement, by ingestion time rather than event time."""
    return with_first_engagement(
        filter_sent_emails(queue, "user_id", "created_at"), events, "created_at"
    )


def _train_and_score(
    emails_df: DataFrame, signals: list[str], cutoff: datetime, model_path: str
) -> DataFrame:
    """Train and save a model with the first signal as its label, then score the holdout emails.

    Each `<signal>_at` column holds the time the signal became known, or null if it never did.
    """
    signal_time_cols = [f"{signal}_at" for signal in signals]
    emails_df = emails_df.select(
        "id", "user_id", "category_id", "created_at", *signal_time_cols
    )
    emails_df = materialize(emails_df, "emails-with-signals")
    is_before_cutoff = F.col("created_at") < timestamp_literal(cutoff)
    fold = _periods_before_cutoff("created_at", cutoff)
    history = _History.store(
        emails_df.filter(is_before_cutoff), signals, cutoff, model_path
    )
    features = history.features()

    training_df = history.attach(emails_df.filter(is_before_cutoff), fold)
    model = fit_logistic(
        training_df,
        features,
        holds(F.col(signal_time_cols[0]) < timestamp_literal(cutoff)),
    )
    model.save(f"{model_path}/weights")

    holdout_df = history.at_cutoff().attach(
        emails_df.filter(~is_before_cutoff), F.lit(0)
    )
    label = all_not_null(signal_time_cols[0]).alias(signals[0])
    return holdout_df.select("id", label, probability(model, features).alias("score"))


def _periods_before_cutoff(time_col: str, cutoff: datetime) -> Column:
    """Return the period index: 1 for the last period before the cutoff, 2 for the previous, etc."""
    return F.ceil(
        micros_between(time_col, timestamp_literal(cutoff)) / _FOLD_MICROS
    ).cast("int")


def _category_join_key() -> Column:
    """Return a non-null category join key, so uncategorized emails also match a history row."""
    return F.coalesce(F.col("category_id").cast("string"), F.lit("none")).alias(
        "category"
    )


def _counts(condition: Column, weight: Column) -> Column:
    return F.struct(
        F.count_if(condition).alias("all"),
        sum_or_zero(F.when(condition, weight)).alias("recent"),
    )


def _cumulative_counts(name: str, key: str, periods_back: Column) -> Column:
    """Return running counts by fold, with weights as of `periods_back` periods before the cutoff."""
    window = Window.partitionBy(key).orderBy(F.desc("fold"))
    half_lives = periods_back * (_FOLD_MICROS / to_micros(HALF_LIFE))
    weighted_count = F.pow(
        2.0, F.log2(F.sum(f"{name}.recent").over(window)) + half_lives
    )
    return F.struct(
        F.sum(f"{name}.all").over(window).alias("all"), weighted_count.alias("recent")
    )


def _history_count(scope: str, name: str, span: str) -> Column:
    return F.coalesce(f"by_{scope}.{name}.{span}", F.lit(0))


def _smoothed_log_odds_ratio(
    signal_count: Column, sent_count: Column, prior: float
) -> Column:
    """Return the log odds ratio of the smoothed signal rate to the prior.

    A pseudocount of one positive at the prior rate shrinks sparse histories towards the prior.
    """
    rate = (signal_count + 1) / (sent_count + 1 / prior)
    return F.log(rate / (1 - rate)) - math.log(prior / (1 - prior))
