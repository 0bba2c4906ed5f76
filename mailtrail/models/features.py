"""Point-in-time features of user behaviour."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import sum_or_zero
from mailtrail.functions.times import DAY, timestamp_literal, to_micros, micros_between
from mailtrail.models.logistic import Features
from mailtrail.operators.engagement import filter_events_by_status
from mailtrail.scale.joins import join_skewed

HALF_LIFE = 45 * DAY


def recency_weight(timestamp: Column, as_of: Column) -> Column:
    """Return an exponential decay weight that is 1 at `as_of` and has a 45-day half-life."""
    return F.pow(0.5, micros_between(timestamp, as_of) / to_micros(HALF_LIFE))


def with_first_engagement(
    emails_df: DataFrame, events_df: DataFrame, time_col: str
) -> DataFrame:
    """Add `engaged_at`, the earliest `time_col` among each email's open and click events.

    An engagement with a null timestamp still counts, but cannot be shown to precede any cutoff, so
    it defaults to `datetime.max`.
    """
    first_engagements_df = (
        filter_events_by_status(events_df, rules.ENGAGED_STATUSES)
        .groupBy("provider_email_id")
        .agg(
            F.coalesce(F.min(time_col), timestamp_literal(datetime.max)).alias(
                "engaged_at"
            )
        )
    )
    return join_skewed(emails_df, first_engagements_df, "provider_email_id", "left")


def aggregate_behaviour_before(as_of: Column, engaged_at: Column) -> Column:
    """Aggregate a user's emails into a struct of volume and engagement metrics before `as_of`."""
    created_at = F.col("created_at")
    is_sent = created_at < as_of
    is_engaged = is_sent & (engaged_at < as_of)
    first_sent_at = F.coalesce(F.min(F.when(is_sent, created_at)), F.max(as_of))
    last_engaged_at = F.coalesce(F.max(F.when(is_engaged, engaged_at)), first_sent_at)
    return F.struct(
        F.count_if(is_sent).alias("sent"),
        F.count_if(is_engaged).alias("engaged"),
        sum_or_zero(F.when(is_sent, recency_weight(created_at, as_of))).alias(
            "recently_sent"
        ),
        sum_or_zero(F.when(is_engaged, recency_weight(engaged_at, as_of))).alias(
            "recently_engaged"
        ),
        (micros_between(first_sent_at, F.max(as_of)) / to_micros(DAY)).alias(
            "days_known"
        ),
        (micros_between(last_engaged_at, F.max(as_of)) / to_micros(DAY)).alias(
            "days_quiet"
        ),
    )


def behaviour_features(users_df: DataFrame, struct_col: str) -> Features:
    """Log-transform the fields of an `aggregate_behaviour_before` struct to dampen outliers."""
    return {
        name: F.log1p(F.col(struct_col)[name])
        for name in users_df.schema[struct_col].dataType.names
    }
