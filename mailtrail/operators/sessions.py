"""Sessionize each user's opens and clicks.

Events are grouped into time buckets (`cell`) as wide as the session gap, so all of a user's rows
in one bucket belong to the same session. Only buckets are stored and sorted: at most 48 per day,
regardless of how many events an email or a user has.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import holds
from mailtrail.functions.times import period_index, shift_timestamp
from mailtrail.operators.engagement import has_status
from mailtrail.scale.joins import join_skewed

SESSION_GAP = timedelta(minutes=30)


def aggregate_email_visits(engagements: DataFrame) -> DataFrame:
    """Count deduplicated opens and clicks per email and bucket, with `first` and `last` times."""
    event_time = F.col("webhook_received_at")
    bucket = period_index(event_time, SESSION_GAP).alias("cell")
    return engagements.groupBy("provider_email_id", bucket).agg(
        F.min(event_time).alias("first"),
        F.max(event_time).alias("last"),
        F.count_if(has_status(rules.OPENED)).alias("opens"),
        F.count_if(has_status(rules.CLICKED)).alias("clicks"),
    )


def sessionize(visits: DataFrame) -> DataFrame:
    """Aggregate email visits, which must include `user_id`, into one row per user and session."""
    buckets = visits.groupBy("user_id", "cell").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    user_window = Window.partitionBy("user_id").orderBy("cell")
    is_same_session = holds(
        F.col("first") <= shift_timestamp(F.lag("last").over(user_window), SESSION_GAP)
    )
    session_starts = buckets.withColumn(
        "start", F.when(~is_same_session, F.col("first"))
    ).select("user_id", "cell", F.max("start").over(user_window).alias("session_start"))
    return (
        join_skewed(visits, session_starts, ["user_id", "cell"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("opens").alias("opens"),
            F.sum("clicks").alias("clicks"),
            F.count_distinct("provider_email_id").alias("emails"),
        )
    )
