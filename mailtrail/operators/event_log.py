"""Deduplication, backfill and archival transformations for the append-only event log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.columns import holds
from mailtrail.functions.times import get_time_bounds, utc_month
from mailtrail.operators.messages import EVENT_KEY, messages_to_events
from mailtrail.operators.reconcile import (
    filter_candidate_events,
    lookback_cutoff,
    open_emails,
)
from mailtrail.scale.joins import join_skewed
from mailtrail.sources.folders import materialize


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per provider event, with its copy count and first and last `created_at`."""
    deduplicated = events.groupBy(*EVENT_KEY).agg(
        F.count("*").alias("copies"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    month = utc_month("webhook_received_at").alias("event_month")
    return deduplicated.select(
        *EVENT_KEY, month, "copies", "first_created_at", "last_created_at"
    )


def flag_logged_events(
    candidates: DataFrame, events: DataFrame, flag_col: str = "logged"
) -> DataFrame:
    """Flag which distinct, timestamped `candidates` exist in `events`. Null statuses compare equal.

    `candidates` is read twice, because its time range is used to filter the much larger log before
    the shuffle.
    """
    in_range = F.col("webhook_received_at").between(
        *get_time_bounds(candidates, "webhook_received_at")
    )
    join_key = F.struct(*EVENT_KEY).alias("_event")
    logged_keys = (
        events.filter(in_range)
        .select(join_key)
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )
    joined = candidates.select("*", join_key).join(logged_keys, "_event", "left")
    return joined.fillna({flag_col: False}).drop("_event")


def missing_events(
    messages: DataFrame, statuses: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the distinct events that appear in the messages but are missing from the log."""
    replayed_events = (
        messages_to_events(messages, statuses)
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    flagged_events = flag_logged_events(
        materialize(replayed_events, "replayed-events"), events
    )
    return flagged_events.filter(~F.col("logged")).drop("logged")


def split_by_age(
    events: DataFrame, queue: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split events into those to retain and those to archive (old, with no matching open email)."""
    is_old = F.col("created_at") < lookback_cutoff(as_of)
    old_events = events.filter(is_old)
    open_email_ids = open_emails(queue, as_of).select("provider_email_id").distinct()
    retained_events = events.filter(~holds(is_old)).unionByName(
        filter_candidate_events(old_events, open_email_ids)
    )
    return retained_events, join_skewed(
        old_events, open_email_ids, "provider_email_id", "left_anti"
    )
