"""Reconcile each open email's status with its highest-priority event."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import (
    holds,
    preserve_stored_values,
    translate,
    update_where,
)
from mailtrail.functions.times import (
    timestamp_literal,
    format_iso_timestamp,
    subtract_months,
)
from mailtrail.scale.joins import join_skewed, prefilter_by_bloom
from mailtrail.sources.folders import materialize

# Partition cap for `cap_batch`. Each partition sends its top-N rows to a single final task, so the
# partition count must not grow with the number of input files.
_MAX_BLOOM_FILTERS = 2048


def lookback_cutoff(as_of: datetime, months: int = rules.LOOKBACK_MONTHS) -> Column:
    """Return the start of the lookback window. Emails created earlier are not reconciled."""
    return timestamp_literal(subtract_months(as_of, months))


def is_open(as_of: datetime, months: int = rules.LOOKBACK_MONTHS) -> Column:
    is_recent = F.col("created_at") >= lookback_cutoff(as_of, months)
    return F.col("status_id").isin(rules.OPEN_STATUSES) & is_recent


def open_emails(
    queue: DataFrame, as_of: datetime, months: int = rules.LOOKBACK_MONTHS
) -> DataFrame:
    """Return the queue rows that are within the lookback window and have a non-final status."""
    return queue.filter(is_open(as_of, months))


def filter_candidate_events(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the events of the candidate emails, regardless of age. Null ids never match."""
    candidate_ids = candidates.select("provider_email_id").distinct()
    return join_skewed(events, candidate_ids, "provider_email_id", "left_semi")


def rank_events(events: DataFrame) -> DataFrame:
    """Keep the events that can determine a status and add their `priority` (1 is highest)."""
    eligible_events = events.filter(F.col("status_id").isin(list(rules.PRIORITIES)))
    return eligible_events.withColumn(
        "priority", translate("status_id", rules.PRIORITIES)
    )


def event_sort_key() -> Column:
    """Build a struct of event fields whose maximum is an email's best ranked event.

    Orders by priority, then ingestion time (null counts as latest), then event time (null counts
    as earliest), then status id.
    """
    return F.struct(
        (-F.col("priority")).alias("precedence"),
        F.col("created_at").isNull().alias("undated"),
        "created_at",
        "webhook_received_at",
        "status_id",
    )


def get_best_event_per_email(ranked_events: DataFrame) -> DataFrame:
    """Return the best event and the number of ranked events for each provider email id.

    Uses `max` instead of a ranking window to get partial aggregation before the shuffle, so even
    a hot key with a third of the log shuffles one row per task. Also works on streaming input.
    """
    best = (
        ranked_events.filter(F.col("provider_email_id").isNotNull())
        .groupBy("provider_email_id")
        .agg(F.max(event_sort_key()).alias("best"), F.count("*").alias("ranked_events"))
    )
    return best.select(
        "provider_email_id",
        "best.status_id",
        (-F.col("best.precedence")).alias("priority"),
        "best.webhook_received_at",
        "best.created_at",
        "ranked_events",
    )


def get_best_events_for_candidates(
    candidates: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each candidate's best event. A Bloom filter drops most other emails at scan time."""
    return get_best_event_per_email(
        prefilter_by_bloom(rank_events(events), candidates, "provider_email_id")
    )


def compute_status_changes(candidates: DataFrame, best: DataFrame) -> DataFrame:
    """Return a change for each candidate whose best event's status differs, even a downgrade."""
    joined = join_skewed(candidates, _select_update_values(best), "provider_email_id")
    return joined.filter(F.col("new_status_id") != F.col("status_id")).select(
        F.col("id").alias("queue_id"),
        F.col("status_id").alias("current_status_id"),
        "new_status_id",
        F.col("new_sent_at").alias("last_email_sent_at"),
    )


def cap_batch(df: DataFrame, limit: int | None, sort_key: str) -> DataFrame:
    """Return the first `limit` rows ordered by `sort_key`, or all rows if `limit` is None."""
    return (
        df
        if limit is None
        else df.coalesce(_MAX_BLOOM_FILTERS).orderBy(sort_key).limit(limit)
    )


def pending_changes(
    queue: DataFrame,
    events: DataFrame,
    as_of: datetime,
    candidate_limit: int | None = None,
    update_limit: int | None = None,
) -> DataFrame:
    """Return the status changes a reconciliation run would make, without applying them."""
    candidates = open_emails(queue, as_of).select(
        "id", "provider_email_id", "status_id"
    )
    if candidate_limit is not None:
        candidates = materialize(
            cap_batch(candidates, candidate_limit, "id"), "candidates"
        )
    changes = compute_status_changes(
        candidates, get_best_events_for_candidates(candidates, events)
    )
    return cap_batch(changes, update_limit, "queue_id")


def apply_status_changes(
    queue: DataFrame, changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the full queue with `changes` applied and the updated rows flagged as `changed`.

    `updated_at` is taken from `changes` if it has that column, and defaults to `as_of` otherwise.
    """
    changed_at = (
        F.col("updated_at")
        if "updated_at" in changes.columns
        else timestamp_literal(as_of)
    )
    new_values = changes.select(
        F.col("queue_id").alias("id"),
        "new_status_id",
        F.col("last_email_sent_at").alias("new_sent_at"),
        changed_at.alias("changed_at"),
    )
    joined = queue.join(new_values, "id", "left")
    updated = _apply_updates(
        joined, F.col("new_status_id").isNotNull(), F.col("changed_at")
    )
    return updated.select(*queue.columns, "changed")


def apply_best_events(
    candidates: DataFrame, best: DataFrame, as_of: datetime
) -> DataFrame:
    """Update each candidate to its best event's status, setting `changed` where it differed."""
    joined = join_skewed(
        candidates, _select_update_values(best), "provider_email_id", "left"
    )
    updated = _apply_updates(
        joined,
        holds(F.col("new_status_id") != F.col("status_id")),
        timestamp_literal(as_of),
    )
    return updated.select(*candidates.columns, "changed")


def reconcile_statuses(
    queue: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Reconcile without batch limits and return the full queue with a `changed` flag."""
    return reconcile_with_best_events(
        queue, get_best_events_for_candidates(open_emails(queue, as_of), events), as_of
    )


def reconcile_with_best_events(
    queue: DataFrame, best: DataFrame, as_of: datetime
) -> DataFrame:
    """Reconcile against precomputed best events and return the full queue with a `changed` flag.

    Open rows are shuffled once, for the join. All other rows, which make up nearly all of a
    long-lived queue, pass through without a shuffle.
    """
    unchanged = queue.filter(~holds(is_open(as_of))).withColumn("changed", F.lit(False))
    return apply_best_events(open_emails(queue, as_of), best, as_of).unionByName(
        unchanged
    )


def merge_reconciled_statuses(queue: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Merge the statuses from earlier reconciliation runs into the current queue rows.

    A reconciled status is kept until the queue row has a final status or a different provider id.
    """
    previous_results = reconciled.filter(
        F.col("status_id").isin(list(rules.PRIORITIES))
    )
    status = F.col("status_id")
    is_stale = status.isin(rules.OPEN_STATUSES) & (status != F.col("stored.status_id"))
    preserved_columns = "status_id", "last_email_sent_at", "updated_at"
    return preserve_stored_values(
        queue,
        previous_results,
        ["id", "provider_email_id"],
        preserved_columns,
        is_stale,
    )


def build_sync_summary_dict(updated_count: int, as_of: datetime) -> dict:
    """Return the same fields as `build_sync_summary` as a dict, from a precomputed count."""
    return {
        "batch_size": updated_count,
        "more_to_process": updated_count > 0,
        "run_time": format_iso_timestamp(as_of),
    }


def build_sync_summary(updated_rows: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize either update job in one row: update count, whether it is nonzero, and run time."""
    return updated_rows.agg(F.count("*").alias("batch_size")).withColumns(
        {
            "more_to_process": F.col("batch_size") > 0,
            "run_time": F.lit(format_iso_timestamp(as_of)),
        }
    )


def _select_update_values(best: DataFrame) -> DataFrame:
    return best.select(
        "provider_email_id",
        F.col("status_id").alias("new_status_id"),
        F.col("webhook_received_at").alias("new_sent_at"),
    )


def _apply_updates(
    joined: DataFrame, is_changed: Column, changed_at: Column
) -> DataFrame:
    new_values = {
        "status_id": F.col("new_status_id"),
        "last_email_sent_at": F.col("new_sent_at"),
        "updated_at": changed_at,
    }
    return update_where(joined, is_changed, new_values)
