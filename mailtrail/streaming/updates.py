"""Streams that maintain email statuses and campaign members by upserting only changed rows."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailtrail.operators.campaign import (
    apply_bonus_windows,
    get_first_campaign_sends,
    merge_existing_bonus_windows,
    is_qualifying_campaign_email,
)
from mailtrail.operators.reconcile import (
    get_best_event_per_email,
    merge_reconciled_statuses,
    rank_events,
    reconcile_with_best_events,
)
from mailtrail.plans.results import cached
from mailtrail.sources.following import detect_source_changes
from mailtrail.sources.readers import read_table
from mailtrail.sources.store import TableStore
from mailtrail.sources.tables import VersionedTable
from mailtrail.streaming.runner import Stream, resolve_batch_time, start_stream

_CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


def stream_best_statuses(
    events: Stream, output: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Maintain `best_statuses`: each email's highest-priority event. No status is terminal."""
    store = TableStore(events.sparkSession, output)
    best_events = get_best_event_per_email(rank_events(events))
    table = store.versioned("best_statuses")
    return start_stream(
        best_events, store, "best-statuses", table.upsert, every_seconds, stateful=True
    )


def stream_status_reconciliation(
    events: Stream,
    queue_path: str,
    output: str,
    as_of: datetime | None = None,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Reconcile non-terminal emails in a stored copy of the queue as their events arrive.

    Each email's best event so far is persisted, so the event log is never rescanned. Every batch
    also syncs new or changed emails from `queue_path` and applies any events that arrived before
    them. As with scheduled runs, results depend on timing: an email marked opened keeps that status
    if its click arrives later.
    """
    store = TableStore(events.sparkSession, output)
    join_key = "provider_email_id"
    queue_table, best_events_table = (
        store.versioned(name, join_key) for name in ("email_queue", "deciding_events")
    )

    def select_best_events(ranked_events: DataFrame) -> DataFrame:
        return get_best_event_per_email(ranked_events).drop("ranked_events")

    def reconcile_batch(ranked_events: DataFrame, label: str) -> None:
        apply_events = partial(
            reconcile_with_best_events, as_of=resolve_batch_time(as_of)
        )
        best_events = _merge_state(
            best_events_table,
            select_best_events(ranked_events),
            select_best_events,
            label,
        )
        source_df = read_table(store.spark, "email_queue", queue_path)
        _sync_source_changes(
            queue_table,
            source_df,
            merge_reconciled_statuses,
            best_events_table,
            apply_events,
        )
        queue_table.upsert(
            apply_events(queue_table.lookup(best_events, join_key), best_events)
            .filter("changed")
            .drop("changed"),
            label,
        )

    return start_stream(
        rank_events(events), store, "reconciliation", reconcile_batch, every_seconds
    )


def stream_campaign_attribution(
    queue: Stream,
    members_path: str,
    output: str,
    as_of: datetime | None = None,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Start a member's bonus window when a qualifying email arrives. Once set, it never changes.

    Each user's earliest send time is persisted. Every batch syncs new or changed members from
    `members_path` and starts the window for those whose email arrived before their member record.
    """
    store = TableStore(queue.sparkSession, output)
    join_key = "user_id"
    members_table, sends_table = (
        store.versioned(name, join_key)
        for name in ("campaign_members", "campaign_sends")
    )

    def select_earliest_sends(sends: DataFrame) -> DataFrame:
        return sends.groupBy(join_key).agg(F.min("sent_at").alias("sent_at"))

    def attribute_batch(emails: DataFrame, label: str) -> None:
        apply_sends = partial(apply_bonus_windows, as_of=resolve_batch_time(as_of))
        sends = _merge_state(
            sends_table, get_first_campaign_sends(emails), select_earliest_sends, label
        )
        source_df = read_table(store.spark, "campaign_members", members_path)
        _sync_source_changes(
            members_table,
            source_df,
            merge_existing_bonus_windows,
            sends_table,
            apply_sends,
        )
        attributed_members = apply_sends(
            members_table.lookup(sends, join_key), sends
        ).filter("changed")
        members_table.upsert(attributed_members.drop("changed"), label)

    # Only filters and projections applied before foreachBatch are pushed down to the file scan.
    emails = queue.filter(is_qualifying_campaign_email()).select(
        "user_id", "category_id", "status_id", "last_email_sent_at"
    )
    return start_stream(emails, store, "attribution", attribute_batch, every_seconds)


def _merge_state(
    state_table: VersionedTable,
    updates_df: DataFrame,
    reduce_by_key: Callable[[DataFrame], DataFrame],
    label: str,
) -> DataFrame:
    """Merge a batch's rows (one per key) into the state table and return the merged rows."""
    if not state_table.exists():
        return state_table.upsert(updates_df, label)
    with cached(updates_df):
        existing_df = state_table.lookup(updates_df, state_table.lookup_by).join(
            updates_df, state_table.keys, "left_semi"
        )
        return state_table.upsert(
            reduce_by_key(updates_df.unionByName(existing_df)), label
        )


def _sync_source_changes(
    table: VersionedTable,
    source_df: DataFrame,
    merge_existing: _CombineFn,
    state_table: VersionedTable,
    apply_state: _CombineFn,
) -> None:
    """Upsert the source's new and changed rows after applying their stored state."""
    with detect_source_changes(table, source_df, merge_existing) as changes:
        if changes is not None:
            table.upsert(
                apply_state(
                    changes, state_table.lookup(changes, state_table.lookup_by)
                ).drop("changed")
            )
