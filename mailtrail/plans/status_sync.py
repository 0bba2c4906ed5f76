"""Jobs that reconcile the outbound queue's statuses with the event log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.times import DAY, EPOCH, to_utc, timestamp_literal
from mailtrail.operators.bounded_runs import bounded_runs
from mailtrail.operators.nightly import nightly_changes
from mailtrail.operators.reconcile import (
    apply_best_events,
    apply_status_changes,
    get_best_event_per_email,
    get_best_events_for_candidates,
    merge_reconciled_statuses,
    open_emails,
    pending_changes,
    rank_events,
    reconcile_statuses,
    build_sync_summary,
)
from mailtrail.plans.results import JobResult, finish_job, publish_updated_table
from mailtrail.scale.joins import prefilter_by_broadcast
from mailtrail.sources.folders import materialize
from mailtrail.sources.following import detect_source_changes
from mailtrail.sources.store import TableStore


def run_status_reconciliation(
    queue: DataFrame,
    events: DataFrame,
    output: str,
    as_of: datetime,
    run_id: str | None = None,
) -> JobResult:
    """Update each open email to the status of its top-ranked event and publish the full queue."""
    table = TableStore(queue.sparkSession, output).queue
    reconciled = reconcile_statuses(queue, events, as_of)
    return publish_updated_table(
        "status reconciliation", table, reconciled, as_of, run_id
    )


def run_capped_reconciliation(
    queue: DataFrame,
    events: DataFrame,
    output: str,
    as_of: datetime,
    candidate_limit: int = rules.CANDIDATE_LIMIT,
    update_limit: int = rules.UPDATE_LIMIT,
) -> JobResult:
    """Reconcile one bounded batch in id order and publish the full queue. Returns the changes."""
    table = TableStore(queue.sparkSession, output).queue
    changes = pending_changes(queue, events, as_of, candidate_limit, update_limit)
    changes = materialize(changes, "status-changes")
    table.publish(apply_status_changes(queue, changes, as_of))
    return finish_job(
        "capped reconciliation", changes, build_sync_summary(changes, as_of)
    )


def run_until_done(
    queue: DataFrame,
    events: DataFrame,
    output: str,
    as_of: datetime,
    candidate_limit: int = rules.CANDIDATE_LIMIT,
    update_limit: int = rules.UPDATE_LIMIT,
) -> JobResult:
    """Repeat bounded runs until one makes no updates, and report what the limits leave pending.

    Emails that stay open still count towards the candidate limit and can starve all later ones.
    A row changes at most once, so the log is read once and the queue written once. Returns one
    row per run.
    """
    table = TableStore(queue.sparkSession, output).queue
    candidates = open_emails(queue, as_of)
    reconciled = apply_best_events(
        candidates, get_best_events_for_candidates(candidates, events), as_of
    )
    backlog = reconciled.select("id", "status_id", "last_email_sent_at", "changed")
    runs, updates = bounded_runs(
        materialize(backlog, "backlog"), candidate_limit, update_limit
    )
    changes = updates.withColumnsRenamed(
        {"id": "queue_id", "status_id": "new_status_id"}
    )
    table.publish(apply_status_changes(queue, changes, as_of))
    metrics = runs.agg(
        F.count("*").alias("runs"),
        F.sum("batch_size").alias("updated"),
        F.min("pending").alias("pending"),
    )
    return finish_job("repeated runs", runs, metrics)


def run_nightly_backfill(
    queue: DataFrame, events: DataFrame, output: str, as_of: datetime, nights: int = 31
) -> JobResult:
    """Backfill missed nightly runs, the last at `as_of`, as if each had run on schedule.

    This differs from a single late run because an email keeps the first terminal status it reaches.
    Publishes the final queue and returns the changed rows.
    """
    table = TableStore(queue.sparkSession, output).queue
    first_run = to_utc(as_of) - (nights - 1) * DAY
    changes = materialize(
        nightly_changes(queue, events, first_run, nights), "nightly-changes"
    )
    table.publish(apply_status_changes(queue, changes, as_of))
    rows = changes.withColumnsRenamed({"queue_id": "id", "new_status_id": "status_id"})
    return finish_job(
        "nightly backfill", rows, build_sync_summary(changes, as_of), nights=nights
    )


def run_incremental_merge(
    queue: DataFrame,
    events: DataFrame,
    output: str,
    as_of: datetime,
    first_mark: datetime = EPOCH,
) -> JobResult:
    """Reconcile only the emails with events since the last run, and upsert the changes.

    Emails added or modified in `queue` since then are also loaded and reconciled, as their events
    may have been logged earlier. The watermark starts at `first_mark` and is advanced last, so an
    interrupted run can safely be retried. Returns the changed rows.
    """
    store = TableStore(queue.sparkSession, output)
    join_key = "provider_email_id"
    table = store.versioned("email_queue", lookup_by=join_key)
    watermark_table = store.versioned("merge_mark")
    watermark = timestamp_literal(
        _read_watermarks(watermark_table.read())["mark"]
        if watermark_table.exists()
        else first_mark
    )
    new_events = events.filter(F.col("updated_at") > watermark)
    recent_keys = materialize(new_events.select(join_key).distinct(), "recent")

    with detect_source_changes(
        table, queue, merge_reconciled_statuses
    ) as source_changes:
        affected = open_emails(table.lookup(recent_keys, join_key), as_of).join(
            recent_keys, join_key, "left_semi"
        )
        if source_changes is not None:
            affected = affected.join(source_changes, "id", "left_anti").unionByName(
                source_changes
            )
        candidates = materialize(affected.select(*queue.columns), "due")
        best_events = get_best_event_per_email(
            rank_events(prefilter_by_broadcast(events, candidates, join_key))
        )
        changed = apply_best_events(
            open_emails(candidates, as_of), best_events, as_of
        ).filter("changed")
        updates = materialize(changed.drop("changed"), "status-changes")
        source_only = (
            updates.limit(0)
            if source_changes is None
            else source_changes.join(updates, "id", "left_anti")
        )
        table.upsert(updates.unionByName(source_only))

    new_watermark = watermark_table.publish(
        new_events.agg(F.greatest(watermark, F.max("updated_at")).alias("mark"))
    )
    return finish_job(
        "incremental merge",
        updates,
        build_sync_summary(updates, as_of),
        **_read_watermarks(new_watermark)
    )


def _read_watermarks(watermarks: DataFrame) -> dict[str, datetime]:
    """Return the single watermark row. Arrow yields UTC timestamps regardless of local timezone."""
    return watermarks.toArrow().to_pylist()[0]
