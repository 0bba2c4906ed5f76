"""Streams that monitor delivery health: event volume, bounce alerts and delivery timeouts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailtrail import rules
from mailtrail.functions.times import (
    HOUR,
    MINUTE,
    timestamp_literal,
    period_start,
    shift_timestamp,
)
from mailtrail.operators.deadlines import (
    event_spans,
    match_timely_events,
    add_deadlines,
)
from mailtrail.operators.engagement import has_status, select_timestamped_events
from mailtrail.operators.messages import EVENT_KEY
from mailtrail.plans.results import cached
from mailtrail.sources.store import TableStore
from mailtrail.streaming.runner import Stream, deduplicate_stream, start_stream


def stream_hourly_counts(
    events: Stream, output: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Maintain `hourly_event_counts` per status, updating past hours when events arrive late."""
    store = TableStore(events.sparkSession, output)
    event_time = F.col("webhook_received_at")
    counts = (
        events.filter(event_time.isNotNull())
        .groupBy(period_start(event_time, HOUR).alias("hour_start"), "status_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("created_at") > shift_timestamp(event_time, HOUR)).alias(
                "late_events"
            ),
            F.max("created_at").alias("last_stored_at"),
        )
    )
    table = store.versioned("hourly_event_counts")
    return start_stream(
        counts, store, "hourly-counts", table.upsert, every_seconds, stateful=True
    )


def stream_bounce_alerts(
    events: Stream,
    output: str,
    window_hours: int = 6,
    alert_percent: int = 10,
    least_outcomes: int = 10,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain `bounce_windows`: the bounce rate and alert flag for each sliding window.

    Streaming state deduplicates events; each batch's new outcomes are added to the stored counts.
    """
    store = TableStore(events.sparkSession, output)
    table = store.versioned("bounce_windows")

    def update_windows(batch: DataFrame, label: str) -> None:
        counts = _count_outcomes_by_window(batch, window_hours)
        if table.exists():
            existing_counts = table.read().join(counts, "window_start", "left_semi")
            counts = _sum_window_counts(
                counts.unionByName(existing_counts.select(*counts.columns))
            )
        bounced = F.col("bounced")
        total = F.col("delivered") + F.col("bounced")
        should_alert = (total >= least_outcomes) & (
            bounced * 100 > total * alert_percent
        )
        table.upsert(
            counts.withColumns(
                {"bounce_share": bounced / total, "alert": should_alert}
            ),
            label,
        )

    outcomes = deduplicate_stream(
        select_timestamped_events(events, [rules.DELIVERED, rules.BOUNCED]), EVENT_KEY
    )
    return start_stream(
        outcomes, store, "bounce-alerts", update_windows, every_seconds, stateful=True
    )


def stream_delivery_timeouts(
    queue: Stream,
    events: Stream,
    output: str,
    timeout_minutes: int = 60,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain `unanswered_emails`: sent emails with no outcome timestamped by their deadline.

    Emails and events may arrive in either order, and an email is retracted when its outcome arrives
    late, which a stream-stream outer join cannot do. Unmatched emails and events are persisted in
    state tables, where each batch looks up only its own provider ids.
    """
    store = TableStore(queue.sparkSession, output)
    timeout = timeout_minutes * MINUTE
    join_key = "provider_email_id"
    unanswered_table = store.versioned("unanswered_emails", lookup_by=join_key)
    spans_table = store.versioned("event_spans", lookup_by=join_key)
    emails_with_deadlines = add_deadlines(queue, timeout)
    is_email = F.col("id").isNotNull()
    is_answered = F.col("answered")

    def update_unanswered_emails(batch: DataFrame, label: str) -> None:
        with cached(batch):
            spans = event_spans(batch.filter(~is_email), timeout).withColumn(
                "batch", F.lit(label)
            )
            new_spans = spans_table.upsert(spans, label)
            emails = batch.filter(is_email).select(*emails_with_deadlines.columns)
            candidate_spans = spans_table.lookup(emails, join_key)
            changes = match_timely_events(emails, candidate_spans, timeout).filter(
                ~is_answered
            )
            if unanswered_table.exists():
                pending_emails = unanswered_table.lookup(new_spans, join_key)
                matched_emails = match_timely_events(
                    pending_emails, new_spans, timeout, "inner"
                )
                changes = changes.unionByName(matched_emails.filter("changed"))
            unanswered_table.upsert(
                changes.drop("changed"), label, remove_where="answered"
            )

    status_events = select_timestamped_events(events, list(rules.PRIORITIES))
    emails_and_events = emails_with_deadlines.unionByName(
        status_events, allowMissingColumns=True
    )
    return start_stream(
        emails_and_events,
        store,
        "delivery-timeouts",
        update_unanswered_emails,
        every_seconds,
    )


def timed_out_emails(store: TableStore, as_of: datetime) -> DataFrame:
    """Return the stored unanswered emails whose deadline is at or before `as_of`."""
    overdue = (
        store.versioned("unanswered_emails")
        .read()
        .filter(F.col("deadline") <= timestamp_literal(as_of))
    )
    return overdue.select("id", "provider_email_id", "deadline", "delay_reported")


def _count_outcomes_by_window(outcomes: DataFrame, window_hours: int) -> DataFrame:
    """Count deliveries and bounces per sliding window.

    Pre-aggregating by hour means overlapping windows replicate hourly totals rather than raw rows.
    """
    hourly_counts = outcomes.groupBy(
        period_start("webhook_received_at", HOUR).alias("hour")
    ).agg(
        F.count_if(has_status(rules.DELIVERED)).alias("delivered"),
        F.count_if(has_status(rules.BOUNCED)).alias("bounced"),
    )
    window = F.window("hour", f"{window_hours} hours", "1 hour")
    return _sum_window_counts(hourly_counts.withColumn("window_start", window["start"]))


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start").agg(
        F.sum("delivered").alias("delivered"), F.sum("bounced").alias("bounced")
    )
