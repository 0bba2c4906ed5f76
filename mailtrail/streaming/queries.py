"""Queries that run each stream to completion over a dataset folder and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail.dataset import Dataset
from mailtrail.operators.messages import EVENT_KEY
from mailtrail.sources.following import is_source_row
from mailtrail.sources.store import TableStore
from mailtrail.streaming import feeds, monitors, sessions, updates


def webhook_intake_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages published from the webhook stream."""
    dataset = Dataset(spark, folder)
    store = dataset.store("intake-stream")
    deliveries = dataset.stream("webhook_deliveries")
    feeds.stream_webhook_intake(
        deliveries, dataset.key, store.folder
    ).awaitTermination()
    return store.messages.read().select(
        F.col("record_id").cast("long").alias("delivery_id"),
        F.col("body").alias("message"),
    )


def event_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event log ingested from the message stream."""
    dataset = Dataset(spark, folder)
    return _run_event_ingest(dataset).events.read().select(*EVENT_KEY)


def ingest_stream_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the processed and invalid message counts, summed over all ingest batches."""
    dataset = Dataset(spark, folder)
    counts = _run_event_ingest(dataset).appended("ingest_counts").read()
    return counts.agg(
        F.sum("processed").alias("processed"), F.sum("invalid").alias("invalid")
    )


def webhook_to_event_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event log built from raw webhooks by the chained intake and ingest streams."""
    dataset = Dataset(spark, folder)
    store = dataset.store("two-streams")
    deliveries = dataset.stream("webhook_deliveries")
    statuses_path = dataset.path("email_statuses")
    queries = feeds.stream_webhooks_to_log(
        deliveries, dataset.key, statuses_path, store.folder, dataset.as_of
    )
    for query in queries:
        query.awaitTermination()
    return store.events.read().select(*EVENT_KEY)


def event_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated provider events from the message stream."""
    dataset = Dataset(spark, folder)
    store = dataset.store("distinct-events")
    feeds.stream_distinct_events(
        dataset.stream("event_messages"), store.folder
    ).awaitTermination()
    return store.appended("distinct_events").read()


def unsubscribe_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the opt-out table after processing the request stream, with new rows flagged."""
    dataset = Dataset(spark, folder)
    store = dataset.store("opt-out-stream")
    requests = dataset.stream("unsubscribe_requests")
    queue_path = dataset.path("email_queue")
    query = feeds.stream_unsubscribes(
        requests, queue_path, dataset.opt_outs, store.folder, dataset.as_of
    )
    query.awaitTermination()
    opt_outs = store.opt_outs.read(with_label=True)
    return opt_outs.withColumn("is_new", ~is_source_row()).drop("batch")


def status_reconciliation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the email queue after reconciling it with the event stream."""
    dataset = Dataset(spark, folder)
    store = dataset.store("reconciliation-stream")
    events = dataset.stream("email_events")
    queue_path = dataset.path("email_queue")
    query = updates.stream_status_reconciliation(
        events, queue_path, store.folder, dataset.as_of
    )
    query.awaitTermination()
    return store.queue.read()


def best_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each email's highest-priority event from the event stream."""
    dataset = Dataset(spark, folder)
    store = dataset.store("best-statuses")
    updates.stream_best_statuses(
        dataset.stream("email_events"), store.folder
    ).awaitTermination()
    return store.versioned("best_statuses").read()


def campaign_attribution_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return campaign members after streaming outbound emails, with new attributions flagged."""
    dataset = Dataset(spark, folder)
    store = dataset.store("attribution-stream")
    emails = dataset.stream("email_queue")
    members_path = dataset.path("campaign_members")
    query = updates.stream_campaign_attribution(
        emails, members_path, store.folder, dataset.as_of
    )
    query.awaitTermination()
    is_attributed = F.col("email_sent_at").isNotNull()
    initial_members = dataset.members.select("id", is_attributed.alias("was_stamped"))
    is_newly_attributed = (is_attributed & ~F.col("was_stamped")).alias("stamped_now")
    bonus_columns = ["email_sent_at", "bonus_start_at", "bonus_expires_at"]
    return (
        store.members.read()
        .join(initial_members, "id")
        .select("id", "user_id", is_newly_attributed, *bonus_columns)
    )


def hourly_event_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts per status from the event stream."""
    dataset = Dataset(spark, folder)
    store = dataset.store("hourly-counts")
    monitors.stream_hourly_counts(
        dataset.stream("email_events"), store.folder
    ).awaitTermination()
    return store.versioned("hourly_event_counts").read()


def bounce_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bounce rate and alert flag for each six-hour window of the event stream."""
    dataset = Dataset(spark, folder)
    store = dataset.store("bounce-alerts")
    monitors.stream_bounce_alerts(
        dataset.stream("email_events"), store.folder
    ).awaitTermination()
    return store.versioned("bounce_windows").read()


def delivery_timeout_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the emails in the outbound stream that had no outcome within an hour."""
    dataset = Dataset(spark, folder)
    store = dataset.store("delivery-timeouts")
    emails = dataset.stream("email_queue")
    events = dataset.stream("email_events")
    monitors.stream_delivery_timeouts(emails, events, store.folder).awaitTermination()
    overdue = monitors.timed_out_emails(store, dataset.as_of)
    return store.versioned("timed_out_emails").publish(overdue)


def engagement_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return users' engagement sessions from the event stream."""
    dataset = Dataset(spark, folder)
    store = dataset.store("sessions")
    events = dataset.stream("email_events")
    queue_path = dataset.path("email_queue")
    sessions.stream_engagement_sessions(
        events, queue_path, store.folder
    ).awaitTermination()
    return store.versioned("sessions").read()


def _run_event_ingest(dataset: Dataset) -> TableStore:
    store = dataset.store("ingest-stream")
    messages = dataset.stream("event_messages")
    statuses_path = dataset.path("email_statuses")
    feeds.stream_event_ingest(
        messages, statuses_path, store.folder, dataset.as_of
    ).awaitTermination()
    return store
