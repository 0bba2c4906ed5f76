"""Streams over the raw feeds: provider webhooks, queued messages and unsubscribe requests."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailtrail.functions.signing import SigningKey
from mailtrail.functions.times import utc_day
from mailtrail.operators.messages import parse_messages, filter_valid_messages
from mailtrail.plans.ingest import run_event_ingest
from mailtrail.plans.intake import run_webhook_intake
from mailtrail.plans.opt_outs import sync_opt_outs, process_unsubscribe_requests
from mailtrail.plans.results import build_summary_table
from mailtrail.sources.following import sync_index
from mailtrail.sources.readers import read_messages, read_table
from mailtrail.sources.store import TableStore
from mailtrail.streaming.runner import (
    Stream,
    resolve_batch_time,
    deduplicate_stream,
    start_stream,
)


def stream_webhook_intake(
    deliveries: Stream, key: SigningKey, output: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Authenticate incoming webhooks and publish each accepted message exactly once."""
    store = TableStore(deliveries.sparkSession, output)

    def publish_batch(batch: DataFrame, label: str) -> None:
        run_webhook_intake(batch, key, output, label)

    return start_stream(deliveries, store, "intake", publish_batch, every_seconds)


def stream_webhook_archive(
    deliveries: Stream, output: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Load each captured webhook file exactly once into `webhook_archive`, partitioned by day."""
    store = TableStore(deliveries.sparkSession, output)
    archive = store.appended("webhook_archive")
    archive.folder.create()

    def archive_batch(batch: DataFrame, label: str) -> None:
        # Rebalance so that tasks don't each write a small file to every day partition.
        rebalanced_df = batch.hint("rebalance", "received_day")
        archive.append(rebalanced_df, label, partition_by=["received_day"])

    deliveries_with_day = deliveries.withColumn("received_day", utc_day("received_at"))
    return start_stream(
        deliveries_with_day, store, "archive", archive_batch, every_seconds
    )


def stream_event_ingest(
    messages: Stream,
    statuses_path: str,
    output: str,
    as_of: datetime | None = None,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Ingest messages into the event log, quarantining invalid ones and recording batch counts.

    The status table is reloaded for each batch, so adding a status does not require a restart.
    """
    store = TableStore(messages.sparkSession, output)

    def ingest_batch(batch: DataFrame, label: str) -> None:
        statuses = read_table(store.spark, "email_statuses", statuses_path)
        result = run_event_ingest(
            batch, statuses, output, resolve_batch_time(as_of), label
        )
        schema = "processed long, invalid long, outcome string"
        counts = build_summary_table(store.spark, schema, [result.summary])
        store.appended("ingest_counts").append(counts, label)

    return start_stream(messages, store, "ingest", ingest_batch, every_seconds)


def stream_webhooks_to_log(
    deliveries: Stream,
    key: SigningKey,
    statuses_path: str,
    output: str,
    as_of: datetime | None = None,
    every_seconds: int | None = None,
) -> list[StreamingQuery]:
    """Run intake and ingest as two streams chained through the messages table."""
    store = TableStore(deliveries.sparkSession, output)
    store.messages.folder.create()
    intake_query = stream_webhook_intake(deliveries, key, output, every_seconds)
    try:
        if not every_seconds:
            # An availableNow trigger only reads files present at startup, so finish intake first.
            intake_query.awaitTermination()
        messages = read_messages(store.spark, store.messages.path, streaming=True)
        return [
            intake_query,
            stream_event_ingest(messages, statuses_path, output, as_of, every_seconds),
        ]
    except BaseException:
        intake_query.stop()
        raise


def stream_distinct_events(
    messages: Stream, output: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Append provider events to `distinct_events`, deduplicating redeliveries and retries."""
    store = TableStore(messages.sparkSession, output)
    events = deduplicate_stream(
        filter_valid_messages(parse_messages(messages)),
        ["provider_email_id", "event_type", "webhook_received_at"],
    )
    table = store.appended("distinct_events")
    return start_stream(
        events, store, "distinct-events", table.append, every_seconds, stateful=True
    )


def stream_unsubscribes(
    requests: Stream,
    queue_path: str,
    opt_outs: DataFrame,
    output: str,
    as_of: datetime | None = None,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Record opt-outs, deduplicated by message id, and one outcome per unsubscribe request.

    Each batch adds new queue files to a message id index, so links in emails sent after startup
    can be resolved, and looks up only the requested ids. `opt_outs` is synced at every startup.
    """
    store = TableStore(requests.sparkSession, output)
    message_index = store.versioned("message_index", lookup_by="message_id")
    sync_opt_outs(store, opt_outs)

    def lookup_emails(requests_df: DataFrame) -> DataFrame:
        return message_index.lookup(
            requests_df.select(F.col("valid_id").alias("message_id")), "message_id"
        )

    def record_opt_outs(batch: DataFrame, label: str) -> None:
        queue = read_table(store.spark, "email_queue", queue_path)
        sync_index(
            message_index, queue, "id", F.lower("message_id").alias("message_id")
        )
        process_unsubscribe_requests(
            batch, lookup_emails, store, resolve_batch_time(as_of), label
        )

    return start_stream(requests, store, "unsubscribes", record_opt_outs, every_seconds)
