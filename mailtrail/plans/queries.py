"""Batch job entry points. Each reads a dataset folder and writes to shared scratch space."""

from pyspark.sql import DataFrame, SparkSession

from mailtrail.dataset import Dataset
from mailtrail.functions.times import DAY
from mailtrail.operators.messages import dead_letters
from mailtrail.plans import (
    campaign,
    erasure,
    ingest,
    intake,
    log_upkeep,
    opt_outs,
    service,
    status_sync,
)


def webhook_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Authenticate all webhooks and publish their messages. Returns each webhook's outcome."""
    data = Dataset(spark, folder)
    return intake.run_webhook_intake(
        data.deliveries, data.key, data.output("intake")
    ).rows


def event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Log the valid messages and quarantine the rest. Returns each message's outcome."""
    data = Dataset(spark, folder)
    output = data.output("ingest")
    return ingest.run_event_ingest(
        data.messages, data.statuses, output, data.as_of
    ).rows


def event_batch_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each batch envelope atomically. Returns each batch's outcome."""
    data = Dataset(spark, folder)
    output = data.output("batch-ingest")
    return ingest.run_batch_ingest(
        data.envelopes, data.statuses, output, data.as_of
    ).rows


def dead_letter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Store each rejected message once, with its rejection reason and delivery attempts."""
    data = Dataset(spark, folder)
    return data.publish("dead_letters", dead_letters(data.messages))


def status_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile all open emails. Returns the published queue."""
    data = Dataset(spark, folder)
    output = data.output("reconciliation")
    return status_sync.run_status_reconciliation(
        data.queue, data.events, output, data.as_of
    ).rows


def capped_status_run(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile once within the service's candidate and update limits. Returns the changes."""
    data = Dataset(spark, folder)
    output = data.output("capped-run")
    return status_sync.run_capped_reconciliation(
        data.queue, data.events, output, data.as_of
    ).rows


def status_sync_until_done(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat bounded runs until one makes no updates. Returns one row per run."""
    data = Dataset(spark, folder)
    output = data.output("repeated-runs")
    return status_sync.run_until_done(data.queue, data.events, output, data.as_of).rows


def daily_reconciliation_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the last 31 nightly runs. Returns the changed emails."""
    data = Dataset(spark, folder)
    output = data.output("nightly-backfill")
    return status_sync.run_nightly_backfill(
        data.queue, data.events, output, data.as_of
    ).rows


def incremental_status_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the emails with events stored in the last week. Returns the changes."""
    data = Dataset(spark, folder)
    merged = status_sync.run_incremental_merge(
        data.queue, data.events, data.output("merge"), data.as_of, data.as_of - 7 * DAY
    )
    return merged.rows.select("id", "status_id", "last_email_sent_at", "updated_at")


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Set bonus windows for campaign members without one. Returns the published table."""
    data = Dataset(spark, folder)
    output = data.output("attribution")
    return campaign.run_campaign_attribution(
        data.members, data.queue, output, data.as_of
    ).rows


def at_risk_enrolment(spark: SparkSession, folder: str) -> DataFrame:
    """Enrol inactive users in the campaign. Returns the enrolled users."""
    data = Dataset(spark, folder)
    return campaign.run_enrolment(
        data.members,
        data.queue,
        data.events,
        data.opt_outs,
        data.output("enrolment"),
        data.as_of,
    ).rows


def unsubscribe_processing(spark: SparkSession, folder: str) -> DataFrame:
    """Record the new opt-outs. Returns each request's outcome."""
    data = Dataset(spark, folder)
    return opt_outs.run_unsubscribe_processing(
        data.requests, data.queue, data.opt_outs, data.output("opt-outs"), data.as_of
    ).rows


def scheduled_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Run reconciliation and attribution twice, an hour apart. Returns the four job summaries."""
    data = Dataset(spark, folder)
    return service.run_scheduled_sync(
        data.queue,
        data.events,
        data.members,
        data.output("schedule"),
        data.as_of,
        runs=2,
    ).rows


def webhook_to_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end from raw webhooks. Returns the final campaign table."""
    data = Dataset(spark, folder)
    tables = data.statuses, data.events, data.queue, data.members
    return service.run_webhook_to_campaign(
        data.deliveries, data.key, *tables, data.output("service"), data.as_of
    ).rows


def event_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write a deduplicated copy of the event log. Returns the compacted log."""
    data = Dataset(spark, folder)
    return log_upkeep.run_log_compaction(data.events, data.output("compaction")).rows


def event_log_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Recover missing events from the retained messages. Returns the recovered events."""
    data = Dataset(spark, folder)
    tables = data.messages, data.envelopes, data.statuses, data.events
    return log_upkeep.run_log_backfill(
        *tables, data.output("log-backfill"), data.as_of
    ).rows


def event_log_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the events that are no longer needed. Returns counts per destination and month."""
    data = Dataset(spark, folder)
    output = data.output("retention")
    return log_upkeep.run_log_retention(
        data.events, data.queue, output, data.as_of
    ).rows


def user_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored tables without the erased users. Returns row counts before and after."""
    data = Dataset(spark, folder)
    tables = data.queue, data.events, data.members, data.opt_outs
    return erasure.run_user_erasure(data.erasures, *tables, data.output("erasure")).rows


def raw_capture_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw feeds without the erased users' emails. Returns counts per table and day."""
    data = Dataset(spark, folder)
    feeds = data.deliveries, data.messages, data.envelopes, data.requests
    return erasure.run_capture_purge(
        data.erasures, data.queue, *feeds, data.output("purge")
    ).rows
