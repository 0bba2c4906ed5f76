"""Queries that run each pipeline step in isolation on a dataset folder to inspect its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.dataset import Dataset
from mailtrail.operators import campaign, messages, reconcile, unsubscribe, webhooks
from mailtrail.sources.inputs import make_time_label


def clean_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each webhook delivery's non-empty headers as a JSON string."""
    dataset = Dataset(spark, folder)
    cleaned = webhooks.clean_headers(dataset.deliveries)
    return cleaned.select("delivery_id", F.to_json("headers").alias("headers"))


def verify_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each webhook delivery passes signature verification."""
    dataset = Dataset(spark, folder)
    verified = webhooks.verify_signatures(dataset.deliveries, dataset.key)
    return verified.select("delivery_id", "signature_valid")


def normalize_webhooks(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the three message fields from each webhook body, without verifying signatures."""
    dataset = Dataset(spark, folder)
    normalized = webhooks.normalize_webhooks(dataset.deliveries)
    return normalized.select("delivery_id", *webhooks.MESSAGE_FIELDS)


def classify_webhooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome and status code of each webhook delivery."""
    dataset = Dataset(spark, folder)
    verified = webhooks.verify_signatures(dataset.deliveries, dataset.key)
    classified = webhooks.classify_webhooks(webhooks.normalize_webhooks(verified))
    return classified.select("delivery_id", "outcome", "status_code")


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the messages of accepted deliveries for ingest and return the stored rows."""
    dataset = Dataset(spark, folder)
    store = dataset.store("messages")
    evaluated = webhooks.evaluate_webhooks(dataset.deliveries, dataset.key)
    return webhooks.publish_messages(
        evaluated, store.messages, make_time_label(dataset.as_of)
    )


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's parsed fields and its rejection reason, if any."""
    dataset = Dataset(spark, folder)
    return messages.parse_messages(dataset.messages).drop("received_at", "body")


def valid_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages that pass validation."""
    dataset = Dataset(spark, folder)
    valid = messages.filter_valid_messages(messages.parse_messages(dataset.messages))
    return valid.drop("received_at", "body")


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages that fail validation, with their body and rejection reason."""
    dataset = Dataset(spark, folder)
    return messages.filter_rejected_messages(messages.parse_messages(dataset.messages))


def resolve_status_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid message's event type and the status id it maps to."""
    dataset = Dataset(spark, folder)
    resolved = messages.messages_to_events(dataset.messages, dataset.statuses)
    return resolved.select("record_id", "event_type", "status_id")


def append_events(spark: SparkSession, folder: str) -> DataFrame:
    """Append the valid messages to an event log and return the stored rows."""
    dataset = Dataset(spark, folder)
    store = dataset.store("event-log")
    events = messages.messages_to_events(dataset.messages, dataset.statuses)
    return messages.append_events(
        events, store.events, dataset.as_of, make_time_label(dataset.as_of)
    )


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts of processed and invalid messages."""
    dataset = Dataset(spark, folder)
    return messages.summarize_ingest(messages.parse_messages(dataset.messages))


def open_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return the emails that are still eligible for reconciliation."""
    dataset = Dataset(spark, folder)
    return reconcile.open_emails(dataset.queue, dataset.as_of)


def candidate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events that belong to open emails."""
    dataset = Dataset(spark, folder)
    return reconcile.filter_candidate_events(
        dataset.events, reconcile.open_emails(dataset.queue, dataset.as_of)
    )


def rank_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events that can determine an email's status, with their priority."""
    return reconcile.rank_events(Dataset(spark, folder).events)


def best_event_per_email(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-priority event for each email."""
    dataset = Dataset(spark, folder)
    return reconcile.get_best_event_per_email(reconcile.rank_events(dataset.events))


def status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status changes a reconciliation run would make, without applying them."""
    dataset = Dataset(spark, folder)
    return reconcile.pending_changes(dataset.queue, dataset.events, dataset.as_of)


def cap_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open emails selected under the candidate limit."""
    dataset = Dataset(spark, folder)
    candidates = reconcile.open_emails(dataset.queue, dataset.as_of)
    return reconcile.cap_batch(candidates, rules.CANDIDATE_LIMIT, "id")


def apply_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full queue with pending status changes applied and flagged."""
    dataset = Dataset(spark, folder)
    changes = reconcile.pending_changes(dataset.queue, dataset.events, dataset.as_of)
    return reconcile.apply_status_changes(dataset.queue, changes, dataset.as_of)


def sync_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary a reconciliation run would report."""
    dataset = Dataset(spark, folder)
    changes = reconcile.pending_changes(dataset.queue, dataset.events, dataset.as_of)
    return reconcile.build_sync_summary(changes, dataset.as_of)


def campaign_sends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the campaign send time of each user with a member row lacking `email_sent_at`."""
    dataset = Dataset(spark, folder)
    pending_users = (
        dataset.members.filter(F.col("email_sent_at").isNull())
        .select("user_id")
        .distinct()
    )
    return campaign.get_first_campaign_sends(dataset.queue).join(
        pending_users, "user_id", "left_semi"
    )


def apply_bonus_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all campaign members with new send times and bonus windows applied and flagged."""
    dataset = Dataset(spark, folder)
    sends = campaign.get_first_campaign_sends(dataset.queue)
    return campaign.apply_bonus_windows(dataset.members, sends, dataset.as_of)


def extract_message_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each unsubscribe request's id source (`carrier`) and the id extracted from it."""
    dataset = Dataset(spark, folder)
    extracted = unsubscribe.extract_message_ids(dataset.requests)
    return extracted.select(
        "request_id", "carrier", "requested_id", "bad_body", "in_array"
    )


def validate_message_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each request's message id as missing, wrapped in arrays, invalid or valid."""
    return unsubscribe.parse_requested_ids(Dataset(spark, folder).requests)


def flag_known_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each request's message id exists in the queue."""
    dataset = Dataset(spark, folder)
    flagged = unsubscribe.flag_known_messages(
        unsubscribe.parse_requested_ids(dataset.requests), dataset.queue
    )
    return flagged.select("request_id", "valid_id", "known")


def flag_repeat_unsubscribes(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each request duplicates a stored opt-out or an earlier request."""
    dataset = Dataset(spark, folder)
    parsed_requests = unsubscribe.parse_requested_ids(dataset.requests)
    flagged = unsubscribe.flag_repeat_unsubscribes(parsed_requests, dataset.opt_outs)
    return flagged.select("request_id", "valid_id", "repeated")


def classify_unsubscribes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each unsubscribe request, without writing any opt-outs."""
    dataset = Dataset(spark, folder)
    parsed_requests = unsubscribe.parse_requested_ids(dataset.requests)
    return unsubscribe.evaluate_unsubscribe_requests(
        parsed_requests, dataset.queue, dataset.opt_outs
    )


def append_unsubscribes(spark: SparkSession, folder: str) -> DataFrame:
    """Append the accepted requests to the opt-out table and return the stored rows."""
    dataset = Dataset(spark, folder)
    table = dataset.store("opt-outs").opt_outs
    outcomes = classify_unsubscribes(spark, folder)
    return unsubscribe.append_unsubscribes(
        outcomes, table, dataset.as_of, make_time_label(dataset.as_of)
    )
