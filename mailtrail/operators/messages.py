"""Parse and validate queued messages, producing event log rows or rejection reasons."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import (
    all_not_null,
    evaluate_once,
    first_matching_label,
    holds,
    translate,
)
from mailtrail.functions.strict_json import Json, with_parsed_json
from mailtrail.functions.times import timestamp_literal, parse_rfc3339
from mailtrail.sources.tables import AppendTable

# Natural key of a provider event, shared by all redelivered or stored duplicates.
EVENT_KEY = ["provider_email_id", "status_id", "webhook_received_at"]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each body's email id, event type and time, and add a rejection `reason` if invalid."""
    message = Json("_message")
    extracted = evaluate_once(
        with_parsed_json(messages, F.col("body"), "_message"),
        _is_json=message.is_present,
        provider_email_id=message[rules.EMAIL_ID_KEY].filled_text,
        event_type=message[rules.EVENT_TYPE_KEY].filled_text,
        _time_text=message[rules.EVENT_TIME_KEY].filled_text,
    )
    timestamped = evaluate_once(
        extracted, webhook_received_at=parse_rfc3339(F.col("_time_text"))
    )
    reason = first_matching_label(
        {
            "parse_error": ~F.col("_is_json"),
            "missing_properties": ~all_not_null(
                "provider_email_id", "event_type", "_time_text"
            ),
            "bad_time": F.col("webhook_received_at").isNull(),
        }
    )
    return timestamped.withColumn("reason", reason).drop(
        "_message", "_is_json", "_time_text"
    )


def filter_valid_messages(
    parsed: DataFrame, fail_on_bad_time: bool = False
) -> DataFrame:
    """Return the messages that passed validation.

    With `fail_on_bad_time`, an otherwise valid message with an unparseable timestamp fails any job
    that evaluates the result, so that nothing from its batch is written.
    """
    is_valid = F.col("reason").isNull()
    if fail_on_bad_time:
        error_message = F.concat_ws(
            " ", F.lit("unreadable event time in record"), "record_id"
        )
        is_valid = F.when(
            F.col("reason") == "bad_time", F.raise_error(error_message)
        ).otherwise(is_valid)
    return parsed.filter(is_valid).drop("reason")


def filter_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw body, in a schema that can be re-ingested."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "record_id", "received_at", "body", "reason"
    )


def resolve_status_ids(
    df: DataFrame,
    statuses: DataFrame,
    name_col: str = "event_type",
    into: str = "status_id",
) -> DataFrame:
    """Look up the lowest status id by exact name match. Unknown names get a null id."""
    status_lookup = statuses.groupBy(F.col("status").alias(name_col)).agg(
        F.min("id").alias(into)
    )
    return df.join(status_lookup, name_col, "left")


def messages_to_events(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Parse messages and return the valid ones with their `EVENT_KEY` columns."""
    return resolve_status_ids(filter_valid_messages(parse_messages(messages)), statuses)


def append_events(
    events: DataFrame, log: AppendTable, as_of: datetime, label: str
) -> DataFrame:
    """Atomically append events to the log with audit timestamps, without deduplicating.

    Each row keeps its source `record_id`. Returns the rows as stored.
    """
    stored_at = timestamp_literal(as_of)
    rows = events.select(
        *EVENT_KEY,
        stored_at.alias("created_at"),
        stored_at.alias("updated_at"),
        "record_id"
    )
    return log.append(rows, label)


def summarize_ingest(parsed: DataFrame) -> DataFrame:
    """Return one row with the `processed` and `invalid` message counts and the `outcome`."""
    counts = parsed.agg(
        F.count_if(F.col("reason").isNull()).alias("processed"),
        F.count("reason").alias("invalid"),
    )
    return counts.withColumn(
        "outcome", _ingest_outcome(F.col("processed"), F.col("invalid"))
    )


def parse_envelopes(envelopes: DataFrame, statuses: DataFrame) -> DataFrame:
    """Explode batches into parsed records. An empty batch yields one row with a null `position`."""
    records = envelopes.select(
        "batch_id",
        "received_at",
        F.posexplode_outer("records").alias("position", "record"),
    ).select("batch_id", "position", "received_at", "record.*")
    return resolve_status_ids(parse_messages(records), statuses)


def batch_outcomes(records: DataFrame) -> DataFrame:
    """Return each batch's outcome and counts. One unparseable timestamp rolls back the batch."""
    has_bad_time = holds(F.col("reason") == "bad_time")
    is_valid = F.col("reason").isNull() | has_bad_time
    counts = records.groupBy("batch_id").agg(
        F.count_if(is_valid).alias("valid"),
        F.count_if(~is_valid & F.col("position").isNotNull()).alias("invalid"),
        F.count_if(is_valid & F.col("status_id").isNull()).alias("unmapped"),
        F.bool_or(has_bad_time).alias("failed"),
    )
    classified = counts.withColumn(
        "outcome",
        F.when(F.col("failed"), "rolled_back").otherwise(
            _ingest_outcome(F.col("valid"), F.col("invalid"))
        ),
    )
    return classified.select(
        "batch_id",
        "outcome",
        translate("outcome", rules.BATCH_STATUS_CODES).alias("status_code"),
        "valid",
        "invalid",
        F.when(F.col("failed"), 0).otherwise(F.col("valid")).alias("processed"),
        F.when(F.col("failed"), 0).otherwise(F.col("unmapped")).alias("unmapped"),
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Deduplicate rejected messages, adding attempt counts and first and last delivery times."""
    return (
        filter_rejected_messages(parse_messages(messages))
        .groupBy("record_id", "body", "reason")
        .agg(
            F.count("*").alias("attempts"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def _ingest_outcome(valid_count: Column, invalid_count: Column) -> Column:
    cases = {"inserted": valid_count > 0, "no_valid_events": invalid_count > 0}
    return first_matching_label(cases, otherwise="empty")
