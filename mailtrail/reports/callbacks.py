"""Security and reliability reports for provider webhooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import all_not_null, count_outcomes
from mailtrail.functions.signing import SigningKey
from mailtrail.functions.times import (
    HOUR,
    SECOND,
    micros_between,
    period_start,
    utc_day,
    micros_to_whole_units,
)
from mailtrail.operators.event_log import flag_logged_events
from mailtrail.operators.messages import EVENT_KEY, messages_to_events
from mailtrail.operators.webhooks import (
    webhooks_to_messages,
    clean_headers,
    evaluate_webhooks,
    extract_headers,
    verify_signatures,
)
from mailtrail.scale.sequences import (
    with_window_measures,
    detect_hot_keys,
    last_before,
    next_value,
)
from mailtrail.sources.folders import materialize


def signature_verdicts(deliveries: DataFrame, key: SigningKey) -> DataFrame:
    """Report why each webhook passes or fails, to tell clock skew and bad headers from forgery."""
    verified = verify_signatures(deliveries, key)
    return verified.select("delivery_id", "webhook_id", "age_seconds", "verdict")


def audit_key_rotation(
    deliveries: DataFrame, key: SigningKey, old_key: SigningKey
) -> DataFrame:
    """Count webhooks per day by signing key, to show what retiring the old key would reject."""
    valid_with_new, valid_with_old = (
        F.col("signature_valid") & F.col("signed_by")[key_index] for key_index in (0, 1)
    )
    verified = verify_signatures(deliveries, [key, old_key])
    return verified.groupBy(utc_day("received_at").alias("day")).agg(
        F.count("*").alias("deliveries"),
        F.count_if(valid_with_new & ~valid_with_old).alias("new_only"),
        F.count_if(valid_with_old & ~valid_with_new).alias("old_only"),
        F.count_if(valid_with_new & valid_with_old).alias("both_keys"),
        F.count_if(~F.col("signature_valid")).alias("neither"),
        F.max(F.when(valid_with_old & ~valid_with_new, F.col("received_at"))).alias(
            "last_old_only_at"
        ),
    )


def build_archive_manifest(deliveries: DataFrame) -> DataFrame:
    """List each webhook's day, header count, body size and digest, to verify byte-exact copies."""
    return clean_headers(deliveries).select(
        "delivery_id",
        "received_at",
        utc_day("received_at").alias("received_day"),
        F.array_size(F.map_keys("headers")).alias("header_count"),
        F.octet_length("body").cast("long").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )


def rejections_by_source(deliveries: DataFrame, key: SigningKey) -> DataFrame:
    """Count outcomes per day and source address, to spot forgery bursts and malformed payloads."""
    first_hop = F.trim(F.substring_index("forwarded_for", ",", 1))
    address = F.when(first_hop != "", first_hop).otherwise("unknown")
    hourly = (
        evaluate_webhooks(deliveries, key)
        .groupBy(
            period_start("received_at", HOUR).alias("hour"),
            address.alias("source_address"),
        )
        .agg(
            F.count("*").alias("deliveries"),
            *count_outcomes(rules.WEBHOOK_STATUS_CODES),
        )
    )
    return hourly.groupBy(utc_day("hour").alias("day"), "source_address").agg(
        *(
            F.sum(name).alias(name)
            for name in ("deliveries", *rules.WEBHOOK_STATUS_CODES)
        ),
        F.max("invalid_signature").alias("peak_hour_invalid"),
    )


def retry_chains(deliveries: DataFrame) -> DataFrame:
    """Summarise deliveries sharing a webhook id. Retries are re-signed; replays reuse a signature."""
    attempts = (
        extract_headers(deliveries)
        .filter(all_not_null("webhook_id"))
        .withColumn("digest", F.unhex(F.sha2("body", 256)))
        .select("webhook_id", "delivery_id", "received_at", "signatures", "digest")
    )
    received_at = F.col("received_at")
    windowed = with_window_measures(
        attempts,
        "webhook_id",
        ["received_at", "delivery_id"],
        detect_hot_keys(attempts, "webhook_id"),
        store_first=True,
        previous_at=last_before(received_at),
        next_at=next_value(received_at),
    )
    repeated = windowed.filter(F.coalesce("previous_at", "next_at").isNotNull())
    return repeated.groupBy("webhook_id").agg(
        F.count("*").alias("attempts"),
        F.min(received_at).alias("first_received_at"),
        F.max(received_at).alias("last_received_at"),
        F.max(
            micros_to_whole_units(micros_between("previous_at", received_at), SECOND)
        ).alias("longest_gap_seconds"),
        F.count_distinct("digest").alias("bodies"),
        (F.count("signatures") - F.count_distinct("signatures")).alias(
            "reused_signatures"
        ),
    )


def audit_event_loss(
    deliveries: DataFrame,
    key: SigningKey,
    messages: DataFrame,
    statuses: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Count accepted events per day that reached the log, only the message queue, or neither."""
    published = messages_to_events(
        webhooks_to_messages(evaluate_webhooks(deliveries, key)), statuses
    )
    event_keys = published.select(*EVENT_KEY, F.lit(False).alias("queued")).unionByName(
        messages_to_events(messages, statuses).select(
            *EVENT_KEY, F.lit(True).alias("queued")
        )
    )
    expected = (
        event_keys.groupBy(*EVENT_KEY)
        .agg(
            F.bool_or("queued").alias("queued"),
            F.bool_or(~F.col("queued")).alias("published"),
        )
        .filter("published")
    )
    flagged = flag_logged_events(materialize(expected, "expected-events"), events)
    is_logged = F.col("logged")
    is_queued = F.col("queued")
    daily = flagged.groupBy(utc_day("webhook_received_at").alias("event_day")).agg(
        F.count("*").alias("expected"),
        F.count_if(is_logged).alias("logged"),
        F.count_if(~is_logged & is_queued).alias("queued_only"),
        F.count_if(~is_logged & ~is_queued).alias("lost"),
    )
    return daily.withColumn("loss_rate", F.col("lost") / F.col("expected"))
