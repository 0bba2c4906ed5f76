"""Verify raw webhook deliveries and convert them to three-field messages, without any shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import evaluate_once, first_matching_label, translate
from mailtrail.functions.headers import (
    get_header,
    build_header_index,
    get_signature_header,
)
from mailtrail.functions.signing import SigningKey
from mailtrail.functions.strict_json import Json, with_parsed_json
from mailtrail.sources.tables import AppendTable

PAYLOAD = Json("payload")
DATA = PAYLOAD["data"]
MESSAGE_FIELDS = ["provider_email_id", "event_time_text", "event_type"]


def clean_headers(deliveries: DataFrame) -> DataFrame:
    """Drop headers whose value is empty or null."""
    return deliveries.withColumn(
        "headers", F.map_filter("headers", lambda _, value: value != "")
    )


def extract_headers(deliveries: DataFrame) -> DataFrame:
    """Add `webhook_id`, `signed_time`, `signatures` and `forwarded_for` from the headers."""
    header_index = F.col("_headers")
    indexed = clean_headers(deliveries).withColumn(
        "_headers", build_header_index(F.col("headers"))
    )
    header_columns = {
        "webhook_id": get_signature_header(header_index, "id"),
        "signed_time": get_signature_header(header_index, "timestamp"),
        "signatures": get_signature_header(header_index, "signature"),
        "forwarded_for": get_header(header_index, "x-forwarded-for"),
    }
    return indexed.withColumns(header_columns).drop("_headers")


def verify_signatures(
    deliveries: DataFrame,
    key: SigningKey | Sequence[SigningKey],
    tolerance_seconds: int = rules.SIGNATURE_TOLERANCE_SECONDS,
) -> DataFrame:
    """Add `signature_valid`, its reason code (`verdict`), `age_seconds` and the parsed `payload`.

    Age is measured against `received_at` instead of the wall clock, so replays are deterministic.
    A body is parsed only after its signature is verified. With multiple keys, a match on any key
    is sufficient, and `signed_by` holds one match flag per key.
    """
    keys = key if isinstance(key, Sequence) else [key]
    if not keys or not all(isinstance(k, SigningKey) for k in keys):
        raise ValueError("a signing key is missing")
    signed_seconds = F.when(
        F.col("signed_time").rlike(r"\A\d{1,18}\z"), F.col("signed_time")
    )
    with_age = extract_headers(deliveries).withColumn(
        "age_seconds", F.unix_seconds("received_at") - signed_seconds.try_cast("long")
    )
    signed_text = F.concat_ws(
        ".", "webhook_id", "signed_time", F.coalesce("body", F.lit(""))
    )
    expected_signatures = (
        F.concat(F.lit("v1,"), k.sign(deliveries.sparkSession, signed_text))
        for k in keys
    )
    key_matches = F.array(
        *(
            F.array_contains(F.split("signatures", " "), sig)
            for sig in expected_signatures
        )
    )
    age = F.col("age_seconds")
    failure_reason = first_matching_label(
        {
            "missing_header": F.concat(
                "webhook_id", "signed_time", "signatures"
            ).isNull(),
            "bad_timestamp": age.isNull(),
            "too_old": age > tolerance_seconds,
            "too_new": age < -tolerance_seconds,
            "mismatch": ~F.array_contains("signed_by", True),
        }
    )
    checked = evaluate_once(
        evaluate_once(with_age, signed_by=key_matches), verdict=failure_reason
    )
    parsed = with_parsed_json(
        checked, F.when(F.col("verdict").isNull(), F.col("body")), "payload"
    )
    is_valid = F.col("payload").isNotNull()
    verdict = F.coalesce("verdict", F.when(is_valid, "valid").otherwise("not_json"))
    return parsed.withColumns({"verdict": verdict, "signature_valid": is_valid})


def strip_event_type_prefix(event_type: Column) -> Column:
    """Remove one leading `email.` prefix (case-sensitive) from the provider's event type."""
    stripped = F.substr(event_type, F.lit(len(rules.EVENT_TYPE_PREFIX) + 1))
    return F.when(event_type.startswith(rules.EVENT_TYPE_PREFIX), stripped).otherwise(
        event_type
    )


def normalize_webhooks(deliveries: DataFrame) -> DataFrame:
    """Add the three message fields as strings. Validation is deferred to ingest."""
    if "payload" not in deliveries.columns:
        deliveries = with_parsed_json(deliveries, F.col("body"), "payload")
    fields = {
        "provider_email_id": DATA["email_id"].text,
        "event_time_text": DATA["created_at"].text,
        "event_type": strip_event_type_prefix(F.col("event_type")),
    }
    return evaluate_once(deliveries, event_type=PAYLOAD["type"].string).withColumns(
        fields
    )


def classify_webhooks(normalized: DataFrame) -> DataFrame:
    """Add `outcome` and `status_code` to verified and normalized deliveries."""
    outcome = first_matching_label(
        {
            "invalid_signature": ~F.col("signature_valid"),
            "unusable_payload": F.col("event_type").isNull() | ~DATA.is_present,
        },
        otherwise="accepted",
    )
    return evaluate_once(normalized, outcome=outcome).withColumn(
        "status_code", translate("outcome", rules.WEBHOOK_STATUS_CODES)
    )


def evaluate_webhooks(deliveries: DataFrame, key: SigningKey) -> DataFrame:
    """Return every delivery with its outcome and, if accepted, its fields and JSON `message`."""
    classified = classify_webhooks(
        normalize_webhooks(verify_signatures(deliveries, key))
    )
    is_accepted = F.col("outcome") == "accepted"
    # Variants preserve each value's JSON type and distinguish a missing field from an explicit null.
    fields = F.struct(
        DATA["email_id"].value.alias(rules.EMAIL_ID_KEY),
        DATA["created_at"].value.alias(rules.EVENT_TIME_KEY),
        F.col("event_type").alias(rules.EVENT_TYPE_KEY),
    )
    message_columns = {name: F.col(name) for name in MESSAGE_FIELDS}
    message_columns["message"] = F.to_json(fields, {"ignoreNullFields": "true"})
    return classified.withColumns(
        {name: F.when(is_accepted, value) for name, value in message_columns.items()}
    )


def filter_accepted_webhooks(deliveries: DataFrame, key: SigningKey) -> DataFrame:
    """Return the accepted deliveries, including `payload` for extracting additional fields."""
    return evaluate_webhooks(deliveries, key).filter(F.col("outcome") == "accepted")


def webhooks_to_messages(evaluated: DataFrame) -> DataFrame:
    """Convert each accepted delivery to a queue record with the ingest input schema."""
    return evaluated.filter(F.col("outcome") == "accepted").select(
        F.col("delivery_id").cast("string").alias("record_id"),
        "received_at",
        F.col("message").alias("body"),
    )


def publish_messages(evaluated: DataFrame, table: AppendTable, label: str) -> DataFrame:
    """Atomically append the messages of accepted deliveries and return the stored rows."""
    return table.append(webhooks_to_messages(evaluated), label)
