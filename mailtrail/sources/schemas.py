"""Explicit schemas for all inputs. Schemas are never inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID_TYPE = LongType()
_STRING_TYPE = StringType()
_TIMESTAMP_TYPE = TimestampType()
_STRING_MAP_TYPE = MapType(_STRING_TYPE, _STRING_TYPE)


def _row(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "email_statuses": _row(id=_ID_TYPE, status=_STRING_TYPE),
    "email_queue": _row(
        id=_ID_TYPE,
        message_id=_STRING_TYPE,
        provider_email_id=_STRING_TYPE,
        user_id=_STRING_TYPE,
        status_id=_ID_TYPE,
        category_id=_ID_TYPE,
        last_email_sent_at=_TIMESTAMP_TYPE,
        created_at=_TIMESTAMP_TYPE,
        updated_at=_TIMESTAMP_TYPE,
    ),
    "email_events": _row(
        provider_email_id=_STRING_TYPE,
        status_id=_ID_TYPE,
        webhook_received_at=_TIMESTAMP_TYPE,
        created_at=_TIMESTAMP_TYPE,
        updated_at=_TIMESTAMP_TYPE,
    ),
    "campaign_members": _row(
        id=_ID_TYPE,
        user_id=_STRING_TYPE,
        email_sent_at=_TIMESTAMP_TYPE,
        bonus_start_at=_TIMESTAMP_TYPE,
        bonus_expires_at=_TIMESTAMP_TYPE,
        updated_at=_TIMESTAMP_TYPE,
    ),
    "unsubscribes": _row(
        message_id=_STRING_TYPE, created_at=_TIMESTAMP_TYPE, updated_at=_TIMESTAMP_TYPE
    ),
    "webhook_deliveries": _row(
        delivery_id=_ID_TYPE,
        received_at=_TIMESTAMP_TYPE,
        headers=_STRING_MAP_TYPE,
        body=_STRING_TYPE,
    ),
    "event_messages": _row(
        record_id=_STRING_TYPE, received_at=_TIMESTAMP_TYPE, body=_STRING_TYPE
    ),
    "message_batches": _row(
        batch_id=_ID_TYPE,
        received_at=_TIMESTAMP_TYPE,
        records=ArrayType(_row(record_id=_STRING_TYPE, body=_STRING_TYPE)),
    ),
    "unsubscribe_requests": _row(
        request_id=_ID_TYPE,
        received_at=_TIMESTAMP_TYPE,
        path_parameters=_STRING_MAP_TYPE,
        raw_path=_STRING_TYPE,
        query_parameters=_STRING_MAP_TYPE,
        body=_STRING_TYPE,
        message_id=_STRING_TYPE,
    ),
    "erasure_requests": _row(
        request_id=_ID_TYPE, received_at=_TIMESTAMP_TYPE, user_id=_STRING_TYPE
    ),
}

# Primary key columns of the tables that support row updates.
PRIMARY_KEYS = {
    "email_queue": ["id"],
    "campaign_members": ["id"],
    "best_statuses": ["provider_email_id"],
    "deciding_events": ["provider_email_id"],
    "hourly_event_counts": ["hour_start", "status_id"],
    "bounce_windows": ["window_start"],
    "unanswered_emails": ["id"],
    "event_spans": ["provider_email_id", "period", "batch"],
    "campaign_sends": ["user_id"],
    "message_index": ["id"],
    "recipient_index": ["id"],
    "visits": ["user_id", "provider_email_id", "cell", "batch"],
    "sessions": ["user_id", "session_start"],
}
