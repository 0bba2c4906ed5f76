"""Builders for small test tables. All keys, ids, addresses and malformed strings are synthetic."""

import base64
import hashlib
import hmac
import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from mailtrail import rules
from mailtrail.dataset import SAMPLE_AS_OF
from mailtrail.functions.signing import SigningKey
from mailtrail.sources.folders import Folder
from mailtrail.sources.following import COPIED
from mailtrail.sources.schemas import SCHEMAS

# Dummy secrets used to sign the sample webhooks.
SAMPLE_SECRET = "fixture-signing-key"
OLD_SAMPLE_SECRET = "retired-dummy-key"

AS_OF = SAMPLE_AS_OF
SIGNING_KEY = SigningKey.from_secret(SAMPLE_SECRET)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


T1 = at("2024-01-10 08:00")
T2 = at("2024-01-11 09:00")
T3 = at("2024-01-12 10:00")


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def compute_signature(content: str, key: bytes = SIGNING_KEY.material) -> str:
    return base64.b64encode(hmac.digest(key, content.encode(), hashlib.sha256)).decode()


def make_payload(kind: object = "email.opened", **data: object) -> str:
    data = {"email_id": "e1", "created_at": "2024-01-10T08:00:00Z", **data}
    return json.dumps({"type": kind, "data": data}, ensure_ascii=False)


def delivery(
    number: int,
    body: str | None,
    received_at: datetime = T1,
    age: int = 0,
    webhook_id: str = "w1",
) -> dict:
    """Build a webhook delivery with a valid signature created `age` seconds before receipt."""
    timestamp = str(int(received_at.timestamp()) - age)
    signature = "v1," + compute_signature(f"{webhook_id}.{timestamp}.{body or ''}")
    headers = {
        "svix-id": webhook_id,
        "svix-timestamp": timestamp,
        "svix-signature": signature,
    }
    return {
        "delivery_id": number,
        "received_at": received_at,
        "headers": headers,
        "body": body,
    }


def make_message_body(
    email_id: object = "e1",
    time: object = "2024-01-10T08:00:00Z",
    kind: object = "opened",
) -> str:
    fields = {
        rules.EMAIL_ID_KEY: email_id,
        rules.EVENT_TIME_KEY: time,
        rules.EVENT_TYPE_KEY: kind,
    }
    return json.dumps(fields)


def message(record_id: str, body: str | None) -> dict:
    return {"record_id": record_id, "received_at": T1, "body": body}


def email(number: int, status: int | None = 3, **columns: object) -> dict:
    """Build a recent email queue row with provider email id `e<number>`."""
    return {
        "id": number,
        "message_id": message_id(number),
        "provider_email_id": f"e{number}",
        "user_id": "u1",
        "status_id": status,
        "category_id": 1,
        "created_at": at("2024-01-01"),
        **columns,
    }


def event(
    email_id: str | None, status: int | None, time: datetime | None = T1, **columns
) -> dict:
    """Build an event row whose ingestion time equals its event time."""
    timestamps = dict.fromkeys(["webhook_received_at", "created_at"], time)
    row = {"provider_email_id": email_id, "status_id": status, "updated_at": time or T1}
    return row | timestamps | columns


def message_id(number: int) -> str:
    return f"abcdef00-0000-4000-a000-{number:012x}"


def opt_out(number: int, time: datetime = T1) -> dict:
    return {"message_id": message_id(number), "created_at": time, "updated_at": time}


def request(number: int, received_at: datetime = T1, **id_fields: object) -> dict:
    return {"request_id": number, "received_at": received_at, **id_fields}


STATUS_NAMES = {
    3: "sent",
    4: "delivered",
    5: "delivery_delayed",
    6: "complained",
    7: "bounced",
}
STATUS_NAMES |= {8: "clicked", 9: "opened", 13: "delivered", 14: None}
STATUSES = [
    {"id": status_id, "status": name} for status_id, name in STATUS_NAMES.items()
]


@contextmanager
def fail_at_write(table_name: str, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before, or just `after`, a write to the table commits."""
    original_rename = Folder.rename

    def failing_rename(folder: Folder, child: str, new_name: str) -> None:
        should_fail = folder.path.endswith(f"/{table_name}") and not new_name.endswith(
            COPIED
        )
        if after or not should_fail:
            original_rename(folder, child, new_name)
        if should_fail:
            raise InterruptedError("stopped on purpose")

    with patch.object(Folder, "rename", failing_rename), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


@contextmanager
def override_conf(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
