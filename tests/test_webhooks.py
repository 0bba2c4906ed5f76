"""Tests for webhook authentication and publishing. Keys and malformed bodies are synthetic."""

import pytest

from mailtrail.functions.signing import SigningKey
from mailtrail.operators.webhooks import evaluate_webhooks, verify_signatures
from mailtrail.plans.intake import run_webhook_intake
from mailtrail.sources.store import TableStore
from tests.builders import SIGNING_KEY, delivery, make_payload, table
from tests.compare import get_explain_output, rows

VALID_DELIVERY = delivery(0, make_payload())
VALID_SIGNATURE = VALID_DELIVERY["headers"]["svix-signature"]


def make_delivery_with_headers(**overrides):
    headers = {name.replace("_", "-"): value for name, value in overrides.items()}
    return VALID_DELIVERY | {"headers": VALID_DELIVERY["headers"] | headers}


def make_deliveries_df(spark, deliveries):
    records = [
        row | {"delivery_id": delivery_id} for delivery_id, row in enumerate(deliveries)
    ]
    return table(spark, "webhook_deliveries", records)


def test_signature_verification_classifies_each_delivery(spark):
    cases = [
        (VALID_DELIVERY, "valid"),
        (
            make_delivery_with_headers(svix_signature=f"v1,AAAA {VALID_SIGNATURE}"),
            "valid",
        ),
        (
            make_delivery_with_headers(
                svix_signature="", Webhook_Signature=VALID_SIGNATURE
            ),
            "valid",
        ),
        (
            make_delivery_with_headers(
                svix_signature="wrong", SVIX_SIGNATURE=VALID_SIGNATURE
            ),
            "valid",
        ),
        (make_delivery_with_headers(SVIX_SIGNATURE=None), "valid"),
        (delivery(0, make_payload(), age=300), "valid"),
        (delivery(0, make_payload(), age=-300), "valid"),
        (delivery(0, "null"), "valid"),
        (VALID_DELIVERY | {"headers": None}, "missing_header"),
        (make_delivery_with_headers(svix_id=""), "missing_header"),
        (make_delivery_with_headers(svix_timestamp="soon"), "bad_timestamp"),
        (make_delivery_with_headers(svix_timestamp="9" * 19), "bad_timestamp"),
        (delivery(0, make_payload(), age=301), "too_old"),
        (delivery(0, make_payload(), age=-301), "too_new"),
        (VALID_DELIVERY | {"body": VALID_DELIVERY["body"] + " "}, "mismatch"),
        (make_delivery_with_headers(SVIX_SIGNATURE="wrong"), "mismatch"),
        (
            make_delivery_with_headers(
                svix_signature=VALID_SIGNATURE.replace("v1,", "v2,")
            ),
            "mismatch",
        ),
        (delivery(0, make_payload() + "x"), "not_json"),
        (delivery(0, None), "not_json"),
    ]
    verified_df = verify_signatures(
        make_deliveries_df(spark, [row for row, _ in cases]), SIGNING_KEY
    )
    assert rows(verified_df, "delivery_id", "verdict") == [
        (n, v) for n, (_, v) in enumerate(cases)
    ]


def test_messages_preserve_json_types_and_omit_missing_fields(spark):
    message_by_body = {
        '{"type":"email.email.x","data":{}}': '{"eventType":"email.x"}',
        '{"type":"Email.opened","data":0}': '{"eventType":"Email.opened"}',
        '{"type":"a","type":"email.é","data":[]}': '{"eventType":"é"}',
        '{"type":"email.","data":{"created_at":null,"email_id":7}}': (
            '{"resendEmailId":7,"webhookReceivedAt":null,"eventType":""}'
        ),
    }
    invalid_bodies = [
        '{"data":{}}',
        '{"type":5,"data":{}}',
        '{"type":"a"}',
        '{"type":"a","data":null}',
    ]
    bodies = [*message_by_body, *invalid_bodies, "[]", "null"]
    result_df = evaluate_webhooks(
        make_deliveries_df(spark, [delivery(0, body) for body in bodies]), SIGNING_KEY
    )
    expected = [
        (n, 200 if b in message_by_body else 500, message_by_body.get(b))
        for n, b in enumerate(bodies)
    ]
    assert rows(result_df, "delivery_id", "status_code", "message") == expected


def test_wrong_signing_key_rejects_delivery(spark):
    result_df = evaluate_webhooks(
        make_deliveries_df(spark, [VALID_DELIVERY]), SigningKey(b"another made-up key")
    )
    assert rows(result_df, "outcome", "status_code", "event_type") == [
        ("invalid_signature", 403, None)
    ]


def test_query_plan_does_not_leak_raw_or_hmac_padded_key(spark):
    result_df = evaluate_webhooks(
        make_deliveries_df(spark, [VALID_DELIVERY]), SIGNING_KEY
    ).select("outcome")
    result_df.collect()
    plan = get_explain_output(result_df, "extended").lower()
    for mask in (0, 0x36, 0x5C):
        masked_key = bytes(byte ^ mask for byte in SIGNING_KEY.material)
        assert masked_key.hex() not in plan and masked_key.decode().lower() not in plan


def test_intake_reports_counts_and_is_idempotent_per_run_id(spark, output):
    deliveries = make_deliveries_df(
        spark, [VALID_DELIVERY, VALID_DELIVERY, delivery(0, "[]"), delivery(0, "{")]
    )
    first, replay = (
        run_webhook_intake(deliveries, SIGNING_KEY, output, run_id="monday")
        for _ in range(2)
    )
    assert first.summary == {
        "accepted": 2,
        "invalid_signature": 1,
        "unusable_payload": 1,
    }
    assert replay.summary == first.summary | {"replayed": True}
    assert rows(TableStore(spark, output).messages.read(), "record_id") == [
        ("0",),
        ("1",),
    ]


def test_intake_requires_output_path(spark):
    with pytest.raises(ValueError, match="output"):
        run_webhook_intake(make_deliveries_df(spark, [VALID_DELIVERY]), SIGNING_KEY, "")
