"""Tests for unsubscribe validation and opt-out writes. IDs and malformed bodies are synthetic."""

import json

import pytest

from mailtrail.operators.unsubscribe import (
    evaluate_unsubscribe_requests,
    parse_requested_ids,
)
from mailtrail.plans.opt_outs import run_unsubscribe_processing
from mailtrail.sources.store import TableStore
from tests.builders import (
    AS_OF,
    T1,
    T2,
    email,
    message_id,
    opt_out,
    request,
    fail_at_write,
    table,
)
from tests.compare import rows


@pytest.fixture
def queue(spark):
    emails = [email(email_id) for email_id in range(1, 9)]
    return table(
        spark, "email_queue", [*emails, email(9, message_id=message_id(1).upper())]
    )


@pytest.fixture
def opt_outs(spark):
    return table(spark, "unsubscribes", [opt_out(8), opt_out(50)])


def test_each_request_gets_one_outcome(spark, queue, opt_outs):
    ignored_id = message_id(7)
    fields_by_outcome = {
        "unsubscribed": [
            {"path_parameters": {"messageId": message_id(1)}, "body": "{"},
            {
                "path_parameters": {"messageId": ""},
                "raw_path": f"/v1/UNSUBSCRIBE/{message_id(2)}",
            },
            {"raw_path": "", "query_parameters": {"messageId": message_id(3).upper()}},
            {"body": f'{{"messageId":"first","messageId":"{message_id(4)}"}}'},
            {
                "query_parameters": {"messageid": ignored_id},
                "message_id": message_id(5),
            },
            {"raw_path": f"/unsubscribe/{ignored_id}\r/unsubscribe/{message_id(6)}"},
        ],
        "bad_body": [{"body": "{", "message_id": ignored_id}, {"body": "null"}],
        "missing_id": [
            {},
            {"raw_path": "/other", "query_parameters": {"messageId": ignored_id}},
            {"raw_path": "/unsubscribe/"},
            {"raw_path": f"/unsubscribe/{ignored_id}\n"},
            {"raw_path": f"/unsubscribe/{ignored_id}\u2028x"},
            {"body": "{}", "message_id": ignored_id},
            {"body": '{"messageId":0}'},
        ],
        "invalid_id": [
            {"raw_path": f"/unsubscribe/{ignored_id}/"},
            {"raw_path": f"/unsubscribe/unsubscribe/{ignored_id}"},
            {"body": json.dumps({"messageId": [ignored_id, ignored_id]})},
            {"body": json.dumps({"messageId": json.dumps([ignored_id])})},
            {"message_id": ignored_id + "\n"},
            {"message_id": ignored_id.replace("-4", "-7")},
        ],
        "not_found": [
            {"message_id": message_id(50)},
            {"body": json.dumps({"messageId": [ignored_id]})},
            {"body": json.dumps({"messageId": [[[ignored_id.upper()]]]}, indent=1)},
        ],
        "already_unsubscribed": [
            {"message_id": message_id(8)},
            {"message_id": message_id(3)},
        ],
    }
    cases = [
        (fields, outcome)
        for outcome, variants in fields_by_outcome.items()
        for fields in variants
    ]
    requests = [
        request(request_id, **fields) for request_id, (fields, _) in enumerate(cases)
    ]
    parsed_df = parse_requested_ids(table(spark, "unsubscribe_requests", requests))
    actual = rows(
        evaluate_unsubscribe_requests(parsed_df, queue, opt_outs),
        "request_id",
        "outcome",
    )
    assert [outcome for _, outcome in actual] == [outcome for _, outcome in cases]


@pytest.mark.parametrize("stopped_at", [None, "unsubscribe_outcomes", "unsubscribes"])
def test_earliest_request_is_recorded_exactly_once(
    spark, queue, opt_outs, output, stopped_at
):
    requests = [
        request(1, T2, message_id=message_id(1)),
        request(2, T1, message_id=message_id(1)),
    ]
    input_dfs = table(spark, "unsubscribe_requests", requests), queue, opt_outs
    if stopped_at:
        with fail_at_write(stopped_at):
            run_unsubscribe_processing(*input_dfs, output, AS_OF, "first")
    first = run_unsubscribe_processing(*input_dfs, output, AS_OF, "first")
    replay = run_unsubscribe_processing(*input_dfs, output, AS_OF, "replay")

    assert rows(first.rows, "request_id", "status_code") == [(1, 409), (2, 200)]
    assert rows(replay.rows, "request_id", "status_code") == [(1, 409), (2, 409)]
    assert rows(spark.read.parquet(first.summary["new_rows"])) == [
        (message_id(1), AS_OF, AS_OF)
    ]
    assert TableStore(spark, output).opt_outs.read().count() == 3
