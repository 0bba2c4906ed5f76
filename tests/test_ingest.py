"""Tests for message validation and event log ingestion. Malformed bodies are synthetic."""

import pytest
from pyspark import TaskContext

from mailtrail.operators.messages import (
    summarize_ingest,
    messages_to_events,
    parse_messages,
)
from mailtrail.plans.ingest import run_batch_ingest, run_event_ingest
from mailtrail.sources.store import TableStore
from tests.builders import AS_OF, STATUSES, T1, message, make_message_body, table
from tests.compare import rows

GOOD = make_message_body()
BAD_TIME = make_message_body(time="nope")


@pytest.fixture
def statuses(spark):
    return table(spark, "email_statuses", STATUSES)


def feed(spark, *bodies):
    records = [message(f"r{index:02d}", body) for index, body in enumerate(bodies)]
    return table(spark, "event_messages", records)


def test_assigns_first_matching_rejection_reason(spark):
    bodies_by_reason = {
        None: [
            GOOD,
            make_message_body("0"),
            make_message_body(" "),
            make_message_body(kind={}),
        ],
        "parse_error": [
            None,
            "",
            "null",
            GOOD[:-1],
            GOOD + "}",
            GOOD.replace('"', "'"),
        ],
        "missing_properties": [
            "42",
            '"x"',
            "[]",
            "{}",
            make_message_body(0),
            make_message_body(time=""),
        ],
        "bad_time": [
            BAD_TIME,
            make_message_body(time=1704067200),
            make_message_body(time="2024-01-01"),
        ],
    }
    cases = [
        (body, reason) for reason, bodies in bodies_by_reason.items() for body in bodies
    ]
    parsed = parse_messages(feed(spark, *(body for body, _ in cases)))
    assert [row[1:] for row in rows(parsed, "record_id", "body", "reason")] == cases


def test_status_lookup_matches_event_type_exactly_and_uses_lowest_id(spark, statuses):
    duplicate_key_body = GOOD[:-1] + ', "eventType": "clicked"}'
    bodies = [
        make_message_body(kind=event_type)
        for event_type in ("delivered", "Opened", "new")
    ]
    events = messages_to_events(feed(spark, *bodies, duplicate_key_body), statuses)
    assert [row[1] for row in rows(events, "record_id", "status_id")] == [
        4,
        None,
        None,
        8,
    ]


@pytest.mark.parametrize(
    "bodies, expected",
    [
        ([], (0, 0, "empty")),
        (["{"], (0, 1, "no_valid_events")),
        (["{", GOOD], (1, 1, "inserted")),
    ],
)
def test_summarize_ingest(spark, bodies, expected):
    assert rows(summarize_ingest(parse_messages(feed(spark, *bodies)))) == [expected]


def test_ingest_keeps_duplicates_but_is_idempotent_per_run_id(spark, statuses, output):
    messages = feed(spark, GOOD, GOOD, BAD_TIME)
    store = TableStore(spark, output)
    for run_id in ("first", "first", "second"):
        result = run_event_ingest(messages, statuses, output, AS_OF, run_id)
    assert result.summary == {"processed": 2, "invalid": 1, "outcome": "inserted"}
    assert rows(store.events.read()) == [("e1", 9, T1, AS_OF, AS_OF)] * 4
    assert rows(store.quarantine.read()) == [("r02", T1, BAD_TIME, "bad_time")] * 2


def test_task_retries_do_not_duplicate_rows(spark, statuses, output):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    messages = feed(spark, *[GOOD, BAD_TIME] * 20)
    run_event_ingest(
        messages.mapInArrow(fail_first_attempt, messages.schema),
        statuses,
        output,
        AS_OF,
    )
    store = TableStore(spark, output)
    assert store.events.read().count() == store.quarantine.read().count() == 20


def test_fail_on_bad_time_aborts_run_without_writing_events(spark, statuses, output):
    with pytest.raises(Exception, match="unreadable event time in record r01"):
        run_event_ingest(
            feed(spark, GOOD, BAD_TIME), statuses, output, AS_OF, fail_on_bad_time=True
        )
    assert TableStore(spark, output).events.read().isEmpty()


def test_rolled_back_batch_writes_no_events_and_does_not_affect_others(
    spark, statuses, output
):
    batch_bodies = [
        [],
        ["{"],
        [make_message_body("lost"), BAD_TIME],
        [GOOD, make_message_body(kind="new"), "{}"],
    ]
    batches = [
        {
            "batch_id": n,
            "received_at": T1,
            "records": [{"record_id": "r", "body": b} for b in bodies],
        }
        for n, bodies in enumerate(batch_bodies)
    ]
    result = run_batch_ingest(
        table(spark, "message_batches", batches), statuses, output, AS_OF
    )
    assert rows(result.rows) == [
        (0, "empty", 200, 0, 0, 0, 0),
        (1, "no_valid_events", 200, 0, 1, 0, 0),
        (2, "rolled_back", 500, 2, 0, 0, 0),
        (3, "inserted", 200, 2, 1, 2, 1),
    ]
    store = TableStore(spark, output)
    assert rows(store.events.read(), "provider_email_id", "status_id") == [
        ("e1", 9),
        ("e1", None),
    ]
    reasons = [reason for (reason,) in rows(store.quarantine.read(), "reason")]
    assert reasons == ["missing_properties", "parse_error"]
    assert len(reasons) == result.summary["invalid"]
    assert rows(store.appended("rollback_causes").read(), "body") == [(BAD_TIME,)]
