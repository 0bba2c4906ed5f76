"""Tests for user erasure from stored tables and raw feeds. IDs and malformed bodies are fake."""

import pytest

from mailtrail.plans import erasure
from mailtrail.sources.readers import read_table
from mailtrail.sources.store import TableStore
from tests.builders import (
    T1,
    T2,
    delivery,
    email,
    event,
    message,
    message_id,
    opt_out,
    request,
    fail_at_write,
    table,
)
from tests.compare import rows

STORED_TABLES = {
    "email_queue": [
        email(1, user_id="gone", message_id=message_id(1).upper()),
        email(2, user_id="also gone", provider_email_id="e1"),
        email(3, user_id="GONE", provider_email_id="e1"),
        email(4, user_id=None),
        email(5, user_id="gone", provider_email_id=None),
    ],
    "email_events": [event("e1", 4), event("e1", 4), event("e4", 4), event(None, 4)],
    "campaign_members": [{"id": 1, "user_id": "gone"}, {"id": 2, "user_id": " gone"}],
    "unsubscribes": [opt_out(1), opt_out(3)],
}


def make_erasure_requests(spark, *users):
    return table(
        spark, "erasure_requests", [request(n, user_id=u) for n, u in enumerate(users)]
    )


@pytest.fixture
def erasures(spark):
    return make_erasure_requests(spark, "gone", "gone", "also gone", "unknown", None)


@pytest.fixture
def stored(spark):
    return [table(spark, name, records) for name, records in STORED_TABLES.items()]


def test_erasure_resumes_after_failure_and_is_idempotent(
    spark, erasures, stored, output
):
    with fail_at_write("campaign_members"):
        erasure.run_user_erasure(erasures, *stored, output)
    counts = rows(erasure.run_user_erasure(erasures, *stored, output).rows)
    counts_before = {
        "also gone": [0, 2, 1, 0],
        "gone": [1, 2, 2, 1],
        "unknown": [0] * 4,
        None: [1, 2, 2, 1],
    }
    assert counts == [
        (user, name, count, 0 if user else count)
        for user, table_counts in counts_before.items()
        for name, count in zip(sorted(STORED_TABLES), table_counts)
    ]
    output_dfs = [read_table(spark, name, f"{output}/{name}") for name in STORED_TABLES]
    assert rows(output_dfs[0], "id") == [(3,), (4,)]
    rerun_df = erasure.run_user_erasure(erasures, *output_dfs, output).rows
    assert rerun_df.filter("rows_before <> rows_after").isEmpty()


def test_rejects_output_path_that_may_contain_erased_rows(
    spark, erasures, stored, tmp_path
):
    TableStore(spark, f"{tmp_path}/used").queue.publish(stored[0])
    with fail_at_write("email_events"):
        erasure.run_user_erasure(
            make_erasure_requests(spark, "another"), *stored, f"{tmp_path}/earlier"
        )
    for name in ("used", "earlier"):
        with pytest.raises(ValueError, match="use a new folder"):
            erasure.run_user_erasure(erasures, *stored, f"{tmp_path}/{name}")


@pytest.mark.parametrize("kept", [0, 99])
def test_row_count_check_detects_over_and_under_deletion(
    erasures, stored, output, monkeypatch, kept
):
    monkeypatch.setattr(erasure._Owners, "without", lambda _, df: df.limit(kept))
    with pytest.raises(RuntimeError, match="keeps an erased row or has lost another"):
        erasure.run_user_erasure(erasures, *stored, output)


@pytest.fixture
def feeds(spark):
    erased_id, other_id = message_id(1), message_id(3)
    bodies = [
        f"cut off {erased_id.upper()}x",
        f"é {other_id}",
        None,
        f"{other_id[:-8]}{erased_id}",
    ]
    records = [{"record_id": str(n), "body": body} for n, body in enumerate(bodies)]
    batches = [
        {
            "batch_id": 1,
            "received_at": T1,
            "records": [records[1], None, records[0], records[2]],
        },
        {"batch_id": 2, "received_at": T2, "records": [records[0]] * 2},
    ]
    requests = [
        request(1, query_parameters={"any": erased_id}, body="x"),
        request(2, body=other_id),
    ]
    return (
        table(
            spark,
            "webhook_deliveries",
            [delivery(n, body) for n, body in enumerate(bodies)],
        ),
        table(spark, "event_messages", [message("r", body) for body in bodies * 2]),
        table(spark, "message_batches", batches),
        table(spark, "unsubscribe_requests", requests),
    )


def test_purge_removes_only_records_referencing_erased_emails(
    spark, erasures, stored, feeds, output
):
    result = erasure.run_capture_purge(erasures, stored[0], *feeds, output)
    assert rows(result.rows) == [
        ("event_messages", T1.date(), 2, 6, 2 * (39 + 64)),
        ("message_batches", T1.date(), 1, 3, 39),
        ("message_batches", T2.date(), 2, 0, 0),
        ("unsubscribe_requests", T1.date(), 1, 1, 36),
        ("webhook_deliveries", T1.date(), 1, 3, 39 + 64),
    ]
    names = (
        "webhook_deliveries",
        "event_messages",
        "message_batches",
        "unsubscribe_requests",
    )
    output_dfs = [read_table(spark, name, f"{output}/{name}") for name in names]
    assert rows(output_dfs[0]) == rows(feeds[0])[1:]
    remaining_ids = [
        [r and r["record_id"] for r in records] for _, _, records in rows(output_dfs[2])
    ]
    assert remaining_ids == [["1", None, "2"], []]
    assert (
        erasure.run_capture_purge(erasures, stored[0], *output_dfs, output).summary[
            "removed"
        ]
        == 0
    )


def test_purge_fails_if_erased_reference_remains(
    erasures, stored, feeds, output, monkeypatch
):
    monkeypatch.setattr(erasure._Capture, "without", lambda _, df, to_purge: df)
    with pytest.raises(RuntimeError, match="still mentions"):
        erasure.run_capture_purge(erasures, stored[0], *feeds, output)
