"""Tests that reruns into the same output pick up changed inputs and that replays are idempotent."""

import pytest

from mailtrail.functions.times import DAY
from mailtrail.plans.campaign import run_campaign_attribution, run_enrolment
from mailtrail.plans.ingest import run_event_ingest
from mailtrail.plans.intake import run_webhook_intake
from mailtrail.plans.log_upkeep import run_log_backfill
from mailtrail.plans.opt_outs import run_unsubscribe_processing
from mailtrail.plans.service import run_service, run_webhook_to_campaign
from mailtrail.plans.status_sync import run_incremental_merge
from mailtrail.sources.following import sync_log, consume_increment
from mailtrail.sources.readers import read_table
from mailtrail.sources.store import TableStore
from tests.builders import (
    AS_OF,
    SIGNING_KEY,
    STATUSES,
    T1,
    T2,
    T3,
    delivery,
    email,
    event,
    message,
    make_message_body,
    message_id,
    opt_out,
    make_payload,
    request,
    fail_at_write,
    write_table,
)
from tests.compare import capture_write_plans, rows


@pytest.fixture
def source(spark, tmp_path):
    """Return a helper that writes or overwrites one source file, then reads the whole table."""

    def write_and_read(table_name, records=(), file="all"):
        write_table(
            tmp_path / table_name / f"{file}.parquet", table_name, list(records)
        )
        return read_table(spark, table_name, str(tmp_path / table_name))

    return write_and_read


@pytest.fixture
def store(spark, output):
    return TableStore(spark, output)


def test_overwritten_file_is_treated_as_new_input(source, store):
    run_webhook_intake(
        source("webhook_deliveries", [delivery(1, make_payload())]),
        SIGNING_KEY,
        store.folder,
    )
    overwritten_df = source(
        "webhook_deliveries", [delivery(n, make_payload()) for n in (2, 3)]
    )
    second, replay = (
        run_webhook_intake(overwritten_df, SIGNING_KEY, store.folder) for _ in range(2)
    )
    assert rows(store.messages.read(), "record_id") == [("1",), ("2",), ("3",)]
    assert second.summary["accepted"] == 2 and replay.summary == second.summary | {
        "replayed": True
    }
    assert "replayed" not in second.summary


def test_different_filters_on_same_table_are_distinct_runs(source, store):
    deliveries = source(
        "webhook_deliveries", [delivery(n, make_payload()) for n in (1, 2)]
    )
    for delivery_id in (1, 2, 1):
        run_webhook_intake(
            deliveries.filter(f"delivery_id = {delivery_id}"), SIGNING_KEY, store.folder
        )
    assert rows(store.messages.read(), "record_id") == [("1",), ("2",)]


def test_different_glob_filters_on_same_directory_are_distinct_runs(
    spark, source, store, tmp_path
):
    table_name = "webhook_deliveries"
    for delivery_id in (1, 2):
        source(table_name, [delivery(delivery_id, make_payload())], file=delivery_id)
    for pattern in ("1.*", "2.*"):
        filtered_df = read_table(
            spark,
            table_name,
            str(tmp_path / table_name),
            options={"pathGlobFilter": pattern},
        )
        run_webhook_intake(filtered_df, SIGNING_KEY, store.folder)
    assert rows(store.messages.read(), "record_id") == [("1",), ("2",)]


def test_full_pipeline_after_ingest_still_reads_source_event_log(source, store):
    statuses = source("email_statuses", STATUSES)
    messages = source("event_messages", [message("r", make_message_body("other"))])
    run_event_ingest(messages, statuses, store.folder, AS_OF)
    tables = (
        source("email_events", [event("e1", 4)]),
        source("email_queue", [email(1, category_id=43)]),
        source("campaign_members", [{"id": 1, "user_id": "u1"}]),
    )
    deliveries = source("webhook_deliveries")
    result = run_webhook_to_campaign(
        deliveries, SIGNING_KEY, statuses, *tables, store.folder, AS_OF
    )
    assert rows(result.rows, "email_sent_at") == [(T1,)]


def test_backfill_after_ingest_deduplicates_against_source_and_stored_logs(
    source, store
):
    statuses = source("email_statuses", STATUSES)
    messages = source(
        "event_messages", [message(e, make_message_body(e)) for e in ("e1", "e2", "e3")]
    )
    run_event_ingest(messages.filter("record_id = 'e1'"), statuses, store.folder, AS_OF)
    inputs = messages, source("message_batches"), statuses
    first = run_log_backfill(
        *inputs, source("email_events", [event("e2", 9)]), store.folder, AS_OF
    )
    assert rows(first.rows, "provider_email_id") == [("e3",)]
    run_log_backfill(
        *inputs,
        read_table(store.spark, "email_events", store.events.path),
        store.folder,
        AS_OF,
    )
    assert rows(store.events.read(), "provider_email_id") == [("e1",), ("e2",), ("e3",)]


def test_rerun_picks_up_opt_outs_added_between_runs(source, store):
    queue = source("email_queue", [email(1), email(2)])
    for request_id, existing_opt_outs, status_code in [
        (1, [], 200),
        (2, [opt_out(1), opt_out(2)], 409),
    ]:
        requests = source(
            "unsubscribe_requests",
            [request(request_id, message_id=message_id(request_id))],
        )
        tables = requests, queue, source("unsubscribes", existing_opt_outs)
        result = run_unsubscribe_processing(*tables, store.folder, AS_OF)
        assert rows(result.rows, "status_code") == [(status_code,)]
    assert rows(store.opt_outs.read(), "created_at") == [(T1,), (AS_OF,)]


def test_sync_log_preserves_source_duplicate_counts(source, store):
    for file, copies, expected in [("a", 2, 2), ("b", 1, 3), ("a", 2, 3), ("a", 3, 4)]:
        sync_log(store.events, source("email_events", [event("e1", 4)] * copies, file))
        assert store.events.read().count() == expected


def test_only_new_files_are_read_until_one_is_rewritten(source, store):
    def read_increment(queue):
        with consume_increment(store.queue, queue) as increment:
            store.queue.publish(queue)
            return increment and (
                increment.whole,
                [queue_id for (queue_id,) in rows(increment.rows, "id")],
            )

    assert read_increment(source("email_queue", [email(1)], "a")) == (True, [1])
    extended_queue = source("email_queue", [email(2)], "b")
    assert (read_increment(extended_queue), read_increment(extended_queue)) == (
        (False, [2]),
        None,
    )
    assert read_increment(source("email_queue", [email(3)], "a")) == (True, [2, 3])


def test_incremental_merge_updates_email_from_unsent_to_bounced(source, store):
    events = source("email_events", [event("e1", 7), event("e2", 9)])
    for first_email in (email(1, 2, provider_email_id=None), email(1, 2)):
        queue = source("email_queue", [first_email, email(2)])
        result = run_incremental_merge(queue, events, store.folder, AS_OF)
    assert rows(result.rows, "id") == [(1,)]
    assert rows(store.queue.read(), "provider_email_id", "status_id") == [
        ("e1", 7),
        ("e2", 9),
    ]


def test_enrolment_preserves_earlier_attribution_timestamps(source, store):
    members = source("campaign_members", [{"id": 1, "user_id": "u1"}])
    queue = source("email_queue", [email(1, 4, category_id=43, last_email_sent_at=T1)])
    run_campaign_attribution(members, queue, store.folder, AS_OF)
    run_enrolment(
        members,
        queue,
        source("email_events"),
        source("unsubscribes"),
        store.folder,
        AS_OF,
    )
    assert rows(store.members.read(), "email_sent_at") == [(T1,)]


@pytest.mark.parametrize("stopped_at", [None, "event_messages"])
def test_service_processes_records_exactly_once_as_sources_grow(
    source, store, stopped_at
):
    deliveries = [
        delivery(1, make_payload("email.opened", email_id="e1")),
        delivery(2, make_payload("email.bounced", email_id="e2")),
    ]
    requests = [request(n, message_id=message_id(n)) for n in (1, 2)]

    def make_inputs(size):
        return (
            source("webhook_deliveries", deliveries[:size]),
            source("unsubscribe_requests", requests[:size]),
            SIGNING_KEY,
            source("email_statuses", STATUSES),
            source("email_events", [event("e1", 4, T1), event("e1", 8, T3)][:size]),
            source(
                "email_queue", [email(1, category_id=43), email(2, user_id="u2")][:size]
            ),
            source("campaign_members", [{"id": 1, "user_id": "u1"}]),
            source("unsubscribes"),
        )

    if stopped_at:
        with fail_at_write(stopped_at):
            run_service(*make_inputs(1), store.folder, T2)
    else:
        run_service(*make_inputs(1), store.folder, T2)
    extended_inputs = make_inputs(2)
    second, replay = (
        run_service(*extended_inputs, store.folder, AS_OF) for _ in range(2)
    )

    # If the first run reached reconciliation, the email became opened (a terminal status)
    # before its click event arrived.
    opened_row = (1, 9, T1, T2, 3, T2, T1 + 7 * DAY)
    first_email = (
        (1, 8, T3, AS_OF, 3, AS_OF, T3 + 7 * DAY) if stopped_at else opened_row
    )
    assert rows(replay.rows) == [first_email, (2, 7, T1, AS_OF, 1, AS_OF, None)]
    assert second.summary["intake"]["accepted"] == 1
    assert all(stage["replayed"] for stage in replay.summary.values())
    if not stopped_at:
        next_day = run_service(*extended_inputs, store.folder, AS_OF + DAY)
        assert rows(next_day.rows) == rows(replay.rows)
        assert next_day.summary["ingest"] == {
            "processed": 0,
            "invalid": 0,
            "outcome": "empty",
        }


def test_service_rerun_joins_stored_queue_once_and_preserves_edge_case_rows(
    spark, source, store
):
    unsent = {"provider_email_id": None}
    store.queue.publish(
        source("email_queue", [email(1, 9), email(2, 4), email(3, 9, **unsent)])
    )
    edge_cases = [
        email(2),
        email(2),
        email(3, **unsent),
        email(4, None),
        email(5, created_at=None),
    ]
    inputs = (
        source("webhook_deliveries"),
        source("unsubscribe_requests"),
        SIGNING_KEY,
        source("email_statuses", STATUSES),
        source(
            "email_events",
            [event(email_id, 8) for email_id in ("e1", "e2", None, "e4", "e5")],
        ),
        source("email_queue", [email(1), *edge_cases]),
        source("campaign_members"),
        source("unsubscribes"),
    )
    spark.catalog.clearCache()
    with capture_write_plans() as plans:
        result = run_service(*inputs, store.folder, AS_OF)
    statuses = rows(result.rows, "id", "status_id")
    assert statuses == [(1, 9), (2, 8), (2, 8), (3, 3), (4, None), (5, 3)]
    [reconciliation_plan] = [plan for _, plan in plans if "new_status_id" in plan]
    assert "StorageLevel(disk, 1 replicas)" in reconciliation_plan
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
