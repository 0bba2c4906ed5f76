"""Streaming output matches batch output despite shuffled input, restarts, failures and replays."""

import os
import random
import time
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mailtrail.dataset import Dataset
from mailtrail.functions.times import DAY, MINUTE
from mailtrail.operators.messages import EVENT_KEY
from mailtrail.sources.readers import read_table
from mailtrail.sources.store import TableStore
from mailtrail.sources.tables import AppendTable
from mailtrail.sql_specs import load_spec
from mailtrail.streaming import feeds, monitors, sessions, updates
from mailtrail.streaming.runner import start_stream
from tests.builders import (
    AS_OF,
    SIGNING_KEY,
    STATUSES,
    T1,
    T2,
    delivery,
    email,
    event,
    message,
    make_message_body,
    message_id,
    make_payload,
    request,
    fail_at_write,
    write_table,
)
from tests.compare import assert_tables_equal, get_explain_output, rows, run_sql

NUM_PARTS = 3


@dataclass
class StreamHarness:
    """Write input files incrementally and expose the output of the stream under test."""

    spark: SparkSession
    data: Dataset
    root: Path

    @property
    def output(self):
        return str(self.root / "output")

    @property
    def store(self):
        return TableStore(self.spark, self.output)

    def add(self, table_name, records):
        file_index = len(list((self.root / table_name).glob("*.parquet")))
        staging_path = self.root / table_name / "_arriving"
        write_table(staging_path, table_name, records)
        staging_path.rename(staging_path.with_name(f"{file_index}.parquet"))

    def stream(self, table_name):
        return read_table(
            self.spark, table_name, str(self.root / table_name), streaming=True
        )

    def feed(self, table_names, start, failing_table):
        """Shuffle the input, split it into parts and restart the stream for each part.

        The second part fails twice: once before and once after the write to `failing_table`.
        """
        tables = {
            name: pq.read_table(self.data.path(name)).to_pylist()
            for name in table_names
        }
        for records in tables.values():
            random.Random(0).shuffle(records)
        for part in range(NUM_PARTS):
            for name, records in tables.items():
                self.add(name, records[part::NUM_PARTS])
            for after_write in (False, True) if part == 1 else ():
                with fail_at_write(failing_table, after=after_write):
                    start(*map(self.stream, table_names)).awaitTermination()
            start(*map(self.stream, table_names)).awaitTermination()

    def check(self, actual_df, spec_name):
        assert_tables_equal(actual_df, run_sql(self.data.folder, load_spec(spec_name)))


@pytest.fixture
def rig(spark, awkward_data, tmp_path):
    return StreamHarness(spark, Dataset(spark, awkward_data), tmp_path)


def test_stateful_batch_uses_adaptive_execution_and_cache(rig):
    plans = []
    counts = rig.data.stream("email_events").groupBy("provider_email_id").count()

    def capture_plan(batch, label):
        plans.append(get_explain_output(batch.groupBy("count").count()))

    start_stream(
        counts, rig.store, "counts", capture_plan, None, stateful=True
    ).awaitTermination()
    [plan] = plans
    assert "AdaptiveSparkPlan" in plan and "InMemoryRelation" in plan
    assert list(Path(rig.store.checkpoint("counts")).rglob("*.changelog"))


def test_webhook_intake_matches_batch(rig):
    def start(deliveries):
        return feeds.stream_webhook_intake(deliveries, SIGNING_KEY, rig.output)

    rig.feed(["webhook_deliveries"], start, "event_messages")
    rig.check(rig.store.messages.read(), "published_records")


def test_webhook_archive_matches_input_and_is_partitioned_by_day(rig):
    def start(deliveries):
        return feeds.stream_webhook_archive(deliveries, rig.output)

    rig.feed(["webhook_deliveries"], start, "webhook_archive")
    start(rig.stream("webhook_deliveries")).awaitTermination()
    archive = rig.store.appended("webhook_archive")
    assert_tables_equal(archive.read().drop("received_day"), rig.data.deliveries)
    assert list(Path(archive.path).glob("*/received_day=2024-01-02"))


def test_event_ingest_matches_batch(rig):
    def start(messages):
        return feeds.stream_event_ingest(
            messages, rig.data.path("email_statuses"), rig.output
        )

    rig.feed(["event_messages"], start, "ingest_counts")
    rig.check(rig.store.events.read().select(*EVENT_KEY), "events_from_messages")
    rig.check(rig.store.quarantine.read(), "rejected_feed")
    counts = rows(rig.store.appended("ingest_counts").read(), "processed", "invalid")
    assert (
        len(counts) == NUM_PARTS and sum(map(sum, counts)) == rig.data.messages.count()
    )


@pytest.mark.parametrize("stopped_at", ["event_messages", "email_events"])
def test_chained_intake_and_ingest_match_batch(rig, stopped_at):
    def start(deliveries):
        statuses_path = rig.data.path("email_statuses")
        return feeds.stream_webhooks_to_log(
            deliveries, SIGNING_KEY, statuses_path, rig.output
        )[-1]

    rig.feed(["webhook_deliveries"], start, stopped_at)
    events, store = rig.store.events.read(), rig.store
    rig.check(events.select(*EVENT_KEY), "events_from_callbacks")
    assert (
        events.count() + store.quarantine.read().count()
        == store.messages.read().count()
    )


def test_chained_streams_keep_running_and_pick_up_new_statuses(rig):
    (rig.root / "webhook_deliveries").mkdir()
    rig.add("email_statuses", STATUSES)
    deliveries = rig.stream("webhook_deliveries")
    statuses_path = str(rig.root / "email_statuses")
    queries = feeds.stream_webhooks_to_log(
        deliveries, SIGNING_KEY, statuses_path, rig.output, every_seconds=1
    )
    try:
        for delivery_id in (1, 2):
            rig.add(
                "webhook_deliveries", [delivery(delivery_id, make_payload("email.new"))]
            )
            for query in queries:
                query.processAllAvailable()
            rig.add("email_statuses", [{"id": 20 + delivery_id, "status": "new"}])
    finally:
        for query in queries:
            query.stop()
    assert rows(rig.store.events.read(), "status_id") == [(21,), (None,)]


def test_ingest_reads_late_file_with_old_modification_time(rig):
    statuses_path = rig.data.path("email_statuses")
    for file_index, age in enumerate([0 * DAY, 30 * DAY]):
        rig.add("event_messages", [message("r", make_message_body())])
        mtime = time.time() - age.total_seconds()
        os.utime(rig.root / "event_messages" / f"{file_index}.parquet", (mtime, mtime))
        query = feeds.stream_event_ingest(
            rig.stream("event_messages"), statuses_path, rig.output
        )
        query.awaitTermination()
    assert rig.store.events.read().count() == 2


def test_distinct_events_match_batch(rig):
    def start(messages):
        return feeds.stream_distinct_events(messages, rig.output)

    rig.feed(["event_messages"], start, "distinct_events")
    rig.check(rig.store.appended("distinct_events").read(), "distinct_events")


def test_batch_is_recomputed_from_previous_state_after_cache_loss(rig, monkeypatch):
    original_append = AppendTable.append

    def append_without_cache(table, batch, label):
        rig.spark.catalog.clearCache()
        return original_append(table, batch.select("*"), label)

    def start(messages):
        return feeds.stream_distinct_events(messages, rig.output)

    monkeypatch.setattr(AppendTable, "append", append_without_cache)
    rig.feed(["event_messages"], start, "distinct_events")
    rig.check(rig.store.appended("distinct_events").read(), "distinct_events")


def test_unsubscribes_match_batch(rig):
    def start(requests):
        queue_path = rig.data.path("email_queue")
        return feeds.stream_unsubscribes(
            requests, queue_path, rig.data.opt_outs, rig.output, AS_OF
        )

    rig.feed(["unsubscribe_requests"], start, "unsubscribes")
    new_opt_outs = rig.store.opt_outs.read().exceptAll(rig.data.opt_outs)
    rig.check(new_opt_outs, "new_opt_outs")
    outcomes = rig.store.appended("unsubscribe_outcomes").read()
    assert rows(outcomes, "request_id") == rows(rig.data.requests, "request_id")
    accepted = outcomes.filter(F.col("outcome") == "unsubscribed")
    assert rows(accepted, "message_id") == rows(new_opt_outs, "message_id")


@pytest.mark.parametrize(
    "start, name, spec",
    [
        (updates.stream_best_statuses, "best_statuses", "best_events"),
        (monitors.stream_hourly_counts, "hourly_event_counts", "hourly_counts"),
        (monitors.stream_bounce_alerts, "bounce_windows", "bounce_windows"),
    ],
)
def test_event_aggregates_match_batch(rig, start, name, spec):
    rig.feed(["email_events"], lambda events: start(events, rig.output), name)
    rig.check(rig.store.versioned(name).read(), spec)


def test_delivery_timeouts_match_batch(rig):
    def start(queue, events):
        return monitors.stream_delivery_timeouts(queue, events, rig.output)

    rig.feed(["email_queue", "email_events"], start, "unanswered_emails")
    rig.check(monitors.timed_out_emails(rig.store, AS_OF), "timed_out_emails")


def test_sessions_match_batch(rig):
    def start(events):
        return sessions.stream_engagement_sessions(
            events, rig.data.path("email_queue"), rig.output
        )

    rig.feed(["email_events"], start, "sessions")
    rig.check(rig.store.versioned("sessions").read(), "reading_sessions")


def test_late_click_merges_two_sessions(rig):
    rig.add("email_queue", [email(1), email(2)])
    queue_path = str(rig.root / "email_queue")
    initial_events = [event("e1", 9, T1), event("e2", 9, T1 + 60 * MINUTE)]
    for records, expected_count in (
        (initial_events, 2),
        ([event("e1", 8, T1 + 30 * MINUTE), *initial_events], 1),
    ):
        rig.add("email_events", records)
        events = rig.stream("email_events")
        sessions.stream_engagement_sessions(
            events, queue_path, rig.output
        ).awaitTermination()
        assert rig.store.versioned("sessions").read().count() == expected_count
    assert rows(rig.store.versioned("sessions").read()) == [
        ("u1", T1, T1 + 60 * MINUTE, 2, 1, 2)
    ]


@pytest.mark.parametrize("stopped_at", [None, "deciding_events", "email_queue"])
def test_reconciliation_retains_earlier_events_and_preserves_final_statuses(
    rig, stopped_at
):
    def run_reconciliation():
        events = rig.stream("email_events")
        queue_path = str(rig.root / "email_queue")
        updates.stream_status_reconciliation(
            events, queue_path, rig.output, AS_OF
        ).awaitTermination()

    rig.add("email_queue", [email(1), email(2), email(3), email(4)])
    rig.add(
        "email_events", [event("e1", 4), event("e2", 9), event("e3", 5), event("e5", 8)]
    )
    run_reconciliation()
    rig.add("email_queue", [email(5)])
    rig.add(
        "email_events", [event("e1", 5, T2), event("e2", 8, T2), event("e3", 7, T2)]
    )
    if stopped_at:
        with fail_at_write(stopped_at, after=True):
            run_reconciliation()
    run_reconciliation()
    reconciled = rows(rig.store.queue.read(), "id", "status_id", "last_email_sent_at")
    assert reconciled == [(1, 4, T1), (2, 9, T1), (3, 7, T2), (4, 3, None), (5, 8, T1)]


def test_attribution_requires_send_time_and_is_never_overwritten(rig):
    members_path = str(rig.root / "campaign_members")
    steps = [(None, [None]), (T2, [T2, T2]), (T1, [T2, T2, T1])]
    for row_id, (sent_at, expected_times) in enumerate(steps):
        rig.add("campaign_members", [{"id": row_id, "user_id": "u1"}])
        rig.add(
            "email_queue",
            [email(row_id, 4, category_id=43, last_email_sent_at=sent_at)],
        )
        emails = rig.stream("email_queue")
        updates.stream_campaign_attribution(
            emails, members_path, rig.output
        ).awaitTermination()
        assert rows(rig.store.members.read(), "id", "email_sent_at") == list(
            enumerate(expected_times)
        )


def test_initially_unsent_email_is_reconciled_once_sent(rig):
    queue_path = rig.root / "email_queue" / "all.parquet"
    unsent_email = email(1, 2, provider_email_id=None)
    steps = [
        ([unsent_email, email(2)], [event("e1", 7), event("e2", 4)]),
        ([email(1, 2), email(2, user_id="renamed")], [event("other", 4)]),
    ]
    for emails, events in steps:
        write_table(queue_path, "email_queue", emails)
        rig.add("email_events", events)
        event_stream = rig.stream("email_events")
        updates.stream_status_reconciliation(
            event_stream, str(queue_path), rig.output, AS_OF
        ).awaitTermination()
    actual = rows(
        rig.store.queue.read(), "id", "user_id", "status_id", "last_email_sent_at"
    )
    assert actual == [(1, "u1", 7, T1), (2, "renamed", 4, T1)]


def test_attribution_includes_member_enrolled_after_email_was_sent(rig):
    members_path = str(rig.root / "campaign_members")
    for row_id, (member, recipient) in enumerate(
        [("early", "late"), ("late", "nobody")]
    ):
        rig.add("campaign_members", [{"id": row_id, "user_id": member}])
        sent_email = email(
            row_id, 4, user_id=recipient, category_id=43, last_email_sent_at=T1
        )
        rig.add("email_queue", [sent_email])
        emails = rig.stream("email_queue")
        updates.stream_campaign_attribution(
            emails, members_path, rig.output
        ).awaitTermination()
    assert rows(rig.store.members.read(), "user_id", "email_sent_at") == [
        ("early", None),
        ("late", T1),
    ]


def test_unsubscribes_reflect_queue_inserts_and_deletes(rig):
    queue_path = rig.root / "email_queue"
    empty_opt_outs = rig.data.opt_outs.limit(0)
    for step, (file_stem, email_ids, requested_id) in enumerate(
        [("a", [1, 2], 3), ("b", [3], 3), ("a", [1], 2)]
    ):
        write_table(
            queue_path / f"{file_stem}.parquet",
            "email_queue",
            [email(n) for n in email_ids],
        )
        rig.add(
            "unsubscribe_requests", [request(step, message_id=message_id(requested_id))]
        )
        requests = rig.stream("unsubscribe_requests")
        feeds.stream_unsubscribes(
            requests, str(queue_path), empty_opt_outs, rig.output
        ).awaitTermination()
    outcomes = rig.store.appended("unsubscribe_outcomes").read()
    assert rows(outcomes, "request_id", "status_code") == [(0, 404), (1, 200), (2, 404)]
