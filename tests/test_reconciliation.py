"""Tests for reconciling each email's status with its highest-priority event, in every run mode."""

import random

import pytest
from pyspark.sql import functions as F

from mailtrail.dataset import Dataset
from mailtrail.functions.times import DAY, MICROSECOND, timestamp_literal
from mailtrail.operators.bounded_runs import bounded_runs
from mailtrail.operators.reconcile import pending_changes, reconcile_statuses
from mailtrail.plans.status_sync import (
    run_capped_reconciliation,
    run_incremental_merge,
    run_nightly_backfill,
    run_status_reconciliation,
    run_until_done,
)
from mailtrail.sources.readers import read_table
from mailtrail.sources.store import TableStore
from tests.builders import AS_OF, T1, T2, T3, at, email, event, fail_at_write, table
from tests.compare import assert_tables_equal, capture_job_ids, rows

CUTOFF = at("2023-08-01")

# Each case: queue row overrides, events as (status, event time, ingestion time), expected change.
RECONCILIATION_CASES = {
    "priority beats recency": ({}, [(8, T1, T1), (9, T2, T2), (4, T2, T2)], (8, T1)),
    "equal priority goes to the later stored": (
        {},
        [(7, T2, T1), (6, T1, T2)],
        (6, T1),
    ),
    "an unknown storage time counts as latest": (
        {},
        [(9, T1, None), (9, T2, T2)],
        (9, T1),
    ),
    "an unknown event time counts as earliest": (
        {},
        [(7, None, T1), (6, T1, T1)],
        (6, T1),
    ),
    "a full tie goes to the higher status": ({}, [(6, T1, T1), (7, T1, T1)], (7, T1)),
    "a null event time is written": (
        {"last_email_sent_at": T3},
        [(4, None, T1)],
        (4, None),
    ),
    "delivered can fall back to delayed": ({"status_id": 4}, [(5, T1, T1)], (5, T1)),
    "the cutoff itself is recent": ({"created_at": CUTOFF}, [(4, T1, T1)], (4, T1)),
    "an opened email never becomes clicked": ({"status_id": 9}, [(8, T1, T1)], None),
    "the same status changes nothing": (
        {"status_id": 4},
        [(4, T1, T1), (5, T2, T2)],
        None,
    ),
    "unranked events are ignored": ({}, [(2, T1, T1), (None, T2, T2)], None),
    "an old email is left": ({"created_at": CUTOFF - MICROSECOND}, [(4, T1, T1)], None),
    "null ids never match": ({"provider_email_id": None}, [(4, T1, T1)], None),
}


@pytest.mark.parametrize("case", RECONCILIATION_CASES)
def test_reconciliation_rules(spark, case):
    overrides, history, change = RECONCILIATION_CASES[case]
    row = email(1, **overrides)
    events = [
        event(row["provider_email_id"], s, t, created_at=stored_at)
        for s, t, stored_at in history
    ]
    result = reconcile_statuses(
        table(spark, "email_queue", [row]), table(spark, "email_events", events), AS_OF
    )
    expected = (
        (*change, AS_OF, True) if change else (row["status_id"], None, None, False)
    )
    assert rows(result, "status_id", "last_email_sent_at", "updated_at", "changed") == [
        expected
    ]


def test_reconciliation_is_idempotent(spark, awkward_data, output):
    data = Dataset(spark, awkward_data)
    first = run_status_reconciliation(data.queue, data.events, output, AS_OF)
    published_df = read_table(spark, "email_queue", f"{output}/email_queue")
    second = run_status_reconciliation(published_df, data.events, output, AS_OF)
    assert first.summary["more_to_process"]
    assert list(second.summary.values()) == [0, False, "2024-02-01T00:00:00.000Z"]
    assert_tables_equal(second.rows, first.rows)


def test_failed_run_preserves_previous_queue(spark, awkward_data, output):
    data = Dataset(spark, awkward_data)
    queue_table = TableStore(spark, output).queue
    queue_table.publish(data.queue)
    with fail_at_write("email_queue"):
        run_status_reconciliation(queue_table.read(), data.events, output, AS_OF)
    assert_tables_equal(queue_table.read(), data.queue)


def test_unchanged_candidates_can_starve_pending_change(spark, output):
    queue = table(spark, "email_queue", [email(1, 4), email(2, 4), email(3)])
    events = table(
        spark, "email_events", [event(f"e{queue_id}", 4) for queue_id in (1, 2, 3)]
    )
    result = run_until_done(queue, events, output, AS_OF, candidate_limit=2)
    assert rows(result.rows) == [(1, 2, 0, False, 1)]


def test_run_until_done_matches_sequential_capped_runs(spark, awkward_data, tmp_path):
    data = Dataset(spark, awkward_data)
    limits = (60, 15)
    queue, expected = data.queue, []
    while not expected or expected[-1][1] > 0:
        run = run_capped_reconciliation(
            queue, data.events, f"{tmp_path}/single", AS_OF, *limits
        )
        queue = TableStore(spark, f"{tmp_path}/single").queue.read()
        pending_count = pending_changes(queue, data.events, AS_OF).count()
        expected.append((len(expected) + 1, run.summary["batch_size"], pending_count))
    result = run_until_done(data.queue, data.events, f"{tmp_path}/all", AS_OF, *limits)
    assert len(expected) > 3 and expected[-1][2] > 0
    assert rows(result.rows, "run", "batch_size", "pending") == expected
    assert_tables_equal(TableStore(spark, f"{tmp_path}/all").queue.read(), queue)


@pytest.mark.parametrize(
    "places, updates, staying_share", [(9, 4, 0.02), (9, 20, 0.05), (30, 7, 0.3)]
)
def test_simulated_runs_match_sequential_reference(
    spark, places, updates, staying_share
):
    rng = random.Random(places + updates)
    non_terminal = [rng.random() < staying_share for _ in range(300)]
    backlog = [
        (3 * n, 4 if s else 9, not s or rng.random() < 0.5)
        for n, s in enumerate(non_terminal)
    ]
    pending_ids, expected = {row_id for row_id, _, changed in backlog if changed}, []
    while not expected or expected[-1][2]:
        candidates = [
            row_id
            for row_id, status, _ in backlog
            if status == 4 or row_id in pending_ids
        ][:places]
        batch = sorted(pending_ids.intersection(candidates))[:updates]
        pending_ids -= set(batch)
        expected.append(
            (
                len(expected) + 1,
                len(candidates),
                len(batch),
                bool(batch),
                len(pending_ids),
            )
        )
    backlog_df = spark.createDataFrame(
        backlog, "id long, status_id long, changed boolean"
    )
    runs_df, applied_df = bounded_runs(backlog_df, places, updates)
    assert rows(runs_df) == expected
    assert rows(applied_df) == [
        row for row in backlog if row[2] and row[0] not in pending_ids
    ]


def test_all_terminal_backlog_avoids_one_spark_job_per_run(spark):
    backlog = spark.range(30_000).withColumns(
        {"status_id": F.lit(9), "changed": F.lit(True)}
    )
    with capture_job_ids(spark) as job_ids:
        runs_df, applied_df = bounded_runs(backlog, candidate_limit=10, update_limit=3)
        assert (runs_df.count(), applied_df.count()) == (10_001, 30_000)
    assert len(job_ids) < 20


def test_non_terminal_row_positions_are_not_collected_to_driver(spark, monkeypatch):
    status = F.when(F.col("id") % 2 == 0, 4).otherwise(9)
    backlog = spark.range(30_000).withColumns(
        {"status_id": status, "changed": F.lit(True)}
    )
    original_collect = type(backlog).collect
    collected_rows = []

    def spy_collect(df):
        collected_rows.extend(result := original_collect(df))
        return result

    monkeypatch.setattr(type(backlog), "collect", spy_collect)
    runs_df, applied_df = bounded_runs(
        backlog, candidate_limit=10_000, update_limit=3000
    )
    assert len(collected_rows) < 100
    assert applied_df.count() == 19_999 and rows(runs_df)[-1][1:] == (
        10_000,
        0,
        False,
        10_001,
    )


def test_nightly_backfill_matches_sequential_nightly_runs(
    spark, awkward_data, tmp_path
):
    data = Dataset(spark, awkward_data)
    last_run_at = AS_OF + DAY
    num_nights = 9
    queue = data.queue
    for run_at in (
        last_run_at - days_ago * DAY for days_ago in reversed(range(num_nights))
    ):
        visible_events = data.events.filter(
            F.col("created_at") < timestamp_literal(run_at)
        )
        queue = run_status_reconciliation(
            queue, visible_events, f"{tmp_path}/single", run_at
        ).rows
    run_nightly_backfill(
        data.queue, data.events, f"{tmp_path}/all", last_run_at, num_nights
    )
    assert_tables_equal(TableStore(spark, f"{tmp_path}/all").queue.read(), queue)


@pytest.mark.parametrize("stopped_at", [None, "merge_mark"])
def test_incremental_merge_resumes_from_watermark_and_inserts_new_emails(
    spark, output, stopped_at
):
    initial_events = [event("e1", 4, T1), event("e2", 9, T1), event("e2", 3, T2)]

    def run_merge(events, queue_ids=(1, 2)):
        queue = table(spark, "email_queue", [email(queue_id) for queue_id in queue_ids])
        return run_incremental_merge(
            queue, table(spark, "email_events", events), output, AS_OF, T1
        )

    if stopped_at:
        with fail_at_write(stopped_at):
            run_merge(initial_events)
    assert run_merge(initial_events).summary["mark"] == T2
    next_run = run_merge([*initial_events, event("e3", 7, T3)], queue_ids=(1, 2, 3))
    assert (next_run.summary["batch_size"], next_run.summary["mark"]) == (1, T3)
    assert rows(TableStore(spark, output).queue.read(), "id", "status_id") == [
        (1, 3),
        (2, 9),
        (3, 7),
    ]


def test_incremental_merge_updates_email_that_arrives_after_its_events(spark, output):
    events = table(spark, "email_events", [event("e1", 4, T1), event("e2", 7, T2)])
    for emails in ([email(1)], [email(1), email(2, created_at=T1)]):
        result = run_incremental_merge(
            table(spark, "email_queue", emails), events, output, AS_OF
        )
    assert rows(result.rows, "id", "status_id") == [(2, 7)]
