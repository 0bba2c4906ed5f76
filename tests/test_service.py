"""Tests that pipelines resumed after a failure produce the same tables as uninterrupted runs."""

import pytest

from mailtrail.dataset import Dataset
from mailtrail.plans.service import run_scheduled_sync, run_webhook_to_campaign
from mailtrail.sources.store import TableStore
from tests.builders import AS_OF, SIGNING_KEY, fail_at_write
from tests.compare import assert_tables_equal


@pytest.fixture(scope="module")
def data(spark, awkward_data):
    return Dataset(spark, awkward_data)


def test_full_pipeline_resumes_after_failure_at_each_stage(spark, data, tmp_path):
    def run(name):
        tables = data.statuses, data.events, data.queue, data.members
        return run_webhook_to_campaign(
            data.deliveries, SIGNING_KEY, *tables, f"{tmp_path}/{name}", AS_OF
        )

    for table in (
        "event_messages",
        "email_events",
        "quarantine",
        "email_queue",
        "campaign_members",
    ):
        with fail_at_write(table):
            run("stopped")
    resumed = run("stopped")
    baseline = run("straight")

    skipped_stages = [
        stage
        for stage, counts in resumed.summary.items()
        if counts.pop("replayed", False)
    ]
    assert skipped_stages == ["intake", "ingest", "status"]
    assert resumed.summary == baseline.summary
    resumed_store, baseline_store = (
        TableStore(spark, f"{tmp_path}/{name}") for name in ("stopped", "straight")
    )
    for table in ("messages", "events", "quarantine", "queue", "members"):
        assert_tables_equal(
            getattr(resumed_store, table).read(), getattr(baseline_store, table).read()
        )
    ingest = resumed.summary["ingest"]
    assert (
        ingest["processed"] + ingest["invalid"] == resumed.summary["intake"]["accepted"]
    )
    assert (
        resumed_store.events.read().count() == data.events.count() + ingest["processed"]
    )


def test_scheduled_sync_resumes_after_failure_between_jobs(spark, data, tmp_path):
    def run(name):
        tables = data.queue, data.events, data.members
        return run_scheduled_sync(*tables, f"{tmp_path}/{name}", AS_OF, runs=2)

    with fail_at_write("campaign_members"):
        run("stopped")
    assert_tables_equal(run("stopped").rows, run("straight").rows)
    assert len(list((tmp_path / "stopped" / "email_queue").glob("version-*"))) == 2
