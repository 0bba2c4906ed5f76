"""Tests for event log compaction, backfill and retention."""

from pathlib import Path

import pytest

from mailtrail.dataset import Dataset
from mailtrail.operators.reconcile import reconcile_statuses
from mailtrail.plans import log_upkeep
from mailtrail.sources.readers import SchemaMismatchError, read_table
from mailtrail.sources.store import TableStore
from tests.builders import AS_OF, override_conf, fail_at_write
from tests.compare import assert_tables_equal


@pytest.fixture(scope="module")
def data(spark, awkward_data):
    return Dataset(spark, awkward_data)


def test_compacted_table_is_partitioned_by_month_and_survives_failed_run(
    spark, data, output
):
    result = log_upkeep.run_log_compaction(data.events, output)
    with fail_at_write("compacted_events"):
        log_upkeep.run_log_compaction(data.events.limit(1), output)
    table = TableStore(spark, output).versioned("compacted_events")
    assert_tables_equal(table.read().select(*result.rows.columns), result.rows)
    assert (Path(table.latest_path()) / "event_month=2024-01-01").is_dir()
    assert (
        result.summary["rows_read"]
        == data.events.count()
        > result.summary["rows_written"]
    )


def test_compacted_table_fails_event_log_schema_validation(spark, data, output):
    log_upkeep.run_log_compaction(data.events, output)
    with pytest.raises(SchemaMismatchError, match="lacks created_at, updated_at"):
        read_table(spark, "email_events", f"{output}/compacted_events")


def test_writes_one_file_per_month_partition_regardless_of_parallelism(
    spark, data, output
):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with override_conf(spark, shuffle_conf):
        log_upkeep.run_log_compaction(data.events, output)
        log_upkeep.run_log_retention(
            data.events.repartition(16), data.queue, output, AS_OF
        )
    partition_dirs = list(Path(output).glob("*/*/*_month=*"))
    assert {path.name.split("=")[0] for path in partition_dirs} == {
        "event_month",
        "stored_month",
    }
    assert all(len(list(path.glob("*.parquet"))) == 1 for path in partition_dirs)


def test_backfill_preserves_existing_events_and_is_idempotent(spark, data, output):
    tables = data.messages, data.envelopes, data.statuses, data.events
    first, second = (
        log_upkeep.run_log_backfill(*tables, output, AS_OF) for _ in range(2)
    )
    merged = TableStore(spark, output).events.read()
    assert data.events.exceptAll(merged).isEmpty()
    assert merged.exceptAll(data.events).count() == first.summary["recovered"] > 0
    assert second.summary["recovered"] == 0


def test_reconciliation_matches_between_live_and_full_log(spark, data, output):
    result = log_upkeep.run_log_retention(data.events, data.queue, output, AS_OF)
    live = read_table(spark, "email_events", f"{output}/live_events")
    archive = read_table(spark, "email_events", f"{output}/archived_events")
    assert result.summary["archive"] > 0
    assert_tables_equal(live.union(archive), data.events)
    assert_tables_equal(
        *(reconcile_statuses(data.queue, log, AS_OF) for log in (live, data.events))
    )


def test_retention_does_not_publish_live_log_with_missing_rows(
    spark, data, output, monkeypatch
):
    live, archive = log_upkeep.split_by_age(data.events, data.queue, AS_OF)
    monkeypatch.setattr(log_upkeep, "split_by_age", lambda *_: (live.limit(5), archive))
    with pytest.raises(RuntimeError, match="differ from the input"):
        log_upkeep.run_log_retention(data.events, data.queue, output, AS_OF)
    assert not TableStore(spark, output).versioned("live_events").exists()
