"""Tests for readers, stored tables and scratch space."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from mailtrail.dataset import Dataset
from mailtrail.sources.folders import materialize, new_scratch_path, scratch_scope
from mailtrail.sources.inputs import make_input_label
from mailtrail.sources.readers import (
    FORMAT_OPTIONS,
    read_table,
    read_unsubscribe_requests,
    read_webhooks,
)
from mailtrail.sources.schemas import SCHEMAS
from mailtrail.sources.tables import AppendTable, VersionedTable
from tests.builders import T1, T2
from tests.compare import assert_tables_equal, rows

MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def make_key_value_df(spark, *pairs):
    values_sql = ", ".join(
        f"({key}, {value}, {value == 'null'})" for key, value in pairs
    )
    return spark.sql(
        f"SELECT int(k), int(v), gone FROM VALUES {values_sql} t(k, v, gone)"
    )


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_queue_round_trips_through_every_file_format(
    spark, awkward_data, output, file_format
):
    queue = Dataset(spark, awkward_data).queue
    queue.write.format(file_format).options(
        header=True, **MICROSECOND_TIMESTAMP_OPTIONS
    ).save(output)
    assert_tables_equal(read_table(spark, "email_queue", output, file_format), queue)


def test_webhook_bodies_round_trip_through_json_lines(spark, awkward_data, output):
    deliveries = Dataset(spark, awkward_data).deliveries
    deliveries.write.json(output, **MICROSECOND_TIMESTAMP_OPTIONS)
    assert_tables_equal(read_webhooks(spark, output, file_format="json"), deliveries)


def test_request_body_can_be_json_object_or_string(spark, tmp_path):
    records = [
        {"request_id": 1, "body": {"messageId": "x"}},
        {"request_id": 2, "body": "{"},
    ]
    (tmp_path / "requests.json").write_text("\n".join(map(json.dumps, records)))
    (_, object_body), (_, string_body) = rows(
        read_unsubscribe_requests(spark, str(tmp_path), file_format="json"),
        "request_id",
        "body",
    )
    assert (json.loads(object_body), string_body) == ({"messageId": "x"}, "{")


def test_read_webhooks_fails_on_malformed_record(spark, tmp_path):
    # The truncated line is synthetic test data.
    (tmp_path / "capture.json").write_text('{"delivery_id": 1}\n{"delivery_id": ')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_webhooks(spark, str(tmp_path), file_format="json").collect()


def test_append_is_atomic_and_idempotent_on_retry(spark, output):
    table = AppendTable(spark, output)
    table.append(spark.range(3), "first")
    with pytest.raises(Exception, match="too large"):
        failing_col = F.when(F.col("id") < 90, F.col("id")).otherwise(
            F.raise_error("too large")
        )
        table.append(spark.range(100).select(failing_col.alias("id")), "second")
    assert table.read().count() == spark.read.parquet(output).count() == 3
    for _ in range(2):
        table.append(spark.range(100), "second")
    assert table.read().count() == 103


def test_empty_append_table_with_schema_is_readable(spark, output):
    empty_df = AppendTable(spark, output, SCHEMAS["unsubscribes"]).read()
    assert empty_df.isEmpty() and empty_df.schema == SCHEMAS["unsubscribes"]


def test_append_rejects_path_traversal_in_label(spark, output):
    with pytest.raises(ValueError, match="folder name"):
        AppendTable(spark, output).append(spark.range(1), "../elsewhere")


@pytest.mark.parametrize("fold_after", [1, 32])
def test_upsert_updates_inserts_and_deletes_rows(spark, output, fold_after):
    table = VersionedTable(spark, output, keys=["k"], fold_after=fold_after)
    batches = [
        [(1, 10), (2, 20), ("null", 30), (4, "null")],
        [(1, 11), (2, "null"), (3, 40)],
        [(1, 12), ("null", 31), (3, "null")],
        [(2, 21)],
    ]
    for batch_id in (0, 1, 1, 2, 3, 2):
        table.upsert(
            make_key_value_df(spark, *batches[batch_id]),
            f"step-{batch_id}",
            remove_where="gone",
        )
    assert rows(table.read()) == [(1, 12), (2, 21), (None, 31)]
    assert len(list(Path(output).glob("*-whole-*"))) == (3 if fold_after == 1 else 1)


def test_small_deltas_are_compacted_without_rewriting_table(spark, output):
    table = VersionedTable(spark, output, keys=["k"], fold_after=3, lookup_by="v")
    table.publish(
        spark.range(200_000).selectExpr(
            "int(id) AS k", "-1 - abs(hash(id) % 999999) AS v"
        )
    )
    for i in range(9):
        table.upsert(
            make_key_value_df(spark, (i % 4, i), (10 + i, "null")), remove_where="gone"
        )
    assert len(list(Path(output).glob("*-whole-*"))) == 1
    assert len(table.read().inputFiles()) < len(
        list(Path(output).glob("version-*/*.parquet"))
    )
    assert rows(table.read().filter("v >= 0")) == [(0, 8), (1, 5), (2, 6), (3, 7)]
    assert table.read().count() == 200_000 - 9


def test_lookup_matches_rows_by_current_value_only(spark, output):
    table = VersionedTable(spark, output, keys=["k"], lookup_by="v")
    for batch in (
        [(1, 7), (2, 7), (3, 8), (4, 7), (5, 9)],
        [(1, 8), (3, 7), (4, "null")],
    ):
        table.upsert(make_key_value_df(spark, *batch), remove_where="gone")
    matched_df = table.lookup(make_key_value_df(spark, (0, 7)), "v")
    assert (
        rows(matched_df.filter("v = 7")) == [(2, 7), (3, 7)]
        and matched_df.filter("k = 5").isEmpty()
    )


def test_scratch_space_is_released_when_replaced_or_out_of_scope(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    unscoped_df = materialize(spark.range(1), "test")
    with scratch_scope():
        first_df = materialize(unscoped_df, "test")
        second_df = materialize(first_df, "test", replacing=first_df)
        assert not exists_on_disk(first_df) and rows(second_df) == [(0,)]
    assert exists_on_disk(unscoped_df) and not exists_on_disk(second_df)


def test_input_label_is_deterministic_and_unique_per_input_and_time(
    spark, awkward_data
):
    data = Dataset(spark, awkward_data)
    assert make_input_label(data.messages, T1) == make_input_label(data.messages, T1)
    assert make_input_label(spark.range(1), T1) == make_input_label(spark.range(1), T1)
    transformed_dfs = data.messages.withColumn(
        "body", F.upper("body")
    ), data.messages.filter("body > '{'")
    other_dfs = (
        data.requests,
        data.requests.limit(3),
        *transformed_dfs,
        spark.range(1),
        spark.range(2),
    )
    runs = [(data.messages, T1), (data.messages, T2), *((df, T1) for df in other_dfs)]
    assert len({make_input_label(*run) for run in runs}) == len(runs)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert new_scratch_path(cluster_session, "job").startswith(
        "hdfs:///shared/mailtrail/job-"
    )
    cluster_session.conf.clear()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "job")
