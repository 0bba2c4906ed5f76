"""Tests for the JDBC jobs, using an embedded Derby database private to this process."""

import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from mailtrail.operators.reconcile import open_emails, pending_changes
from mailtrail.sources.database import (
    PASSWORD_ENV_VAR,
    SETTINGS_PREFIX,
    Database,
    DatabaseTable,
    execute,
)
from tests.builders import at, email, event, override_conf, table
from tests.compare import rows


@pytest.fixture
def database(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return Database(url, connections=3, column_names={"user_id": "accountRef"})


def load(database, queue, time_type="BIGINT"):
    sql_types = {"string": "CLOB", "bigint": "INTEGER", "timestamp": time_type}
    columns = ", ".join(
        f'"{database.column(name)}" {sql_types[dtype]}' for name, dtype in queue.dtypes
    )
    execute(
        queue.sparkSession,
        database,
        f'CREATE TABLE queue ({columns}, PRIMARY KEY ("id"))',
    )
    if time_type == "BIGINT":
        timestamp_cols = [name for name, dtype in queue.dtypes if dtype == "timestamp"]
        queue = queue.withColumns(
            {name: F.unix_micros(name) for name in timestamp_cols}
        )
    queue.toDF(*map(database.column, queue.columns)).write.jdbc(
        database.url, "queue", "append"
    )
    return DatabaseTable(queue.sparkSession, database, "queue", "email_queue")


def list_table_names(spark, database):
    subquery = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"
    return rows(spark.read.jdbc(database.url, subquery))


@contextmanager
def override_system_timezone(spark, name):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone(name))
    try:
        yield
    finally:
        timezone_cls.setDefault(original_timezone)


def test_update_skips_concurrently_modified_rows_and_counts_duplicates_once(
    spark, database
):
    queue_table = load(
        database, table(spark, "email_queue", [email(1, 3), email(2, 9)])
    )
    changes = spark.sql(
        "SELECT * FROM VALUES (1, 3, 4), (1, 3, 4), (2, 3, 4) t(id, was, status_id)"
    )
    assert queue_table.update(changes, key="id", expecting={"status_id": "was"}) == 1
    assert rows(queue_table.read(), "id", "status_id") == [(1, 4), (2, 9)]


def test_settings_load_from_spark_conf_and_repr_hides_password(spark, monkeypatch):
    with pytest.raises(ValueError, match="url is not set"):
        Database.from_settings(spark)
    # The URL and password are dummy test values.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up-password")
    conf = {
        "url": "jdbc:example://mail",
        "user": "sync",
        "columnNames": "user_id=accountRef",
    }
    with override_conf(
        spark, {SETTINGS_PREFIX + name: value for name, value in conf.items()}
    ):
        database = Database.from_settings(spark)
    assert database.options()["password"] == "made-up-password" not in repr(database)
    assert [database.column(name) for name in ("user_id", "status_id")] == [
        "accountRef",
        "statusId",
    ]
