"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def get_explain_output(df: DataFrame, mode: str = "formatted") -> str:
    """Return the query plan that `df.explain` would print."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@contextmanager
def capture_write_plans() -> Iterator[list[tuple[SparkSession, str]]]:
    """Capture the session and query plan of every DataFrame written to Parquet in the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(
            (writer._df.sparkSession, get_explain_output(writer._df, "simple"))
        )
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


@contextmanager
def capture_job_ids(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the ids of the Spark jobs run in the block. The list is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last and timestamps in UTC."""
    table = (
        result.select(*columns or "*").toArrow()
        if isinstance(result, DataFrame)
        else result
    )
    records = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding error."""
    assert actual.schema.names == expected.schema.names
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-12)
    return one == other
