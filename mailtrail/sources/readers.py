"""Batch and streaming readers for the stored tables and the three raw feeds."""

from collections.abc import Mapping
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from mailtrail.session import configure
from mailtrail.sources.folders import Folder
from mailtrail.sources.schemas import PRIMARY_KEYS, SCHEMAS
from mailtrail.sources.tables import VersionedTable

# Fail the job on a malformed record instead of reading it as a row of nulls.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    # Match database exports: a header row, doubled quotes, and "" as an empty string, not null.
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "nullValue": r"\N",
    },
}


class SchemaMismatchError(ValueError):
    """Raised when input files are missing columns required by the table's schema."""


def read_table(
    spark: SparkSession,
    table_name: str,
    path: str,
    file_format: str = "parquet",
    streaming: bool = False,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read a table with schema `SCHEMAS[table_name]` from a file, a folder or a job's output.

    Files with missing columns are rejected, since a fixed schema would read them as all null.
    """
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; use one of {sorted(FORMAT_OPTIONS)}"
        )
    configure(spark)
    versioned_table = VersionedTable(
        spark, path, SCHEMAS[table_name], PRIMARY_KEYS.get(table_name, ())
    )
    is_versioned = versioned_table.exists()
    data_path = versioned_table.latest_path() if is_versioned else str(path)
    if missing := _find_missing_columns(spark, table_name, data_path, file_format):
        raise SchemaMismatchError(
            f"{path} is not {table_name}; it lacks {', '.join(missing)}"
        )
    if is_versioned:
        if streaming:
            raise ValueError(
                f"{path} holds versions of a table, which cannot be read as a stream"
            )
        return versioned_table.read()
    reader, path = (
        _build_stream_reader(spark, table_name, path)
        if streaming
        else (spark.read, str(path))
    )
    reader = reader.format(file_format).schema(SCHEMAS[table_name])
    reader = reader.options(**{**FORMAT_OPTIONS[file_format], **(options or {})})
    return reader.load(path).select(*SCHEMAS[table_name].names)


def _find_missing_columns(
    spark: SparkSession, table_name: str, path: str, file_format: str
) -> list[str]:
    """Return the schema columns missing from Parquet or ORC files; skip empty or absent folders."""
    if file_format not in ("parquet", "orc"):
        return []
    location = Folder(spark, path)
    try:
        if location.is_file():
            actual_columns = _read_file_columns(
                spark, path, file_format, location.file_state()
            )
        else:
            actual_columns = spark.read.load(path, file_format).columns
    except AnalysisException:
        return []
    return [
        column for column in SCHEMAS[table_name].names if column not in actual_columns
    ]


@lru_cache(maxsize=64)
def _read_file_columns(
    spark: SparkSession, path: str, file_format: str, state: tuple
) -> list[str]:
    """Return a file's column names. This runs a Spark job, so cache them until `state` changes."""
    return spark.read.load(path, file_format).columns


def read_webhooks(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """Read captured provider webhooks, preserving each body exactly as it was signed."""
    return read_table(spark, "webhook_deliveries", path, **kwargs)


def read_messages(
    spark: SparkSession, path: str, envelopes: bool = False, **kwargs
) -> DataFrame:
    """Read queue records stored either one per row or in batch envelopes."""
    if envelopes:
        return explode_envelopes(read_table(spark, "message_batches", path, **kwargs))
    return read_table(spark, "event_messages", path, **kwargs)


def explode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Explode batch envelopes into one row per record, each with its batch's `received_at`."""
    records = envelopes.select("received_at", F.inline("records"))
    return records.select(*SCHEMAS["event_messages"].names)


def read_unsubscribe_requests(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """Read captured unsubscribe requests. In JSON files, an object body is read as a string."""
    return read_table(spark, "unsubscribe_requests", path, **kwargs)


def _build_stream_reader(
    spark: SparkSession, table_name: str, path: str
) -> tuple[DataStreamReader, str]:
    folder = Folder(spark, path)
    # By default, a file stream ignores late files more than a week older than the newest one seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if folder.is_file():
        # File streams accept only a folder or a glob pattern.
        parent, slash, file_name = folder.path.rpartition("/")
        return reader, f"{parent}{slash}{{{file_name}}}"
    # Folders like batch=... may appear mid-stream and must not be inferred as partition columns.
    has_partition_folders = bool(
        folder.matching("{" + ",".join(SCHEMAS[table_name].names) + "}=*")
    )
    return reader.option("recursiveFileLookup", not has_partition_folders), folder.path
