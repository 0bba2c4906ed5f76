"""The `warc` data source: `spark.read.format("warc")` and `df.write.format("warc")`.

The reader packs files into partitions by size. For each record it parses the WARC headers, then
the HTTP status and headers, evaluating pushed-down filters after each step. Payloads of rejected
records are never decoded: they are skipped, or decompressed and discarded if the file does not
store their length. The returned payload is the dechunked, decompressed HTTP body.

Read options: `payloads` (true), `maxPartitionBytes` (128 MB), and `headerColumns`, a
comma-separated list of extra WARC headers to expose as filterable columns.
Write option: `maxFileBytes` (128 MB).

Filter pushdown requires the `pushFilters` option. Spark 4.1 caches one reader per `load` with the
most recently pushed filters, so applying two different filters to one load would return incorrect
rows. `warc.read_warc` enables the option and guards against this.
"""

import io
import operator
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from mailtrail.llm.warc_format import (
    CorruptArchiveError,
    WarcRecord,
    decode_http_payload,
    encode_gzip_record,
    scan_records,
)

_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_HTTP_COLUMNS = ("http_status", "http_content_type")
_OTHER_COLUMNS = {
    "content_length": pa.int64(),
    "headers": pa.map_(pa.string(), pa.string()),
    "http_status": pa.int32(),
    "http_content_type": pa.string(),
    "http_headers": pa.map_(pa.string(), pa.string()),
    "file": pa.string(),
}
_COMPARISON_OPERATORS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}
_HIDDEN_PATH_PATTERN = re.compile(r"/[._]")
_DEFAULT_SIZE_BYTES = 128 * 2**20
_BATCH_BYTES, _BATCH_ROWS = 8 * 2**20, 2048


class WarcDataSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        columns = (
            dict.fromkeys(_resolve_header_columns(self.options), pa.string())
            | _OTHER_COLUMNS
        )
        if self.options.get("payloads", "true").lower() == "true":
            columns["payload"] = pa.binary()
        return from_arrow_schema(pa.schema(columns))

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to; use the mode 'append'")
        return WarcWriter(self.options)


class WarcReader(api.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self.location = options["path"]
        self.partition_bytes = int(
            options.get("maxPartitionBytes", _DEFAULT_SIZE_BYTES)
        )
        self.header_columns = _resolve_header_columns(options)
        self.schema = to_arrow_schema(schema)
        self.with_payloads = "payload" in schema.names
        self.takes_filters = options.get("pushFilters", "false").lower() == "true"
        self.header_filters, self.http_filters = [], []

    def pushFilters(self, filters: list[api.Filter]) -> Iterator[api.Filter]:
        for predicate in filters:
            base_predicate = (
                predicate.child if isinstance(predicate, api.Not) else predicate
            )
            is_supported = isinstance(
                base_predicate, (api.IsNull, api.IsNotNull, *_COMPARISON_OPERATORS)
            )
            column = (
                ".".join(base_predicate.attribute)
                if is_supported and self.takes_filters
                else None
            )
            if column in (*self.header_columns, "content_length"):
                self.header_filters.append(predicate)
            elif column in _HTTP_COLUMNS:
                self.http_filters.append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[api.InputPartition]:
        """Pack whole files into partitions, largest first.

        Files are not splittable, because record boundaries cannot be reliably found mid-file.
        """
        file_groups, remaining_bytes = [], 0
        for file in sorted(
            _list_archive_files(self.location), key=lambda file: (-file.size, file.path)
        ):
            if not file_groups or file.size > remaining_bytes:
                file_groups.append([])
                remaining_bytes = self.partition_bytes
            file_groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [api.InputPartition(paths) for paths in file_groups or [[]]]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, path: str) -> Iterator[dict]:
        file_system, _ = _resolve_file_system(self.location)
        with io.BufferedReader(file_system.open_input_file(path), 2**20) as file:
            try:
                yield from filter(
                    None, (self._row(record, path) for record in scan_records(file))
                )
            except CorruptArchiveError as error:
                raise CorruptArchiveError(
                    f"{path}, near byte {file.tell()}: {error}"
                ) from error

    def _row(self, record: WarcRecord, path: str) -> dict | None:
        row = {
            column: record.headers.get(name)
            for column, name in self.header_columns.items()
        }
        row["content_length"] = int(record.headers["content-length"])
        if not all(
            _evaluate_filter(predicate, row) for predicate in self.header_filters
        ):
            return None
        row["http_status"], row["http_headers"] = record.read_http_head()
        row["http_content_type"] = row["http_headers"].get("content-type")
        if not all(_evaluate_filter(predicate, row) for predicate in self.http_filters):
            return None
        if self.with_payloads:
            row["payload"] = decode_http_payload(
                record.read_rest(), row["http_headers"]
            )
        return row | {"headers": record.headers, "file": path}


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes one WARC record per row of `headers` (map) and `block` (binary; null means empty).

    Each task attempt writes its own hidden staging files. Only files from committed attempts are
    renamed to visible names, so retries after an executor loss do not duplicate records.
    """

    def __init__(self, options: Mapping[str, str]):
        self.location = options["path"]
        self.file_bytes = int(options.get("maxFileBytes", _DEFAULT_SIZE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, output_dir = _resolve_file_system(self.location)
        file_system.create_dir(output_dir)
        records = (
            encode_gzip_record(row["headers"] or (), row["block"] or b"")
            for batch in iterator
            for row in batch.select(["headers", "block"]).to_pylist()
        )
        file_names = []
        for first_record in records:
            file_names.append(f"{uuid.uuid4().hex}.warc.gz")
            with file_system.open_output_stream(
                f"{output_dir}/_{file_names[-1]}", None, 2**20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.file_bytes:
                        break
        return _WarcCommitMessage(file_names)

    def commit(self, messages: Sequence[_WarcCommitMessage]) -> None:
        file_system, output_dir = _resolve_file_system(self.location)
        file_system.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            file_system.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")


def _resolve_header_columns(options: Mapping[str, str]) -> dict[str, str]:
    extra_headers = options.get("headerColumns", "").lower().replace(",", " ").split()
    return _HEADER_COLUMNS | {name.replace("-", "_"): name for name in extra_headers}


def _evaluate_filter(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(predicate, api.IsNull)
    if value is None or predicate.value is None:
        return None
    return _COMPARISON_OPERATORS[type(predicate)](value, predicate.value)


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    if "://" in location and not location.startswith("file:"):
        return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(), os.path.abspath(location.removeprefix("file:"))


def _list_archive_files(location: str) -> Iterable[fs.FileInfo]:
    """Recursively list the `.warc` and `.warc.gz` files in a directory, or return a single file.

    As in Spark, files and subdirectories starting with `.` or `_` are hidden and skipped, which
    excludes uncommitted output.
    """
    file_system, path = _resolve_file_system(location)
    if (path_info := file_system.get_file_info(path)).is_file:
        return [path_info]
    entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
    prefix_len = len(path.rstrip("/"))
    visible_files = (
        file
        for file in entries
        if file.is_file and not _HIDDEN_PATH_PATTERN.search(file.path, prefix_len)
    )
    return [file for file in visible_files if file.path.endswith((".warc", ".warc.gz"))]
