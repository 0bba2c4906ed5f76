"""Tests for writing and reading WARC archives. The corrupt archives are synthetic."""

import gzip
import io
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.datasource import CaseInsensitiveDict, EqualTo

from mailtrail.llm import queries, warc
from mailtrail.llm.warc_format import (
    CorruptArchiveError,
    decode_http_payload,
    encode_gzip_record,
    scan_records,
)
from mailtrail.llm.warc_source import WarcDataSource
from tests.builders import T1
from tests.compare import assert_tables_equal, rows
from tests.llm.corpus import (
    PAGES_SCHEMA,
    run_sql_spec,
    make_df,
    generate_text,
    add_extra_columns,
)

EMPTY_DIGEST = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def make_warc_record(record_type, uri=None, status=200, payload=b"WARC/1.1\r\n\r\n"):
    headers = {
        "WARC-Type": record_type,
        "WARC-Target-URI": uri,
        "Content-Type": "application/http",
    }
    return encode_gzip_record(
        headers.items(), b"HTTP/1.1 %d X\r\nA: b\r\n c\r\n\r\n" % status + payload
    )


GZIPPED_RECORDS = [
    make_warc_record("response", "http://a/"),
    make_warc_record("response", "https://b/", 404),
    make_warc_record("revisit"),
]
UNCOMPRESSED_RECORDS = [gzip.decompress(member) for member in GZIPPED_RECORDS]
FILE_VARIANTS = {
    "members with lengths": b"".join(GZIPPED_RECORDS),
    "ordinary members": b"".join(map(gzip.compress, UNCOMPRESSED_RECORDS)),
    "one member": gzip.compress(b"".join(UNCOMPRESSED_RECORDS)),
    "uncompressed": b"".join(UNCOMPRESSED_RECORDS),
}


def records_in(content):
    return scan_records(io.BufferedReader(io.BytesIO(content)))


def make_data_source(path, **options):
    return WarcDataSource(CaseInsensitiveDict({"path": str(path), **options}))


def test_query_matches_sql_spec_in_separate_session_and_thread(spark, medium_data):
    expected = run_sql_spec(medium_data, "pages", "archived_page_records")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            queries.archive_round_trip, spark.newSession(), medium_data
        )
    assert_tables_equal(future.result(), expected)


@pytest.mark.parametrize("form", FILE_VARIANTS)
def test_records_can_be_read_or_skipped_in_every_file_variant(form):
    actual = [
        (r.read_http_head(), r.read_rest()) for r in records_in(FILE_VARIANTS[form])
    ]
    assert actual == [
        ((status, {"a": "b c"}), b"WARC/1.1\r\n\r\n") for status in (200, 404, 200)
    ]
    record_types = [r.headers["warc-type"] for r in records_in(FILE_VARIANTS[form])]
    assert record_types == ["response", "response", "revisit"]
    with pytest.raises(CorruptArchiveError, match="cut off"):
        list(records_in(FILE_VARIANTS[form][:-12]))


def test_decodes_chunked_and_gzipped_payloads_unless_already_decoded():
    compressed = gzip.compress(b"page")
    headers = {"transfer-encoding": "Chunked", "content-encoding": "gzip"}
    chunked = b"a;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:10],
        len(compressed) - 10,
        compressed[10:],
    )
    assert {
        decode_http_payload(body, headers) for body in (chunked, compressed, b"page")
    } == {b"page"}
    assert decode_http_payload(chunked, {}) == chunked
    assert decode_http_payload(chunked[:20], headers) == chunked[:20]


def test_edge_case_pages_round_trip_byte_for_byte(spark, output):
    long_html = generate_text(0, 100_000) + "\r\n\r\nWARC/1.1\r\n😀\x00"
    pages = [
        (5, "x://a\r\nWARC-Type: b", long_html),
        (9, "x://b", long_html),
        (None, "x://c", long_html),
    ]
    pages += [(1, None, None), (1, None, None), (2, "x://d", "")]
    warc.archive_pages(
        add_extra_columns(make_df(spark, PAGES_SCHEMA, pages), "payload", "content"),
        output,
        T1,
    )
    archived_pages = warc.list_archived_pages(spark, output).toArrow()
    size = len(long_html.encode())
    assert rows(
        archived_pages, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == [
        *[(1, 0, "response", None)] * 2,
        (2, 0, "revisit", 1),
        (5, size, "response", None),
        (9, size, "revisit", 5),
        (None, size, "revisit", 5),
    ]
    assert rows(archived_pages, "page_id", "payload_digest")[2] == (2, EMPTY_DIGEST)
    records_by_uri = {
        r["target_uri"]: r for r in warc.read_warc(spark, output).toArrow().to_pylist()
    }
    original = records_by_uri["x://a%0D%0AWARC-Type: b"]
    revisit = records_by_uri["x://b"]
    assert (original["payload"], revisit["payload"]) == (long_html.encode(), b"")
    assert revisit["refers_to"] == original["record_id"] != revisit["record_id"]
    assert records_by_uri["about:blank"]["date"] == "2024-01-10T08:00:00.000000Z"


def test_small_payloads_are_not_deduplicated_and_empty_input_writes_no_records(
    spark, output
):
    warc.archive_pages(make_df(spark, PAGES_SCHEMA, []), output)
    assert warc.list_archived_pages(spark, output).isEmpty()
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, "x://a", html) for n, html in enumerate(["é", "é", "e", "e"])],
    )
    warc.archive_pages(pages, output, min_revisit_bytes=2)
    actual = rows(warc.list_archived_pages(spark, output), "page_id", "refers_to")
    assert actual == [(0, None), (1, 0), (2, None), (3, None)]


@pytest.mark.parametrize(
    "condition, statuses",
    [
        ("record_type IN ('revisit', 'request')", [200]),
        ("target_uri NOT LIKE 'http:%'", [404]),
        ("target_uri IS NOT NULL AND http_status < 300 AND length(payload) > 0", [200]),
    ],
)
def test_filter_pushdown_follows_sql_semantics(spark, tmp_path, condition, statuses):
    (tmp_path / "a.warc.gz").write_bytes(FILE_VARIANTS["ordinary members"])
    actual = rows(warc.read_warc(spark, str(tmp_path), condition), "http_status")
    assert actual == [(status,) for status in statuses]


def test_pushdown_skips_decompressing_excluded_payloads_and_allows_further_filters(
    spark, tmp_path
):
    corrupt_record = bytearray(
        make_warc_record("request", payload=generate_text(1, 9000).encode())
    )
    corrupt_record[-9000:] = b"\xff" * 9000
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + b"".join(GZIPPED_RECORDS))
    filtered = warc.read_warc(spark, str(tmp_path), "record_type <> 'request'")
    assert filtered.filter("record_type = 'revisit'").union(filtered).count() == 1 + 3
    with pytest.raises(Exception, match="a.warc.gz, near byte"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_reader_packs_files_into_partitions_and_returns_unsupported_filters(tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc": 50,
        "c.warc.gz": 40,
        "_d.warc": 1,
        "e.txt": 1,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    source = make_data_source(tmp_path, maxPartitionBytes="100", pushFilters="true")
    reader = source.reader(source.schema())
    partition_files = [
        [Path(path).name for path in partition.value]
        for partition in reader.partitions()
    ]
    assert partition_files == [["a.warc"], ["b.warc", "c.warc.gz"]]
    filters = [EqualTo(("record_type",), "response"), EqualTo(("file",), "a")]
    assert list(reader.pushFilters(filters)) == filters[1:]


def test_reader_skips_hidden_subdirectories_but_allows_hidden_root(tmp_path):
    crawl_dir = tmp_path / "_crawl"
    for subdir in ("day_1", "_temporary/0", "day_1/.copying"):
        (crawl_dir / subdir).mkdir(parents=True)
        (crawl_dir / subdir / "a.warc.gz").write_bytes(GZIPPED_RECORDS[0])
    source = make_data_source(f"{crawl_dir}/")
    (partition,) = source.reader(source.schema()).partitions()
    assert partition.value == [str(crawl_dir / "day_1" / "a.warc.gz")]


def test_writer_rolls_over_files_and_hides_uncommitted_attempts(tmp_path):
    writer = make_data_source(tmp_path, maxFileBytes="1").writer(None, overwrite=False)
    batch = pa.record_batch({"headers": [None] * 2, "block": [b"x", None]})
    _, commit_message = (writer.write(iter([batch])) for _ in range(2))
    writer.commit([commit_message])
    visible_contents = [path.read_bytes() for path in tmp_path.glob("[!_]*")]
    assert sorted(
        [r.read_rest() for r in records_in(content)] for content in visible_contents
    ) == [[b""], [b"x"]]
