"""Read and write web pages in WARC archives, deduplicating identical payloads."""

from datetime import UTC, datetime
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail.functions.times import to_utc
from mailtrail.llm.columns import bind_once, null_to_empty
from mailtrail.llm.warc_source import WarcDataSource
from mailtrail.llm.workers import prepare_workers
from mailtrail.sources.folders import materialize

RESPONSE, REVISIT = "response", "revisit"
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_registered_sessions: WeakSet[SparkSession] = WeakSet()


def register_warc(spark: SparkSession) -> None:
    """Register the `warc` data source with this session.

    Also sets the session as active, because Spark resolves Python data sources through the
    current thread's active session.
    """
    prepare_workers(spark)
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    if spark not in _registered_sessions:
        spark.dataSource.register(WarcDataSource)
        _registered_sessions.add(spark)


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", **options
) -> DataFrame:
    """Read the records matching `where` from a WARC file or a directory of WARC files.

    Predicates on record type and headers are pushed down to the reader. Filters applied later are
    evaluated by Spark, so the result is safe to reuse. See `warc_source` for columns and options.
    """
    register_warc(spark)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = spark.read.format("warc").options(
        maxPartitionBytes=max_partition_bytes, pushFilters=True
    )
    # Spark does not push predicates down through a non-deterministic filter.
    pushdown_barrier = F.spark_partition_id() >= 0
    return reader.options(**options).load(path).filter(where).filter(pushdown_barrier)


def archive_pages(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Append one WARC record per `(page_id, url, html)` row to the archive directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest page ID is
    written as a response, and the rest as revisit records that reference it and have no payload.
    Duplicate rows with the lowest ID are all written as responses. A page with a null ID is never
    referenced.

    Null HTML becomes an empty payload, and a null URL becomes `about:blank`. Other columns are
    ignored. Empty input creates an empty directory.
    """
    register_warc(pages_df.sparkSession)
    payload = null_to_empty("html").cast("binary")
    hashed_df = pages_df.select("page_id", "url", payload.alias("payload")).withColumn(
        "content", F.unhex(F.sha2("payload", 256))
    )
    duplicates_df = (
        hashed_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    joined_df = hashed_df.join(
        materialize(duplicates_df, "payloads"), "content", "left"
    )
    records_df = _build_warc_records(
        joined_df, to_utc(captured_at or datetime.now(UTC))
    )
    records_df.write.format("warc").mode("append").save(path)


def list_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return the record type, payload size and digest of each page written by `archive_pages`.

    Size and digest are computed from the stored payload for responses, and read from the headers
    for revisits.
    """
    header_columns = f"{PAGE_ID},{REFERS_TO_PAGE_ID}"

    def list_records(
        record_type: str, size: Column, digest: Column, **options
    ) -> DataFrame:
        type_filter = F.col("record_type") == record_type
        return read_warc(
            spark, path, type_filter, headerColumns=header_columns, **options
        ).select(
            F.col("page_id").cast("long"),
            size.cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            F.col("refers_to_page_id").cast("long").alias("refers_to"),
        )

    size_and_digest = F.col("http_headers")["content-length"], F.substring_index(
        "payload_digest", ":", -1
    )
    responses_df = list_records(RESPONSE, F.length("payload"), sha1_base32("payload"))
    return responses_df.union(list_records(REVISIT, *size_and_digest, payloads=False))


def sha1_base32(content: Column | str) -> Column:
    """Return the base32-encoded SHA-1 digest, as used in WARC headers.

    Each group of ten hex digits converts to eight base32 digits.
    """

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = (
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 40, 10)
        )
        return F.concat(*(F.lpad(part, 8, "0") for part in parts))

    return F.translate(
        bind_once(F.sha1(content), hex_to_base32), _CONV_DIGITS, _BASE32_DIGITS
    )


def _build_warc_records(pages_df: DataFrame, captured_at: datetime) -> DataFrame:
    warc_date = F.lit(captured_at.strftime("%Y-%m-%dT%H:%M:%S.%fZ"))

    def build_record_id(page_id_col: str) -> Column:
        """Build a name-based UUID, so a revisit can derive its original's ID without a lookup."""
        name_hash = F.md5(F.concat_ws(" ", warc_date, page_id_col, F.hex("content")))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.+)"
        return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    headers = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_base32("payload")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("original")),
        PAGE_ID: F.col("page_id").cast("string"),
        REFERS_TO_PAGE_ID: F.when(is_revisit, F.col("original").cast("string")),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    return pages_df.select(
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )
