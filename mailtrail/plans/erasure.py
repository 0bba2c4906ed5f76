"""Jobs that process user erasure requests and verify the result by reading back the output.

The library never deletes its inputs. These jobs write purged tables to a separate folder, which
then replaces the original tables; deleting the originals is the owner's responsibility. Both jobs
require the pre-erasure queue, and they can share an output folder.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.columns import all_not_null, holds, sum_or_zero, extract_uuids
from mailtrail.functions.times import utc_day
from mailtrail.operators.unsubscribe import concat_id_sources
from mailtrail.plans.log_upkeep import require_matching_checksums
from mailtrail.plans.results import JobResult, finish_job
from mailtrail.scale.joins import join_skewed
from mailtrail.sources.folders import Folder, materialize
from mailtrail.sources.inputs import make_input_label
from mailtrail.sources.schemas import PRIMARY_KEYS
from mailtrail.sources.store import TableStore

_ERASURE_LABEL = "erased"
_TABLES = ("email_queue", "email_events", "campaign_members", "unsubscribes")
_RAW_FEEDS = (
    "webhook_deliveries",
    "event_messages",
    "message_batches",
    "unsubscribe_requests",
)


def run_user_erasure(
    erasures: DataFrame,
    queue: DataFrame,
    events: DataFrame,
    members: DataFrame,
    opt_outs: DataFrame,
    output: str,
) -> JobResult:
    """Write the queue, event log, campaign and opt-out tables without the erased users' rows.

    Events and opt-outs are linked to a user through their emails, and are removed even if another
    user's email shares the id. Returns before and after row counts per user and table, with all
    other rows counted under a null user. Repeat the same call to resume an interrupted run.
    """
    store = _open_erasure_store(erasures, output)
    user_id = F.col("user_id")
    provider_id = F.col("provider_email_id")
    erased_users = materialize(_get_erased_users(erasures), "erased-users")
    erased_emails = materialize(_get_user_emails(queue, erased_users), "erased-emails")
    tables = {
        "email_queue": (queue, _Owners.of(erased_users, user_id)),
        "email_events": (events, _Owners.of(erased_emails, provider_id)),
        "campaign_members": (members, _Owners.of(erased_users, user_id)),
        "unsubscribes": (opt_outs, _Owners.of(erased_emails, F.lower("message_id"))),
    }
    report_users = erased_users.union(
        erased_users.sparkSession.range(1).select(F.lit(None).cast("string"))
    )
    counts = []
    for name, (df, owners) in tables.items():
        written = _write_idempotent(store, name, owners.without(df))
        table_counts = report_users.unionByName(
            owners.count(df, written), allowMissingColumns=True
        )
        counts.append(table_counts.withColumn("table_name", F.lit(name)))
    report = (
        reduce(DataFrame.unionByName, counts)
        .groupBy("user_id", "table_name")
        .agg(*(sum_or_zero(name).alias(name) for name in ("rows_before", "rows_after")))
    )
    report = materialize(report, "erasure-counts")
    expected_count = F.when(user_id.isNull(), F.col("rows_before")).otherwise(0)
    if (
        mismatch := report.filter(F.col("rows_after") != expected_count)
        .select("table_name")
        .first()
    ):
        raise RuntimeError(
            f"{store.path(mismatch[0])} keeps an erased row or has lost another"
        )
    return finish_job(
        "user erasure", report, erased_users.agg(F.count("*").alias("erased_users"))
    )


def run_capture_purge(
    erasures: DataFrame,
    queue: DataFrame,
    deliveries: DataFrame,
    messages: DataFrame,
    envelopes: DataFrame,
    requests: DataFrame,
    output: str,
) -> JobResult:
    """Write the raw feeds without records that reference erased emails, so replays exclude them.

    Raw text is searched case-insensitively for the emails' ids, including forged and malformed
    payloads. Within a batch, only the matching records are removed. Returns removed and kept
    counts per table and day.
    """
    store = _open_erasure_store(erasures, output)
    email_ids = F.array(F.lower("provider_email_id"), F.lower("message_id"))
    erased_ids = _get_user_emails(queue, _get_erased_users(erasures)).select(
        F.explode(email_ids).alias("erased_id")
    )
    erased_ids = materialize(erased_ids.distinct(), "erased-ids")
    counts = []
    for name, df in zip(_RAW_FEEDS, (deliveries, messages, envelopes, requests)):
        capture = _Capture.of(name)
        purged = capture.without(
            df, materialize(capture.tainted(df, erased_ids), "tainted")
        )
        written = _write_idempotent(store, name, purged)
        if not capture.tainted(written, erased_ids).isEmpty():
            raise RuntimeError(f"{store.path(name)} still mentions an erased email")
        counts.append(
            capture.count(df, written).select(F.lit(name).alias("table_name"), "*")
        )
    report = materialize(reduce(DataFrame.unionByName, counts), "purge-counts")
    metrics = report.agg(
        *(sum_or_zero(name).alias(name) for name in ("removed", "kept"))
    )
    return finish_job("capture purge", report, metrics)


@dataclass(frozen=True)
class _Owners:
    """Maps rows to erased users: `link` is the join key and `links` maps its values to user ids."""

    link: Column
    links: DataFrame

    @classmethod
    def of(cls, df: DataFrame, join_key: Column) -> "_Owners":
        return cls(
            join_key, df.select(join_key.alias("link"), "user_id").dropna().distinct()
        )

    def without(self, df: DataFrame) -> DataFrame:
        erased_keys = self.links.select("link").distinct()
        keyed = df.withColumn("link", self.link)
        return join_skewed(keyed, erased_keys, "link", "left_anti").drop("link")

    def count(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Count rows per join key and user, aggregating before the join so a hot key is one row."""
        combined = before.select(
            self.link.alias("link"), F.lit(True).alias("before")
        ).union(after.select(self.link, F.lit(False)))
        counts_by_key = combined.groupBy("link").agg(
            F.count_if("before").alias("rows_before"),
            F.count_if(~F.col("before")).alias("rows_after"),
        )
        return join_skewed(counts_by_key, self.links, "link", "left").drop("link")


@dataclass(frozen=True)
class _Capture:
    """Describes a raw feed: its row key, and the search text and body of each removable record."""

    row: Column
    texts: Column
    bodies: Column

    @classmethod
    def of(cls, name: str) -> "_Capture":
        body = F.array("body")
        record_bodies = F.col("records.body")
        id_sources = F.array(concat_id_sources())
        return {
            "webhook_deliveries": cls(F.col("delivery_id"), body, body),
            "event_messages": cls(F.sha2("body", 256), body, body),
            "message_batches": cls(F.col("batch_id"), record_bodies, record_bodies),
            "unsubscribe_requests": cls(F.col("request_id"), id_sources, body),
        }[name]

    def tainted(self, df: DataFrame, erased_ids: DataFrame) -> DataFrame:
        """Return `(row, parts)` for rows containing an erased id. Shuffles only ids, never text."""
        records = df.select(
            self.row.alias("row"), F.posexplode(self.texts).alias("part", "text")
        )
        extracted_ids = records.select(
            "row", "part", F.explode(extract_uuids("text")).alias("erased_id")
        )
        matches = extracted_ids.join(erased_ids, "erased_id", "left_semi")
        return matches.groupBy("row").agg(F.collect_set("part").alias("parts"))

    def without(self, df: DataFrame, matches: DataFrame) -> DataFrame:
        keyed = df.withColumn("row", self.row)
        if "records" not in df.columns:
            return keyed.join(matches, "row", "left_anti").drop("row")
        retained_records = F.filter(
            "records", lambda _, index: ~holds(F.array_contains("parts", index))
        )
        return (
            keyed.join(matches, "row", "left")
            .withColumn("records", retained_records)
            .select(*df.columns)
        )

    def count(self, before: DataFrame, after: DataFrame) -> DataFrame:
        day = utc_day("received_at").alias("day")
        record_count = F.array_size(self.bodies)
        body_bytes = F.aggregate(
            self.bodies,
            F.lit(0).cast("long"),
            lambda acc, body: acc + F.coalesce(F.octet_length(body), F.lit(0)),
        )
        combined = before.select(day, record_count.alias("given")).unionByName(
            after.select(day, record_count.alias("kept"), body_bytes.alias("size")),
            allowMissingColumns=True,
        )
        return combined.groupBy("day").agg(
            (sum_or_zero("given") - sum_or_zero("kept")).alias("removed"),
            sum_or_zero("kept").alias("kept"),
            sum_or_zero("size").alias("kept_body_bytes"),
        )


def _get_erased_users(erasures: DataFrame) -> DataFrame:
    return erasures.filter(all_not_null("user_id")).select("user_id").distinct()


def _get_user_emails(queue: DataFrame, users: DataFrame) -> DataFrame:
    email_ids = queue.select("user_id", "provider_email_id", "message_id")
    return join_skewed(email_ids, users, "user_id", "left_semi")


def _open_erasure_store(erasures: DataFrame, output: str) -> TableStore:
    """Open the output store, which must be empty or have the erasure marker for this set of users.

    Any other folder could contain erased rows in older table versions or incomplete writes.
    """
    store = TableStore(erasures.sparkSession, output)
    folder = Folder(store.spark, output)
    marker = f"_erasure-{make_input_label(_get_erased_users(erasures))}"
    tables = _TABLES + _RAW_FEEDS
    existing_entries = set(folder.matching("*"))
    writes = folder.matching("{" + ",".join(tables) + "}/[^_]*")
    is_same_erasure = existing_entries - set(tables) == {marker} and all(
        name.endswith(_ERASURE_LABEL) for name in writes
    )
    if existing_entries and not is_same_erasure:
        raise ValueError(
            f"{output} holds other data, which may have erased rows; use a new folder"
        )
    if not existing_entries:
        folder.write_bytes(marker, b"")
    return store


def _write_idempotent(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Write a table in the format downstream jobs expect. Output from an earlier run must match."""
    table = store.versioned(name) if name in PRIMARY_KEYS else store.appended(name)
    write = table.publish if name in PRIMARY_KEYS else table.append
    if table.has(_ERASURE_LABEL):
        require_matching_checksums(
            df, table.read(), f"the rows already in {table.path}"
        )
    return write(df, _ERASURE_LABEL)
