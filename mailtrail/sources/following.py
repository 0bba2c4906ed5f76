"""Incremental sync of a job's stored tables with externally updated source tables.

Each stored table has a manifest of the source files it has ingested, so a run reads only new or
modified files. The manifest is written last and ingestion is idempotent, so an interrupted run can
simply be retried. Input that is not a plain file scan is compared in full.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.times import get_time_bounds
from mailtrail.scale.joins import prefilter_by_broadcast
from mailtrail.sources.folders import materialize
from mailtrail.sources.inputs import reads_from, list_scanned_files
from mailtrail.sources.tables import AppendTable, VersionedTable

# Batch label suffix for rows copied from the source.
COPIED = "copied"
_MAX_LISTED_TIMESTAMPS = 1000


@dataclass(frozen=True)
class SourceIncrement:
    """Source rows to process: the full source if `whole`, otherwise rows from newly added files."""

    rows: DataFrame
    whole: bool


@contextmanager
def consume_increment(
    table: AppendTable | VersionedTable, source: DataFrame
) -> Iterator[SourceIncrement | None]:
    """Yield the unprocessed source increment, or None, and mark it ingested on successful exit."""
    parent, _, name = table.path.rpartition("/")
    manifest = VersionedTable(
        table.spark, f"{parent}/_taken_files/{name}", keys=["path"]
    )
    files = list_scanned_files(source)
    if files is None:
        yield SourceIncrement(source, whole=True)
        if manifest.exists():
            manifest.publish(manifest.read().limit(0))
    elif not (table.exists() and manifest.exists()):
        yield SourceIncrement(source, whole=True)
        manifest.publish(files)
    else:
        file_changes = _diff_file_listings(files, manifest.read())
        mtimes = F.slice(
            F.sort_array(F.collect_set("modified")), 1, _MAX_LISTED_TIMESTAMPS + 1
        )
        needs_full_scan, mtimes = file_changes.agg(F.bool_or("known"), mtimes).first()
        if needs_full_scan or mtimes:
            yield SourceIncrement(
                (
                    source
                    if needs_full_scan
                    else source.filter(_modification_time_filter(mtimes))
                ),
                needs_full_scan,
            )
            manifest.upsert(file_changes.drop("known"), remove_where="gone")
        else:
            yield None


def sync_log(log: AppendTable, source: DataFrame) -> None:
    """Append the source rows that have not been copied yet, preserving duplicates.

    Only rows in the time range of the new files are compared. The source may be the log itself.
    """
    with consume_increment(log, source) as increment:
        if increment and not log.exists():
            log.append(source, _new_copy_label())
        elif increment:
            existing = log.read(with_label=True)
            if not reads_from(source, log.folder):
                existing = existing.filter(is_source_row())
            updated_at = F.col("updated_at")
            in_range = (
                updated_at.between(*get_time_bounds(increment.rows, "updated_at"))
                | updated_at.isNull()
            )
            missing = source.filter(in_range).exceptAll(
                existing.filter(in_range).select(*source.columns)
            )
            log.append(missing, _new_copy_label())


def sync_set(table: AppendTable, source: DataFrame, key_expr: Column) -> None:
    """Append the source rows whose key matches no existing row, regardless of that row's origin."""
    with consume_increment(table, source) as increment:
        if increment and not table.exists():
            table.append(source, _new_copy_label())
        elif increment:
            incoming = increment.rows.withColumn("_identity", key_expr)
            existing_keys = table.read().select(key_expr.alias("_identity"))
            existing_keys = prefilter_by_broadcast(existing_keys, incoming, "_identity")
            missing = incoming.join(existing_keys, "_identity", "left_anti")
            table.append(missing.drop("_identity"), _new_copy_label())


def sync_index(
    index: VersionedTable, source: DataFrame, *columns: Column | str
) -> None:
    """Sync the given source columns into an index table optimized for lookups."""
    with consume_increment(index, source) as increment:
        if increment:
            write = index.publish if increment.whole else index.upsert
            write(increment.rows.select(*columns), _new_copy_label())


@contextmanager
def detect_source_changes(
    table: VersionedTable,
    source: DataFrame,
    keep_own: Callable[[DataFrame, DataFrame], DataFrame],
) -> Iterator[DataFrame | None]:
    """Yield the new or changed source rows for the caller to upsert.

    `keep_own(source_rows, existing_rows)` restores the values that jobs have written to those rows.
    If the table does not exist, it is initialized as a copy of the source and None is yielded.
    Rows are never deleted.
    """
    with consume_increment(table, source) as increment:
        if increment and table.exists():
            existing = materialize(
                table.lookup(increment.rows, table.keys[0]), "stored-rows"
            )
            yield materialize(
                keep_own(increment.rows, existing).subtract(existing), "arrivals"
            )
        else:
            if increment:
                table.publish(source, _new_copy_label())
            yield None


def is_source_row() -> Column:
    """Match rows copied from the source rather than written by a job. Requires the batch label."""
    return F.col("batch").endswith(COPIED)


def _new_copy_label() -> str:
    return f"{uuid.uuid4().hex}-{COPIED}"


def _diff_file_listings(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return added, modified and deleted (`gone`) files; the last two are flagged `known`."""
    file_state = F.struct("size", "modified")
    joined = current.join(
        previous.select("path", file_state.alias("before")), "path", "full"
    )
    flags = {"known": F.col("before").isNotNull(), "gone": F.col("size").isNull()}
    return (
        joined.filter(~file_state.eqNullSafe(F.col("before")))
        .withColumns(flags)
        .drop("before")
    )


def _modification_time_filter(mtimes: list[int]) -> Column:
    """Build a modification time predicate that lets Spark prune files without opening them."""
    modified = F.unix_millis("_metadata.file_modification_time")
    return (
        modified.isin(mtimes)
        if len(mtimes) <= _MAX_LISTED_TIMESTAMPS
        else modified >= mtimes[0]
    )
