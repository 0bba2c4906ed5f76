"""The job result type, and shared helpers for metrics, publishing and caching."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailtrail.operators.reconcile import build_sync_summary_dict
from mailtrail.session import apply_defaults
from mailtrail.sources.tables import VersionedTable

log = logging.getLogger("mailtrail")

# Without this, AQE neither coalesces small partitions of cached data nor splits skewed ones.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@dataclass(frozen=True)
class JobResult:
    """A job's main output, read back from storage, and its summary metrics."""

    rows: DataFrame
    summary: dict


def finish_job(
    job: str,
    rows: DataFrame,
    metrics: DataFrame | None = None,
    replayed: bool = False,
    **extra
) -> JobResult:
    """Log a summary built from the single-row `metrics` and `extra`, and return the job result.

    The summary includes `replayed` if the run skipped all its writes as already complete.
    """
    summary = {**(metrics.first().asDict() if metrics is not None else {}), **extra}
    if replayed:
        summary["replayed"] = True
    log.info("%s finished: %s", job, json.dumps(summary, default=str))
    return JobResult(rows, summary)


def observe_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an Observation that collects metrics during the write, avoiding a second pass."""
    observation = Observation()
    return rows.observe(observation, *aggregates), observation


def publish_updated_table(
    job: str,
    table: VersionedTable,
    flagged: DataFrame,
    as_of: datetime,
    run_id: str | None,
) -> JobResult:
    """Publish a full table snapshot and report how many rows were flagged as `changed`."""
    label = run_id or uuid.uuid4().hex
    replayed = table.has(run_id)
    rows, counts = observe_metrics(flagged, F.count_if("changed").alias("changed"))
    stored = table.publish(rows.drop("changed"), label, counts=counts)
    summary = build_sync_summary_dict(table.counts(label)["changed"], as_of)
    return finish_job(job, stored, replayed=replayed, **summary)


def build_summary_table(
    spark: SparkSession, schema_ddl: str, rows: list[dict]
) -> DataFrame:
    """Build a DataFrame of run summaries, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows).select(schema.names), schema
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame used by several writes. Partitions on a lost executor are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def persisted_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but for full tables: persist to executor disks only, to save memory."""
    applied_settings = apply_defaults(df.sparkSession, _ADAPTIVE_CACHE_SETTINGS)
    df.persist(StorageLevel.DISK_ONLY)
    for name in applied_settings:
        df.sparkSession.conf.unset(name)
    try:
        yield df
    finally:
        df.unpersist()
