"""Shared streaming helpers: checkpoints, triggers, state store config and idempotent batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import UTC, datetime
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailtrail.plans.results import cached
from mailtrail.session import apply_defaults, shuffle_partitions
from mailtrail.sources.folders import scratch_scope
from mailtrail.sources.store import TableStore

# Marks a parameter as a streaming DataFrame so that the CLI reads its input as a stream.
Stream = Annotated[DataFrame, "stream"]

# Use RocksDB because unbounded state would outgrow the heap. Session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    df: Stream,
    store: TableStore,
    name: str,
    handler: Callable[[DataFrame, str], object],
    every_seconds: int | None,
    stateful: bool = False,
) -> StreamingQuery:
    """Call `handler(batch, label)` on each micro-batch; a replayed batch gets the same label.

    Without `every_seconds`, the query processes all available data and then stops.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = _rebind_to_session(batch, store.spark)
        with scratch_scope(), (
            _materialize_batch(batch) if stateful else nullcontext(batch)
        ) as prepared_df:
            handler(prepared_df, f"{name}-{batch_id:09d}")

    if every_seconds:
        trigger_options = {"processingTime": f"{every_seconds} seconds"}
    else:
        trigger_options = {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update" if stateful else "append")
        .option("checkpointLocation", store.checkpoint(name))
        .trigger(**trigger_options)
        .foreachBatch(process_batch)
    )
    with _temporary_conf_defaults(store.spark, _STATE_STORE_DEFAULTS):
        return writer.start()


def deduplicate_stream(df: Stream, keys: Sequence[str]) -> Stream:
    """Emit each distinct key once, in its first batch, no matter how late duplicates arrive.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. A key is new if its only batch timestamp is the current one.
    """
    key_state = (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
    )
    return key_state.filter("_is_new").select(*keys)


def resolve_batch_time(as_of: datetime | None) -> datetime:
    """Return a batch's audit timestamp: `as_of` if given, otherwise the current UTC time."""
    return as_of or datetime.now(UTC)


def _rebind_to_session(batch: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a batch to `spark`, as the stream's cloned session may disable adaptive execution.

    A union uses the session of its left side, and the empty left side is optimized away.
    """
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in batch.schema
    ]
    return spark.range(1).select(*null_columns).limit(0).union(batch)


@contextmanager
def _materialize_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache and fully evaluate a batch to commit its state, as a replayed handler won't read it."""
    # Coalescing drops the sort order of an aggregated batch, which Spark 4.1 fails to cache.
    with cached(batch.coalesce(shuffle_partitions(batch.sparkSession))) as cached_df:
        cached_df.count()
        yield cached_df


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Apply config defaults temporarily; a stream copies the session config when it starts."""
    applied_keys = apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
