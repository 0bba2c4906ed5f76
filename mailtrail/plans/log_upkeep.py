"""Event log maintenance jobs. None of them modifies or deletes its input."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.columns import count_outcomes, sum_or_zero
from mailtrail.functions.times import utc_month
from mailtrail.operators.event_log import (
    deduplicate_events,
    missing_events,
    split_by_age,
)
from mailtrail.operators.messages import append_events
from mailtrail.plans.results import JobResult, observe_metrics, finish_job
from mailtrail.sources.folders import materialize
from mailtrail.sources.following import sync_log
from mailtrail.sources.inputs import make_input_label, row_hash
from mailtrail.sources.readers import explode_envelopes
from mailtrail.sources.store import TableStore


def run_log_compaction(events: DataFrame, output: str) -> JobResult:
    """Publish the log deduplicated by provider event and partitioned by event month.

    The table is for analysis only. It cannot replace the log, as it aggregates audit timestamps.
    """
    table = TableStore(events.sparkSession, output).versioned("compacted_events")
    metrics = sum_or_zero("copies").alias("rows_read"), F.count("*").alias(
        "rows_written"
    )
    compacted_df, observation = observe_metrics(
        _repartition_by_month(deduplicate_events(events), "event_month"), *metrics
    )
    published_df = table.publish(
        compacted_df, partition_by=["event_month"], counts=observation
    )
    return finish_job("log compaction", published_df, **observation.get)


def run_log_backfill(
    messages: DataFrame,
    envelopes: DataFrame,
    statuses: DataFrame,
    events: DataFrame,
    output: str,
    as_of: datetime,
) -> JobResult:
    """Replay all retained messages, then append and return the events missing from the log.

    The stored log is synced with `events` first, so no event is appended twice.
    """
    log = TableStore(events.sparkSession, output).events
    sync_log(log, events)
    retained_df = messages.unionByName(explode_envelopes(envelopes))
    missing_df = materialize(
        missing_events(retained_df, statuses, log.read()), "missing-events"
    )
    # A recovered event may map to several source records, so its record_id is null.
    backfill_df = missing_df.withColumn("record_id", F.lit(None).cast("string"))
    appended_df = append_events(backfill_df, log, as_of, f"backfill-{uuid.uuid4().hex}")
    return finish_job(
        "log backfill", missing_df, appended_df.agg(F.count("*").alias("recovered"))
    )


def run_log_retention(
    events: DataFrame, queue: DataFrame, output: str, as_of: datetime
) -> JobResult:
    """Split the log into `live_events` and `archived_events` (not needed for reconciliation).

    The live log is published only after the archive is written and the two tables are verified to
    contain every input row. Use it in place of `events` afterwards, or the next run will archive
    the same rows again. Returns counts by destination and stored month.
    """
    store = TableStore(events.sparkSession, output)
    label = make_input_label([events, queue], as_of)
    is_replay = store.versioned("live_events").has(label)
    retained_df, expired_df = split_by_age(events, queue, as_of)
    month_col = utc_month("created_at").alias("stored_month")
    archived_df = store.appended("archived_events").append(
        _repartition_by_month(expired_df.select("*", month_col), "stored_month"),
        label,
        partition_by=["stored_month"],
    )

    def validate_no_data_loss(staged_df: DataFrame) -> None:
        written_df = staged_df.unionByName(archived_df.drop("stored_month"))
        require_matching_checksums(events, written_df, "live log and archive")

    live_df = store.versioned("live_events").publish(
        retained_df, label, check=validate_no_data_loss
    )
    combined_df = live_df.select(
        "*", month_col, F.lit("live").alias("destination")
    ).unionByName(archived_df.withColumn("destination", F.lit("archive")))
    summary_df = combined_df.groupBy("destination", "stored_month").agg(
        F.count("*").alias("events"),
        F.count_distinct("provider_email_id").alias("emails"),
    )
    counts_df = combined_df.agg(*count_outcomes(["live", "archive"], "destination"))
    return finish_job("log retention", summary_df, counts_df, is_replay)


def require_matching_checksums(
    expected_df: DataFrame, actual_df: DataFrame, description: str
) -> None:
    """Raise if the row counts or sums of row hashes differ. This avoids shuffling the rows."""
    signed_dfs = [
        df.select(
            F.lit(sign).alias("rows"), (row_hash(expected_df) * sign).alias("hash")
        )
        for df, sign in ((expected_df, 1), (actual_df, -1))
    ]
    count_diff, hash_diff = (
        signed_dfs[0]
        .union(signed_dfs[1])
        .agg(sum_or_zero("rows"), sum_or_zero("hash"))
        .first()
    )
    if count_diff or hash_diff:
        raise RuntimeError(
            f"{description} differ from the input ({count_diff} rows short)"
        )


def _repartition_by_month(rows: DataFrame, month: str) -> DataFrame:
    """Rebalance by month to avoid every task writing a small file to each month partition."""
    return rows.hint("rebalance", month)
