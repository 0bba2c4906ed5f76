"""Jobs that ingest queued messages into the event log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import all_not_null, count_outcomes, sum_or_zero
from mailtrail.operators.messages import (
    EVENT_KEY,
    append_events,
    batch_outcomes,
    summarize_ingest,
    parse_envelopes,
    parse_messages,
    filter_rejected_messages,
    resolve_status_ids,
    filter_valid_messages,
)
from mailtrail.plans.results import JobResult, cached, finish_job
from mailtrail.sources.inputs import make_input_label
from mailtrail.sources.store import TableStore


def run_event_ingest(
    messages: DataFrame,
    statuses: DataFrame,
    output: str,
    as_of: datetime,
    run_id: str | None = None,
    fail_on_bad_time: bool = False,
) -> JobResult:
    """Atomically append valid messages to the event log and quarantine the rest.

    The job is idempotent: a rerun with the same input and `as_of`, or the same `run_id`, only
    completes missing writes. With `fail_on_bad_time`, any unparseable event time fails the run and
    nothing is written.
    """
    store = TableStore(messages.sparkSession, output)
    label = run_id or make_input_label(messages, as_of)
    is_replay = store.quarantine.has(label)
    with cached(_drop_valid_message_bodies(parse_messages(messages))) as parsed:
        events = resolve_status_ids(
            filter_valid_messages(parsed, fail_on_bad_time), statuses
        )
        inserted = append_events(events, store.events, as_of, label)
        rejected = store.quarantine.append(filter_rejected_messages(parsed), label)
        outcomes = inserted.withColumn("outcome", F.lit("inserted")).unionByName(
            rejected.select("record_id", F.col("reason").alias("outcome")),
            allowMissingColumns=True,
        )
        report = outcomes.select(
            "record_id", "outcome", *EVENT_KEY, "created_at", "updated_at"
        )
        return finish_job("event ingest", report, summarize_ingest(parsed), is_replay)


def run_batch_ingest(
    envelopes: DataFrame,
    statuses: DataFrame,
    output: str,
    as_of: datetime,
    run_id: str | None = None,
) -> JobResult:
    """Ingest each stored batch envelope atomically and record the outcome of every batch.

    Invalid records are quarantined, except those whose event time caused a rollback, which go to
    `rollback_causes`. Use `run_log_backfill` to recover the valid records of a rolled-back batch.
    """
    store = TableStore(envelopes.sparkSession, output)
    label = run_id or make_input_label(envelopes, as_of)
    is_replay = store.quarantine.has(label)
    with cached(
        _drop_valid_message_bodies(parse_envelopes(envelopes, statuses))
    ) as records:
        outcomes = store.appended("batch_outcomes").append(
            batch_outcomes(records), label
        )
        rolled_back = outcomes.filter(F.col("outcome") == "rolled_back")
        accepted = filter_valid_messages(records).join(
            rolled_back, "batch_id", "left_anti"
        )
        append_events(accepted, store.events, as_of, label)
        rejected = filter_rejected_messages(records.filter(all_not_null("position")))
        has_bad_time = F.col("reason") == "bad_time"
        store.appended("rollback_causes").append(rejected.filter(has_bad_time), label)
        store.quarantine.append(rejected.filter(~has_bad_time), label)
    counts = outcomes.agg(
        *count_outcomes(rules.BATCH_STATUS_CODES),
        *(sum_or_zero(name).alias(name) for name in ("processed", "invalid")),
    )
    return finish_job("batch ingest", outcomes, counts, is_replay)


def _drop_valid_message_bodies(parsed: DataFrame) -> DataFrame:
    """Null out `body` for valid messages to keep the cache small. Only rejected ones need it."""
    return parsed.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
