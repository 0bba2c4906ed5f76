"""Pipelines that run several jobs in sequence and can resume between any two of them."""

from contextlib import AbstractContextManager, nullcontext
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.signing import SigningKey
from mailtrail.functions.times import to_utc
from mailtrail.operators.campaign import merge_existing_bonus_windows
from mailtrail.operators.reconcile import (
    get_best_events_for_candidates,
    merge_reconciled_statuses,
    open_emails,
    reconcile_with_best_events,
)
from mailtrail.plans.campaign import run_campaign_attribution
from mailtrail.plans.ingest import run_event_ingest
from mailtrail.plans.intake import run_webhook_intake
from mailtrail.plans.opt_outs import run_unsubscribe_processing
from mailtrail.plans.results import (
    JobResult,
    finish_job,
    persisted_on_disk,
    publish_updated_table,
    build_summary_table,
)
from mailtrail.plans.status_sync import run_status_reconciliation
from mailtrail.scale.joins import join_skewed
from mailtrail.sources.folders import materialize
from mailtrail.sources.following import (
    SourceIncrement,
    sync_log,
    consume_increment,
    is_source_row,
)
from mailtrail.sources.inputs import make_input_label, make_time_label
from mailtrail.sources.store import TableStore
from mailtrail.sources.tables import AppendTable


def run_scheduled_sync(
    queue: DataFrame,
    events: DataFrame,
    members: DataFrame,
    output: str,
    as_of: datetime,
    runs: int = 1,
    minutes_apart: int = 60,
) -> JobResult:
    """Run status reconciliation, then campaign attribution, for each scheduled time from `as_of`.

    Each job reads the previously written table, and the log is aggregated once for all runs.
    Versions are labelled by input and time, so a retry after an interruption skips completed jobs.
    Returns one summary row per run and job.
    """
    if runs < 1 or minutes_apart < 1:
        raise ValueError(
            "there must be at least one run, and runs must be apart in time"
        )
    table = TableStore(queue.sparkSession, output).queue
    input_label = make_input_label([queue, events, members])
    best_events = get_best_events_for_candidates(open_emails(queue, as_of), events)
    best_events = materialize(best_events, "best-events") if runs > 1 else best_events
    summaries = []
    for run in range(1, runs + 1):
        run_time = to_utc(as_of) + (run - 1) * timedelta(minutes=minutes_apart)
        label = f"{make_time_label(run_time)}-{input_label}"
        reconciled = reconcile_with_best_events(queue, best_events, run_time)
        status_result = publish_updated_table(
            "status reconciliation", table, reconciled, run_time, label
        )
        queue = status_result.rows
        campaign_result = run_campaign_attribution(
            members, queue, output, run_time, label
        )
        members = campaign_result.rows
        summaries.append({"run": run, "job": "status", **status_result.summary})
        summaries.append({"run": run, "job": "campaign", **campaign_result.summary})
    schema_ddl = "run int, job string, batch_size bigint, more_to_process boolean, run_time string"
    return finish_job(
        "scheduled sync",
        build_summary_table(queue.sparkSession, schema_ddl, summaries),
        jobs=summaries,
    )


def run_webhook_to_campaign(
    deliveries: DataFrame,
    key: SigningKey,
    statuses: DataFrame,
    events: DataFrame,
    queue: DataFrame,
    members: DataFrame,
    output: str,
    as_of: datetime,
    run_id: str | None = None,
) -> JobResult:
    """Run the pipeline end to end: intake, ingest, reconciliation and attribution.

    The stored log is synced with `events` first. Each stage is labelled by its input, so a retry
    after an interruption appends no duplicates. Returns the campaign table.
    """
    store = TableStore(deliveries.sparkSession, output)
    label = run_id or make_input_label(deliveries, as_of)
    sync_log(store.events, events)
    intake_result = run_webhook_intake(deliveries, key, output, label)
    ingest_result = run_event_ingest(
        store.messages.batch(label), statuses, output, as_of, label
    )
    event_log = store.events.read()
    label = run_id or make_input_label([event_log, queue, members], as_of)
    status_result = run_status_reconciliation(queue, event_log, output, as_of, label)
    campaign_result = run_campaign_attribution(
        members, status_result.rows, output, as_of, label
    )
    return finish_job(
        "webhook to campaign",
        campaign_result.rows,
        intake=intake_result.summary,
        ingest=ingest_result.summary,
        status=status_result.summary,
        campaign=campaign_result.summary,
    )


def run_service(
    deliveries: DataFrame,
    requests: DataFrame,
    key: SigningKey,
    statuses: DataFrame,
    events: DataFrame,
    queue: DataFrame,
    members: DataFrame,
    opt_outs: DataFrame,
    output: str,
    as_of: datetime,
) -> JobResult:
    """Run all five jobs on the current source data. Can be called repeatedly on the same output.

    Each webhook and request is processed once, by the first run that sees it. The queue and members
    come from the sources, merged with the statuses and bonus windows set by earlier runs. Batches
    left incomplete by an interrupted run are finished first. Returns the overview from
    `build_service_overview`.
    """
    store = TableStore(deliveries.sparkSession, output)
    label = make_input_label(
        [deliveries, requests, statuses, events, queue, members, opt_outs], as_of
    )
    if store.members.exists():
        members = merge_existing_bonus_windows(members, store.members.read())

    outcomes_table = store.appended("webhook_outcomes")
    for incomplete_label in _get_incomplete_labels(outcomes_table, store.quarantine):
        run_webhook_intake(deliveries.limit(0), key, output, incomplete_label)
        run_event_ingest(
            store.messages.batch(incomplete_label),
            statuses,
            output,
            as_of,
            incomplete_label,
        )
    with consume_increment(
        outcomes_table, deliveries
    ) as increment, _with_reconciled_statuses(queue, store) as queue:
        unprocessed = _get_unprocessed_rows(
            deliveries, increment, outcomes_table, "delivery_id"
        )
        tables = statuses, events, queue, members
        stage_summaries = run_webhook_to_campaign(
            unprocessed, key, *tables, output, as_of, label
        ).summary

    outcomes_table = store.appended("unsubscribe_outcomes")
    for incomplete_label in _get_incomplete_labels(outcomes_table, store.opt_outs):
        run_unsubscribe_processing(
            requests.limit(0), queue, opt_outs, output, as_of, incomplete_label
        )
    with consume_increment(outcomes_table, requests) as increment:
        unprocessed = _get_unprocessed_rows(
            requests, increment, outcomes_table, "request_id"
        )
        unsubscribe_result = run_unsubscribe_processing(
            unprocessed, store.queue.read(), opt_outs, output, as_of, label
        )
    return finish_job(
        "service run",
        build_service_overview(store),
        **stage_summaries,
        unsubscribe=unsubscribe_result.summary,
    )


def build_service_overview(store: TableStore) -> DataFrame:
    """Return each stored email's status, event count, accepted opt-out and user bonus expiry."""
    event_counts = (
        store.events.read()
        .groupBy("provider_email_id")
        .agg(F.count("*").alias("events"))
    )
    accepted = store.opt_outs.read(with_label=True).filter(~is_source_row())
    accepted = accepted.select("message_id", F.col("created_at").alias("opted_out_at"))
    latest_expiry = F.max("bonus_expires_at").alias("bonus_expires_at")
    expiries = store.members.read().groupBy("user_id").agg(latest_expiry)
    emails = store.queue.read().withColumn("message_id", F.lower("message_id"))
    emails = join_skewed(emails, event_counts, "provider_email_id", "left").fillna(
        {"events": 0}
    )
    emails = emails.join(accepted, "message_id", "left")
    emails = join_skewed(emails, expiries, "user_id", "left")
    status_cols = "id", "status_id", "last_email_sent_at", "updated_at"
    return emails.select(*status_cols, "events", "opted_out_at", "bonus_expires_at")


def _with_reconciled_statuses(
    queue: DataFrame, store: TableStore
) -> AbstractContextManager[DataFrame]:
    """Merge in stored statuses and persist, as reconciliation reads the queue up to four times."""
    if not store.queue.exists():
        return nullcontext(queue)
    return persisted_on_disk(merge_reconciled_statuses(queue, store.queue.read()))


def _get_incomplete_labels(
    first_table: AppendTable, last_table: AppendTable
) -> list[str]:
    return sorted(set(first_table.labels()) - set(last_table.labels()))


def _get_unprocessed_rows(
    feed: DataFrame, increment: SourceIncrement | None, outcomes: AppendTable, key: str
) -> DataFrame:
    """Return feed rows without an outcome, reading only outcomes in the new files' id range."""
    if increment is None or not outcomes.exists():
        return feed if increment else feed.limit(0)
    min_id, max_id = increment.rows.agg(F.min(key), F.max(key)).first()
    processed = outcomes.read().filter(F.col(key).between(min_id, max_id))
    return increment.rows.join(processed, key, "left_anti")
