"""Job that processes unsubscribe requests and records opt-outs."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import count_outcomes
from mailtrail.operators.unsubscribe import (
    append_unsubscribes,
    evaluate_unsubscribe_requests,
    parse_requested_ids,
)
from mailtrail.plans.results import JobResult, cached, observe_metrics, finish_job
from mailtrail.scale.joins import prefilter_by_broadcast
from mailtrail.sources.following import sync_set
from mailtrail.sources.inputs import make_input_label
from mailtrail.sources.store import TableStore


def run_unsubscribe_processing(
    requests: DataFrame,
    queue: DataFrame,
    opt_outs: DataFrame,
    output: str,
    as_of: datetime,
    run_id: str | None = None,
) -> JobResult:
    """Evaluate every unsubscribe request and record each new opt-out once.

    Rows of `opt_outs` missing from the stored table are added first. The summary includes the path
    of the folder containing the new opt-out rows.
    """
    store = TableStore(requests.sparkSession, output)
    label = run_id or make_input_label([requests, queue], as_of)
    sync_opt_outs(store, opt_outs)
    return process_unsubscribe_requests(
        requests, partial(_prefilter_by_requested_ids, queue), store, as_of, label
    )


def sync_opt_outs(store: TableStore, opt_outs: DataFrame) -> None:
    sync_set(store.opt_outs, opt_outs, F.lower("message_id"))


def process_unsubscribe_requests(
    requests: DataFrame,
    lookup_emails: Callable[[DataFrame], DataFrame],
    store: TableStore,
    as_of: datetime,
    label: str,
) -> JobResult:
    """Evaluate requests against the stored opt-outs and the emails matching their `valid_id`.

    Outcomes are written before the opt-outs are appended, since re-evaluating afterwards would
    classify every accepted request as a duplicate.
    """
    table = store.opt_outs
    outcomes_table = store.appended("unsubscribe_outcomes")
    replayed = table.has(label)
    with cached(parse_requested_ids(requests)) as requested:
        evaluated = evaluate_unsubscribe_requests(
            requested,
            lookup_emails(requested),
            _prefilter_by_requested_ids(table.read(), requested),
        )
        evaluated, counts = observe_metrics(
            evaluated, *count_outcomes(rules.UNSUBSCRIBE_STATUS_CODES)
        )
        outcomes = outcomes_table.append(evaluated, label, counts=counts)
    append_unsubscribes(outcomes, table, as_of, label)
    summary = {**outcomes_table.counts(label), "new_rows": table.batch_path(label)}
    return finish_job("unsubscribe processing", outcomes, replayed=replayed, **summary)


def _prefilter_by_requested_ids(table: DataFrame, requested: DataFrame) -> DataFrame:
    """Prefilter a table by the requested ids, usually few enough to broadcast without a shuffle."""
    ids = table.select("message_id", F.lower("message_id").alias("valid_id"))
    return prefilter_by_broadcast(ids, requested, "valid_id")
