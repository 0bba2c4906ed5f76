"""Jobs that process raw provider webhooks."""

from pyspark.sql import DataFrame

from mailtrail import rules
from mailtrail.functions.columns import count_outcomes
from mailtrail.functions.signing import SigningKey
from mailtrail.operators.webhooks import (
    MESSAGE_FIELDS,
    evaluate_webhooks,
    publish_messages,
)
from mailtrail.plans.results import JobResult, observe_metrics, finish_job
from mailtrail.sources.inputs import make_input_label
from mailtrail.sources.store import TableStore


def run_webhook_intake(
    deliveries: DataFrame, key: SigningKey, output: str, run_id: str | None = None
) -> JobResult:
    """Authenticate webhooks, record their outcomes, and publish messages for the accepted ones.

    Idempotent: rerunning on unchanged input, or with the same `run_id`, publishes no duplicates.
    """
    store = TableStore(deliveries.sparkSession, output)
    label = run_id or make_input_label(deliveries)
    evaluated = evaluate_webhooks(deliveries, key).select(
        "delivery_id",
        "outcome",
        "status_code",
        *MESSAGE_FIELDS,
        "received_at",
        "message"
    )
    table = store.appended("webhook_outcomes")
    replayed = store.messages.has(label)
    evaluated, counts = observe_metrics(
        evaluated, *count_outcomes(rules.WEBHOOK_STATUS_CODES)
    )
    outcomes = table.append(evaluated, label, counts=counts)
    publish_messages(outcomes, store.messages, label)
    rows = outcomes.drop("received_at", "message")
    return finish_job("webhook intake", rows, replayed=replayed, **table.counts(label))
