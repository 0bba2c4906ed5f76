"""Simulate a series of nightly reconciliation runs in a single pass over the event log.

An email's top-ranked event advances monotonically as more events are stored: from delayed to
delivered to a final status, after which it never changes. Its history is therefore determined by
the first run that sees each of those three stages, so the queue need not be rebuilt for each run.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import all_not_null
from mailtrail.functions.times import (
    DAY,
    to_utc,
    timestamp_literal,
    to_micros,
    micros_between,
    micros_to_whole_units,
)
from mailtrail.operators.reconcile import (
    event_sort_key,
    lookback_cutoff,
    open_emails,
    rank_events,
)
from mailtrail.scale.joins import join_skewed, prefilter_by_bloom

_STATUSES_BY_STAGE = {
    "delayed": [rules.DELAYED],
    "delivered": [rules.DELIVERED],
    "final": rules.FINAL_STATUSES,
}


def nightly_changes(
    queue: DataFrame, events: DataFrame, first_run: datetime, num_runs: int
) -> DataFrame:
    """Return the end state and change count of each email that `num_runs` daily runs would update.

    Each run has its own lookback window and sees only the events stored strictly before it.
    """
    if num_runs < 1:
        raise ValueError("there must be at least one run")
    run_times = [to_utc(first_run) + run_index * DAY for run_index in range(num_runs)]
    candidates = open_emails(queue, run_times[0]).select(
        "id", "provider_email_id", "status_id", "created_at"
    )
    events = prefilter_by_bloom(events, candidates, "provider_email_id")
    joined = join_skewed(
        candidates, _get_first_seen_by_stage(events, run_times), "provider_email_id"
    )

    cutoffs = F.array(*(lookback_cutoff(run_time) for run_time in run_times))
    stages = list(_STATUSES_BY_STAGE)
    transitions = [
        _stage_transition(stage, stages[i + 1 :], cutoffs)
        for i, stage in enumerate(stages)
    ]
    with_transitions = joined.withColumn(
        "steps", F.array_compact(F.array(*transitions))
    )
    first_transition = F.get("steps", 0)
    last_transition = F.try_element_at("steps", F.lit(-1))
    noop_count = (first_transition["status_id"] == F.col("status_id")).cast("int")
    updated_at = F.timestamp_micros(
        F.unix_micros(timestamp_literal(run_times[0]))
        + last_transition["night"] * to_micros(DAY)
    )
    return with_transitions.select(
        F.col("id").alias("queue_id"),
        last_transition["status_id"].alias("new_status_id"),
        last_transition["webhook_received_at"].alias("last_email_sent_at"),
        updated_at.alias("updated_at"),
        (F.size("steps") - noop_count).alias("changes"),
    ).filter(F.col("changes") > 0)


def _get_first_seen_by_stage(events: DataFrame, run_times: list[datetime]) -> DataFrame:
    """Return, per email and stage, the first run to see that stage and its top-ranked event."""
    visible_events = rank_events(events).filter(
        all_not_null("provider_email_id")
        & (F.col("created_at") < timestamp_literal(run_times[-1]))
    )
    days_since_first_run = micros_to_whole_units(
        micros_between(timestamp_literal(run_times[0]), "created_at"), DAY
    )
    run_index = F.greatest(days_since_first_run + 1, F.lit(0))
    sort_key = F.struct(
        (-run_index).alias("earliness"), event_sort_key().alias("event")
    )
    return visible_events.groupBy("provider_email_id").agg(
        *(
            F.max(F.when(F.col("status_id").isin(statuses), sort_key)).alias(stage)
            for stage, statuses in _STATUSES_BY_STAGE.items()
        )
    )


def _stage_transition(stage: str, higher_stages: list[str], cutoffs: Column) -> Column:
    """Return the stage's event if seen before all higher stages and within the email's lookback."""
    first_seen = F.col(stage)
    run_index = -first_seen["earliness"]
    takes_effect = F.col("created_at") >= F.get(cutoffs, run_index.cast("int"))
    for higher_stage in map(F.col, higher_stages):
        takes_effect &= higher_stage.isNull() | (
            first_seen["earliness"] > higher_stage["earliness"]
        )
    return F.when(takes_effect, first_seen["event"].withField("night", run_index))
