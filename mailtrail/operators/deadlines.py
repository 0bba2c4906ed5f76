"""Match emails to events within their timeout window, without joining individual events.

Events are aggregated to their first and last timestamp per tumbling period. An email's window
covers the end of one period and the start of the next, so it contains an event if and only if it
contains one of those timestamps. Periods are bucketed into small blocks, which reduces the range
join to one lookup for most emails, and two for those whose window crosses a block boundary.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import holds
from mailtrail.functions.times import period_index, shift_timestamp
from mailtrail.operators.engagement import (
    has_status,
    filter_sent_emails,
    select_timestamped_events,
)
from mailtrail.scale.joins import join_skewed

_STATUSES_BY_KIND = {"outcome": rules.OUTCOME_STATUSES, "delay": [rules.DELAYED]}
_SPAN_KEY = ["provider_email_id", "period"]
# With N periods per block, 1 in N emails is shuffled twice and a lookup matches at most N spans.
_PERIODS_PER_BLOCK = 8


def add_deadlines(queue: DataFrame, timeout: timedelta) -> DataFrame:
    """Return sent emails with their `deadline` and with `delay_reported` set to false."""
    return filter_sent_emails(queue, "created_at").select(
        "id",
        "provider_email_id",
        "created_at",
        shift_timestamp("created_at", timeout).alias("deadline"),
        F.lit(False).alias("delay_reported"),
    )


def event_spans(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Return the first and last outcome and delay timestamps per email and tumbling period."""
    event_time = F.col("webhook_received_at")
    aggregations = [
        agg_func(F.when(has_status(statuses), event_time)).alias(f"{prefix}_{kind}")
        for kind, statuses in _STATUSES_BY_KIND.items()
        for prefix, agg_func in (("first", F.min), ("last", F.max))
    ]
    relevant_events = select_timestamped_events(events, list(rules.PRIORITIES))
    bucketed_events = relevant_events.withColumn(
        "period", period_index(event_time, timeout)
    )
    return bucketed_events.groupBy(*_SPAN_KEY).agg(*aggregations)


def match_timely_events(
    emails: DataFrame, spans: DataFrame, timeout: timedelta, how: str = "left"
) -> DataFrame:
    """Add `answered`, update `delay_reported`, and set `changed` if either became true.

    With `how="inner"`, emails with no event in the blocks overlapping their window are dropped.
    """
    blocks = [
        _block(period_index(bound, timeout)) for bound in ("created_at", "deadline")
    ]
    joined = join_skewed(
        emails.withColumn("block", F.explode(F.array_distinct(F.array(*blocks)))),
        spans.withColumn("block", _block(F.col("period"))),
        ["provider_email_id", "block"],
        how,
    )
    has_outcome = _has_timely_event("outcome")
    has_delay = _has_timely_event("delay")
    was_delayed = F.col("delay_reported")
    return joined.groupBy("id", "provider_email_id", "created_at", "deadline").agg(
        F.bool_or(was_delayed | has_delay).alias("delay_reported"),
        F.bool_or(has_outcome).alias("answered"),
        F.bool_or(has_outcome | (has_delay & ~was_delayed)).alias("changed"),
    )


def _block(period: Column) -> Column:
    return period - F.pmod(period, F.lit(_PERIODS_PER_BLOCK))


def _has_timely_event(kind: str) -> Column:
    bounds = F.col("created_at"), F.col("deadline")
    return holds(
        F.col(f"first_{kind}").between(*bounds) | F.col(f"last_{kind}").between(*bounds)
    )
