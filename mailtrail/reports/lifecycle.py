"""Reports on the email lifecycle: milestones, status history and status transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import all_not_null, holds
from mailtrail.functions.times import mean_seconds, micros_between
from mailtrail.operators.engagement import (
    has_status,
    select_timestamped_events,
    with_opt_out_time,
)
from mailtrail.operators.messages import EVENT_KEY
from mailtrail.operators.reconcile import event_sort_key, rank_events
from mailtrail.scale.joins import join_skewed
from mailtrail.scale.sequences import (
    with_window_measures,
    detect_hot_keys,
    last_before,
    min_before,
    next_value,
    sum_before,
)

_MILESTONES = {
    "delayed_at": rules.DELAYED,
    "delivered_at": rules.DELIVERED,
    "opened_at": rules.OPENED,
    "clicked_at": rules.CLICKED,
    "bounced_at": rules.BOUNCED,
    "complained_at": rules.COMPLAINED,
}

# These statuses have the same priority, so they can overwrite each other repeatedly.
_TIED_PRIORITY_STATUSES = [rules.COMPLAINED, rules.BOUNCED]


def build_email_timeline(
    queue: DataFrame, events: DataFrame, opt_outs: DataFrame
) -> DataFrame:
    """Build a wide fact table of each outbound email's milestones, opens, clicks and opt-out time."""
    event_time = F.col("webhook_received_at")
    milestones = (
        select_timestamped_events(events, list(_MILESTONES.values()))
        .distinct()
        .groupBy("provider_email_id")
        .agg(
            *(
                F.min(F.when(has_status(s), event_time)).alias(name)
                for name, s in _MILESTONES.items()
            ),
            F.count_if(has_status(rules.OPENED)).alias("opens"),
            F.count_if(has_status(rules.CLICKED)).alias("clicks"),
        )
    )
    emails = join_skewed(
        with_opt_out_time(queue, opt_outs), milestones, "provider_email_id", "left"
    )
    count_cols = ["opens", "clicks"]
    return emails.select("id", *_MILESTONES, *count_cols, "unsubscribed_at").fillna(
        0, count_cols
    )


def build_status_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each email's best known status, for point-in-time lookups.

    Only the first stored event of each priority can change the status, except for statuses with
    tied priority. An email's repeated opens are therefore reduced to one row before sorting.
    """
    ranked = rank_events(events).filter(all_not_null("provider_email_id", "created_at"))
    has_tied_priority = has_status(_TIED_PRIORITY_STATUSES)
    candidate_changes = ranked.groupBy(
        "provider_email_id",
        "priority",
        F.when(has_tied_priority, F.col("created_at")).alias("rival_at"),
    ).agg(
        F.min("created_at").alias("valid_from"),
        F.max_by("status_id", event_sort_key()).alias("status_id"),
    )
    hot_keys = detect_hot_keys(ranked.filter(has_tied_priority), "provider_email_id")
    order_cols = ["valid_from", "priority"]
    with_prior_state = with_window_measures(
        candidate_changes,
        "provider_email_id",
        order_cols,
        hot_keys,
        best_before=min_before(F.col("priority")),
        rival_before=last_before(F.when(has_tied_priority, F.col("status_id"))),
    )
    is_noop = (F.col("priority") > F.col("best_before")) | (
        F.col("status_id") == F.col("rival_before")
    )
    intervals = with_window_measures(
        with_prior_state.filter(~holds(is_noop)),
        "provider_email_id",
        order_cols,
        hot_keys,
        earlier=sum_before(F.lit(1)),
        valid_to=next_value(F.col("valid_from")),
    )
    version = (F.col("earlier") + 1).cast("int").alias("version")
    return intervals.select(
        "provider_email_id", version, "status_id", "valid_from", "valid_to"
    )


def summarize_status_transitions(events: DataFrame) -> DataFrame:
    """Summarize each status transition's frequency, mean duration and out-of-order count."""
    complete_events = events.filter(all_not_null(*EVENT_KEY))
    transitions = with_window_measures(
        complete_events.groupBy(*EVENT_KEY).agg(F.min("created_at").alias("stored_at")),
        "provider_email_id",
        ["webhook_received_at", "status_id"],
        detect_hot_keys(events, "provider_email_id"),
        previous=last_before(F.struct("status_id", "webhook_received_at", "stored_at")),
    ).filter(all_not_null("previous"))
    duration = micros_between("previous.webhook_received_at", "webhook_received_at")
    return transitions.groupBy(
        F.col("previous.status_id").alias("from_status_id"),
        F.col("status_id").alias("to_status_id"),
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("provider_email_id").alias("emails"),
        mean_seconds(duration).alias("mean_seconds"),
        F.count_if(F.col("stored_at") < F.col("previous.stored_at")).alias(
            "out_of_order"
        ),
    )
