"""Data quality checks for cross-table consistency and the assumptions of the update jobs."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import (
    all_not_null,
    first_matching_label,
    holds,
    sum_or_zero,
    translate,
)
from mailtrail.functions.times import (
    HOUR,
    to_utc,
    timestamp_literal,
    micros_between,
    utc_day,
    micros_to_whole_units,
)
from mailtrail.operators.campaign import (
    has_expected_bonus_window,
    is_qualifying_campaign_email,
)
from mailtrail.operators.engagement import has_status
from mailtrail.operators.messages import messages_to_events, resolve_status_ids
from mailtrail.operators.reconcile import (
    apply_best_events,
    get_best_event_per_email,
    is_open,
    lookback_cutoff,
    open_emails,
    rank_events,
)
from mailtrail.operators.unsubscribe import get_distinct_message_ids
from mailtrail.operators.webhooks import strip_event_type_prefix
from mailtrail.scale.joins import flag_matches, join_skewed

_WAITING_STATUSES = [
    status for status in rules.OPEN_STATUSES if status != rules.DELIVERED
]


def frozen_statuses(queue: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """Find emails that reconciliation skips even though a higher-precedence event is logged."""
    reason = first_matching_label(
        {
            "final_status": has_status(rules.FINAL_STATUSES),
            "too_old": has_status(rules.OPEN_STATUSES) & ~holds(is_open(as_of)),
        }
    )
    skipped_emails = queue.withColumn("reason", reason).filter(all_not_null("reason"))
    best_events = get_best_event_per_email(rank_events(events)).select(
        "provider_email_id",
        "priority",
        F.col("status_id").alias("best_status_id"),
        F.col("webhook_received_at").alias("best_event_at"),
    )
    is_up_to_date = holds(translate("status_id", rules.PRIORITIES) <= F.col("priority"))
    stale_emails = join_skewed(skipped_emails, best_events, "provider_email_id").filter(
        ~is_up_to_date
    )
    return stale_emails.select(
        "id", "status_id", "reason", "best_status_id", "best_event_at"
    )


def expiring_changes(queue: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """Count pending status changes by email creation day. The oldest days expire first.

    Emails outside the lookback window are never reconciled. `lost_by_then` is the cumulative number
    of changes permanently lost if no run applies them before the window moves past that day.
    """
    best_events = get_best_event_per_email(rank_events(events))
    pending_changes = apply_best_events(
        open_emails(queue, as_of), best_events, as_of
    ).filter("changed")
    daily_counts = pending_changes.groupBy(
        utc_day("created_at").alias("created_day")
    ).agg(
        F.count("*").alias("changes"),
        F.count_if(has_status([rules.COMPLAINED, rules.BOUNCED])).alias(
            "bounces_and_complaints"
        ),
        F.count_if(is_qualifying_campaign_email()).alias("campaign_emails"),
    )
    return daily_counts.withColumn(
        "lost_by_then", F.sum("changes").over(Window.orderBy("created_day"))
    )


def orphan_events(events: DataFrame, queue: DataFrame) -> DataFrame:
    """Find provider ids that have events but no outbound email, and so cannot be reconciled."""
    status_ids = F.sort_array(F.collect_set("status_id")).cast("array<string>")
    event_stats = (
        events.filter(all_not_null("provider_email_id"))
        .groupBy("provider_email_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(has_status(list(rules.PRIORITIES))).alias("ranked_events"),
            F.array_join(status_ids, ",").alias("status_ids"),
            F.min("webhook_received_at").alias("first_event_at"),
            F.max("webhook_received_at").alias("last_event_at"),
        )
    )
    known_ids = queue.select("provider_email_id").distinct()
    return event_stats.join(known_ids, "provider_email_id", "left_anti")


def stuck_emails(
    queue: DataFrame, events: DataFrame, as_of: datetime, after_hours: int = 24
) -> DataFrame:
    """Find emails with no outcome after `after_hours`, and the stage at which each stalled."""
    created_at = F.col("created_at")
    waiting_emails = queue.filter(
        has_status(_WAITING_STATUSES)
        & (created_at <= timestamp_literal(to_utc(as_of) - after_hours * HOUR))
    )
    event_stats = events.groupBy("provider_email_id").agg(
        F.count_if(has_status(rules.OUTCOME_STATUSES)).alias("outcomes"),
        F.count_if(has_status(rules.DELAYED)).alias("delays"),
        F.max("webhook_received_at").alias("last_event_at"),
    )
    causes = {
        "never_sent": F.col("provider_email_id").isNull(),
        "no_events": F.col("delays").isNull(),
        "delayed": F.col("delays") > 0,
    }
    joined = join_skewed(waiting_emails, event_stats, "provider_email_id", "left")
    return joined.filter(~holds(F.col("outcomes") > 0)).select(
        "id",
        first_matching_label(causes, otherwise="no_outcome").alias("cause"),
        micros_to_whole_units(
            micros_between(created_at, timestamp_literal(as_of)), HOUR
        ).alias("age_hours"),
        "last_event_at",
        (created_at < lookback_cutoff(as_of)).alias("past_lookback"),
    )


def find_unmapped_event_types(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Find event types logged with a null status, and suggest one from the normalized name."""
    unmapped_types = (
        messages_to_events(messages, statuses)
        .filter(F.col("status_id").isNull())
        .groupBy("event_type")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("provider_email_id").alias("emails"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    normalized = unmapped_types.withColumn(
        "tidied", strip_event_type_prefix(F.lower(F.trim("event_type")))
    )
    return resolve_status_ids(
        normalized, statuses, "tidied", into="suggested_status_id"
    ).drop("tidied")


def build_integrity_report(
    queue: DataFrame,
    events: DataFrame,
    members: DataFrame,
    opt_outs: DataFrame,
    statuses: DataFrame,
) -> DataFrame:
    """Count rows that violate the constraints the update jobs assume but do not enforce."""
    event_time = F.col("webhook_received_at")
    flagged_opt_outs = opt_outs.select(F.lower("message_id").alias("link")).join(
        get_distinct_message_ids(queue, "link").withColumn("known", F.lit(True)),
        "link",
        "left",
    )
    checks = [
        _count_violations(
            _flag_known_status(queue, statuses),
            queue_null_user=F.col("user_id").isNull(),
            queue_unknown_status=~F.col("known"),
        ),
        _check_uniqueness(
            queue, "queue_shared_provider_id", F.col("provider_email_id")
        ),
        _check_uniqueness(queue, "queue_shared_message_id", F.lower("message_id")),
        _count_violations(
            _flag_known_status(events, statuses),
            events_incomplete=~all_not_null(
                "provider_email_id", "webhook_received_at", "created_at"
            ),
            events_unknown_status=~F.col("known"),
            events_from_future=event_time > F.col("created_at"),
        ),
        _check_uniqueness(members, "members_shared_user", F.col("user_id")),
        _count_violations(
            members,
            members_bad_window=all_not_null("email_sent_at")
            & ~has_expected_bonus_window(),
        ),
        _count_violations(
            flagged_opt_outs, opt_outs_unknown_message=F.col("known").isNull()
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def _flag_known_status(rows: DataFrame, statuses: DataFrame) -> DataFrame:
    return flag_matches(
        rows, statuses.select(F.col("id").alias("status_id")), "status_id", "known"
    )


def _count_violations(
    rows: DataFrame, weight: Column | None = None, **conditions: Column
) -> DataFrame:
    weight = F.lit(1) if weight is None else weight
    counts = rows.agg(
        sum_or_zero(weight).alias("rows_checked"),
        *(
            sum_or_zero(F.when(is_violation, weight)).alias(name)
            for name, is_violation in conditions.items()
        ),
    )
    unpivoted = counts.unpivot(
        "rows_checked", list(conditions), "check_name", "violations"
    )
    return unpivoted.select("check_name", "rows_checked", "violations")


def _check_uniqueness(rows: DataFrame, check_name: str, value: Column) -> DataFrame:
    value_counts = rows.groupBy(value.alias("value")).count()
    return _count_violations(
        value_counts,
        F.col("count"),
        **{check_name: all_not_null("value") & (F.col("count") > 1)},
    )
