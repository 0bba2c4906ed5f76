"""Reports on delivery outcomes, latency and sender reputation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import all_not_null, first_matching_label, translate
from mailtrail.functions.times import (
    mean_seconds,
    micros_between,
    micros_to_seconds,
    utc_day,
    utc_month,
    utc_week,
    fill_missing_days,
)
from mailtrail.operators.engagement import (
    has_status,
    filter_sent_emails,
    select_timestamped_events,
    with_event_flags,
    with_opt_out_time,
)
from mailtrail.scale.joins import join_skewed
from mailtrail.scale.sequences import (
    with_window_measures,
    exact_percentiles,
    detect_hot_keys,
    last_before,
    next_value,
    sum_before,
)
from mailtrail.sources.folders import materialize

_FUNNEL_STEPS = {
    "delivered": [rules.DELIVERED, *rules.ENGAGED_STATUSES],
    "opened": rules.ENGAGED_STATUSES,
    "clicked": [rules.CLICKED],
    "bounced": [rules.BOUNCED],
}
_FUNNEL_LEVELS = {0: "month_category", 1: "month", 2: "category", 3: "total"}
_LATENCY_STAGES = {
    "delivered": rules.DELIVERED,
    "opened": rules.OPENED,
    "clicked": rules.CLICKED,
}


def build_delivery_funnel(
    queue: DataFrame, events: DataFrame, opt_outs: DataFrame
) -> DataFrame:
    """Count emails at each funnel step by month and category, with all subtotals."""
    emails = with_opt_out_time(filter_sent_emails(queue), opt_outs)
    emails = with_event_flags(emails, events, **_FUNNEL_STEPS)
    # The cube expands each input row four times, so pre-aggregate to the finest grain first.
    pre_aggregated = emails.groupBy(
        utc_month("created_at").alias("month"), "category_id"
    ).agg(
        F.count("*").alias("sent"),
        *(F.count_if(step).alias(step) for step in _FUNNEL_STEPS),
        F.count("unsubscribed_at").alias("unsubscribed"),
    )
    count_cols = ["sent", *_FUNNEL_STEPS, "unsubscribed"]
    totals = pre_aggregated.cube("month", "category_id").agg(
        F.grouping_id().alias("level"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    return totals.select(
        translate("level", _FUNNEL_LEVELS).alias("level"),
        "month",
        "category_id",
        *count_cols,
        F.try_divide("opened", "delivered").alias("open_rate"),
        F.try_divide("clicked", "delivered").alias("click_rate"),
    )


def compute_sender_reputation(queue: DataFrame, events: DataFrame) -> DataFrame:
    """Compute daily bounce and complaint counts and the 7-day rates mailbox providers monitor."""
    emails = with_event_flags(
        filter_sent_emails(queue, "created_at"),
        events,
        bounced=[rules.BOUNCED],
        complained=[rules.COMPLAINED],
    )
    daily = emails.groupBy(utc_day("created_at").alias("day")).agg(
        F.count("*").alias("sent"),
        F.count_if("bounced").alias("bounced"),
        F.count_if("complained").alias("complained"),
    )
    # The input has one row per day, so the unpartitioned window stays small at any volume.
    window_7d = Window.orderBy("day").rowsBetween(-6, 0)
    sent_7d, bounced_7d, complained_7d = (
        F.sum(name).over(window_7d) for name in ("sent", "bounced", "complained")
    )
    return fill_missing_days(daily).withColumns(
        {
            "sent_7d": sent_7d,
            "bounce_rate_7d": F.try_divide(bounced_7d, sent_7d),
            "complaint_rate_7d": F.try_divide(complained_7d, sent_7d),
        }
    )


def latency_percentiles(queue: DataFrame, events: DataFrame) -> DataFrame:
    """Compute exact latency percentiles from creation to delivery, first open and first click.

    Events before an email's creation are ignored, and re-queued rows share their events. This
    needs a forward as-of join: emails are unioned with events, sorted by descending time, and
    matched to the nearest event of each stage.
    """
    emails = filter_sent_emails(queue, "created_at").select(
        "provider_email_id", "id", "category_id", F.col("created_at").alias("at")
    )
    stage_events = select_timestamped_events(events, list(_LATENCY_STAGES.values()))
    distinct_events = stage_events.distinct().withColumnRenamed(
        "webhook_received_at", "at"
    )
    timeline = emails.unionByName(distinct_events, allowMissingColumns=True)
    email_ids = emails.select("provider_email_id").union(
        stage_events.select("provider_email_id")
    )
    stage_measures = {
        stage: last_before(F.when(has_status(status), F.col("at")))
        for stage, status in _LATENCY_STAGES.items()
    }
    # Events have a null id and nulls sort first, so one at exactly the creation time is included.
    stage_times = with_window_measures(
        timeline.withColumn("age", -F.unix_micros("at")),
        "provider_email_id",
        ["age", "id", "status_id"],
        detect_hot_keys(email_ids, "provider_email_id"),
        **stage_measures,
    )
    latencies = (
        stage_times.filter(all_not_null("id"))
        .unpivot(["category_id", "at"], list(_LATENCY_STAGES), "stage", "reached_at")
        .filter(all_not_null("reached_at"))
        .select(
            "category_id", "stage", micros_between("at", "reached_at").alias("latency")
        )
    )
    percentiles = (50, 90, 99)
    return exact_percentiles(
        latencies, ["category_id", "stage"], "latency", percentiles
    ).select(
        "category_id",
        "stage",
        F.col("rows").alias("emails"),
        *(
            micros_to_seconds(F.col(f"p{percentile}")).alias(f"p{percentile}_seconds")
            for percentile in percentiles
        ),
    )


def summarize_delay_outcomes(events: DataFrame) -> DataFrame:
    """Summarize the outcomes and resolution times of delayed emails by week."""
    event_time = F.col("webhook_received_at")
    delays = (
        select_timestamped_events(events, rules.DELAYED)
        .groupBy("provider_email_id")
        .agg(
            F.min(event_time).alias("delayed_at"),
            F.count_distinct(event_time).alias("notices"),
        )
    )
    delays = materialize(delays, "delays")
    resolution_events = select_timestamped_events(
        events, [rules.DELIVERED, rules.BOUNCED]
    )
    resolutions = (
        join_skewed(resolution_events, delays, "provider_email_id")
        .filter(event_time >= F.col("delayed_at"))
        .groupBy("provider_email_id")
        .agg(
            F.min(event_time).alias("resolved_at"),
            F.min(F.when(has_status(rules.BOUNCED), event_time)).alias("bounced_at"),
        )
    )
    resolved_at = F.col("resolved_at")
    outcome_conditions = {
        "unresolved": resolved_at.isNull(),
        "bounced": resolved_at == F.col("bounced_at"),
    }
    duration = micros_between("delayed_at", resolved_at)
    return (
        delays.join(resolutions, "provider_email_id", "left")
        .groupBy(
            utc_week("delayed_at").alias("week"),
            first_matching_label(outcome_conditions, otherwise="delivered").alias(
                "outcome"
            ),
        )
        .agg(
            F.count("*").alias("emails"),
            F.sum("notices").alias("delay_notices"),
            mean_seconds(duration).alias("mean_seconds"),
            micros_to_seconds(F.max(duration)).alias("max_seconds"),
        )
    )


def bounce_streaks(
    queue: DataFrame, events: DataFrame, least_bounces: int = 2
) -> DataFrame:
    """Find consecutive bounces per user, to distinguish permanent from transient failures."""
    is_bounced = F.col("bounced")
    emails = with_event_flags(
        filter_sent_emails(queue, "user_id", "created_at"),
        events,
        bounced=[rules.BOUNCED],
        arrived=_FUNNEL_STEPS["delivered"],
    ).filter(is_bounced | F.col("arrived"))
    # Gaps and islands: bounces with the same number of prior deliveries form one streak.
    ordered = with_window_measures(
        emails.select("user_id", "id", "created_at", "bounced"),
        "user_id",
        ["created_at", "id"],
        detect_hot_keys(queue, "user_id"),
        store_first=True,
        arrivals=sum_before((~is_bounced).cast("int")),
        next_id=next_value(F.col("id")),
    )
    streaks = (
        ordered.filter(is_bounced)
        .groupBy("user_id", "arrivals")
        .agg(
            F.min_by("id", F.struct("created_at", "id")).alias("first_id"),
            F.count("*").alias("bounces"),
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.bool_or(F.col("next_id").isNull()).alias("ongoing"),
        )
    )
    return streaks.filter(F.col("bounces") >= least_bounces).drop("arrivals")
