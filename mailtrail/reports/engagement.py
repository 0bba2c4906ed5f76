"""Reports on user engagement with email."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import all_not_null, sum_or_zero
from mailtrail.functions.times import (
    DAY,
    HOUR,
    SECOND,
    timestamp_literal,
    micros_between,
    utc_hour,
    utc_month,
    micros_to_whole_units,
)
from mailtrail.operators.engagement import (
    has_status,
    get_last_engagements,
    filter_sent_emails,
    select_timestamped_events,
    with_event_flags,
    with_opt_out_time,
    with_recipients,
)
from mailtrail.scale.joins import join_skewed
from mailtrail.scale.sequences import count_in_time_range, detect_hot_keys
from mailtrail.sources.folders import materialize


def user_profiles(queue: DataFrame, events: DataFrame) -> DataFrame:
    """Return each user's email volume, engagement, recency, favourite category and decile."""
    emails = join_skewed(
        filter_sent_emails(queue, "user_id"),
        get_last_engagements(events),
        "provider_email_id",
        "left",
    )
    per_category = emails.groupBy("user_id", "category_id").agg(
        F.count("*").alias("emails"),
        F.count("was_clicked").alias("engaged"),
        F.count_if("was_clicked").alias("clicked"),
        F.max("last_engaged_at").alias("last_engaged_at"),
    )
    is_engaged_category = all_not_null("category_id") & (F.col("engaged") > 0)
    category_sort_key = F.when(
        is_engaged_category, F.struct(-F.col("engaged"), "category_id")
    )
    profiles = per_category.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in ("emails", "engaged", "clicked")),
        F.max("last_engaged_at").alias("last_engaged_at"),
        F.min_by("category_id", category_sort_key).alias("favourite_category_id"),
    )
    profiles = materialize(profiles, "profiles")

    # With n emails there are at most sqrt(2n) + 1 distinct counts: few enough to rank in one task
    # and to broadcast, even for a trillion emails.
    user_count = F.col("count")
    users_below = F.sum(user_count).over(Window.orderBy("engaged")) - user_count
    decile_index = F.call_function(
        "div", users_below * 10, F.sum(user_count).over(Window.partitionBy())
    )
    histogram = profiles.groupBy("engaged").count()
    deciles = histogram.select(
        "engaged", (decile_index + 1).cast("int").alias("decile")
    )
    return profiles.join(F.broadcast(deciles), "engaged").select(
        *profiles.columns, "decile"
    )


def compute_cohort_retention(queue: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort of new users that engages in each later month."""
    emails = filter_sent_emails(queue, "user_id", "created_at")
    users = emails.groupBy("user_id").agg(
        utc_month(F.min("created_at")).alias("cohort_month"),
        F.max("created_at").alias("last_at"),
    )
    cohorts = users.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_users"), F.max("last_at").alias("last_at")
    )
    last_month = utc_month(F.max("last_at").over(Window.partitionBy()))
    month_spine = cohorts.withColumn(
        "months", _months_since_cohort_start(last_month)
    ).select(
        "cohort_month",
        F.explode(F.sequence(F.lit(0), "months")).alias("month_offset"),
        "cohort_users",
    )
    email_months = select_timestamped_events(events, rules.ENGAGED_STATUSES).select(
        "provider_email_id", utc_month("webhook_received_at").alias("month")
    )
    user_months = with_recipients(email_months.distinct(), emails).select(
        "user_id", "month"
    )
    active_counts = (
        user_months.distinct()
        .join(users, "user_id")
        .groupBy(
            "cohort_month",
            _months_since_cohort_start(F.col("month")).alias("month_offset"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    filled = month_spine.join(
        active_counts, ["cohort_month", "month_offset"], "left"
    ).fillna({"active_users": 0})
    return filled.withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def compute_send_fatigue(
    queue: DataFrame,
    events: DataFrame,
    opt_outs: DataFrame,
    days: int = 7,
    top_pressure: int = 10,
) -> DataFrame:
    """Aggregate engagement, complaints and opt-outs by the user's email count in the prior `days`."""
    emails = with_event_flags(
        with_opt_out_time(filter_sent_emails(queue, "user_id", "created_at"), opt_outs),
        events,
        engaged=rules.ENGAGED_STATUSES,
        complained=[rules.COMPLAINED],
    )
    sends = emails.groupBy("user_id", "created_at").agg(
        F.count("*").alias("emails"),
        F.count_if("engaged").alias("engaged"),
        F.count_if("complained").alias("complained"),
        F.count("unsubscribed_at").alias("unsubscribed"),
    )
    time_range = (-days * DAY, timedelta(0))
    hot_keys = detect_hot_keys(queue, "user_id")
    rolling_counts = count_in_time_range(
        sends, "user_id", "created_at", "emails", time_range, hot_keys, store_first=True
    )
    pressure = F.least("nearby", F.lit(top_pressure)).cast("int").alias("pressure")
    totals = rolling_counts.groupBy(pressure).agg(
        *(
            F.sum(name).alias(name)
            for name in ("emails", "engaged", "complained", "unsubscribed")
        )
    )
    return totals.withColumns(
        {
            "engagement_rate": F.col("engaged") / F.col("emails"),
            "unsubscribe_rate": F.col("unsubscribed") / F.col("emails"),
        }
    )


def open_bursts(
    events: DataFrame, within_seconds: int = 60, least_peak: int = 5
) -> DataFrame:
    """Find emails with bursts of opens and clicks typical of automated security scanners."""
    key_col = "provider_email_id"
    time_col = "webhook_received_at"
    engagement_events = select_timestamped_events(events, rules.ENGAGED_STATUSES)
    opened, clicked = (
        F.max(has_status(s).cast("int")) for s in (rules.OPENED, rules.CLICKED)
    )
    per_timestamp = engagement_events.groupBy(key_col, time_col).agg(
        (opened + clicked).alias("engagements"), clicked.alias("clicks")
    )
    time_range = (timedelta(0), within_seconds * SECOND)
    rolling_counts = count_in_time_range(
        per_timestamp,
        key_col,
        time_col,
        "engagements",
        time_range,
        detect_hot_keys(engagement_events, key_col),
    )
    emails = rolling_counts.groupBy(key_col).agg(
        F.max("nearby").alias("peak"),
        F.min_by(time_col, F.struct(-F.col("nearby"), time_col)).alias("peak_start"),
        F.sum("engagements").alias("engagements"),
        F.sum("clicks").alias("clicks"),
    )
    return emails.filter(F.col("peak") >= least_peak)


def compute_best_send_hours(
    queue: DataFrame, events: DataFrame, least_reads: int = 3
) -> DataFrame:
    """Return each user's most frequent UTC hour of first open, falling back to the global mode."""
    first_opens = (
        select_timestamped_events(events, rules.ENGAGED_STATUSES)
        .groupBy("provider_email_id")
        .agg(utc_hour(F.min("webhook_received_at")).alias("hour"))
    )
    emails = (
        queue.filter(all_not_null("user_id"))
        .select("user_id", "provider_email_id")
        .distinct()
    )
    hourly_counts = (
        join_skewed(emails, first_opens, "provider_email_id", "left")
        .groupBy("user_id", "hour")
        .agg(F.count("hour").alias("reads"))
    )
    hourly_counts = materialize(hourly_counts, "reading-hours")
    peak_hour = F.min_by("hour", F.struct(-F.col("reads"), "hour"))
    global_peak_hour = (
        hourly_counts.groupBy("hour")
        .agg(F.sum("reads").alias("reads"))
        .agg(peak_hour)
        .scalar()
    )
    users = hourly_counts.groupBy("user_id").agg(
        sum_or_zero("reads").alias("read_emails"), peak_hour.alias("own")
    )
    has_enough_reads = F.col("read_emails") >= least_reads
    return users.select(
        "user_id",
        "read_emails",
        F.when(has_enough_reads, F.col("own"))
        .otherwise(global_peak_hour)
        .alias("send_hour"),
        F.when(has_enough_reads, "user").otherwise("overall").alias("basis"),
    )


def estimate_time_to_open(
    queue: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Estimate Kaplan-Meier survival curves per category for the time from delivery to first open."""
    event_time = F.col("webhook_received_at")
    past_events = events.filter(event_time < timestamp_literal(as_of))
    deliveries = (
        select_timestamped_events(past_events, rules.DELIVERED)
        .groupBy("provider_email_id")
        .agg(F.min(event_time).alias("start"))
    )
    first_opens = (
        join_skewed(
            select_timestamped_events(past_events, rules.ENGAGED_STATUSES),
            deliveries,
            "provider_email_id",
        )
        .filter(event_time >= F.col("start"))
        .groupBy("provider_email_id")
        .agg(F.min(event_time).alias("opened_at"))
    )
    observations = deliveries.join(first_opens, "provider_email_id", "left")
    hours = micros_to_whole_units(
        micros_between("start", F.coalesce("opened_at", timestamp_literal(as_of))), HOUR
    )
    durations = (
        join_skewed(
            filter_sent_emails(queue, "category_id"), observations, "provider_email_id"
        )
        .groupBy("category_id", hours.alias("hours"))
        .agg(F.count("*").alias("ended"), F.count("opened_at").alias("opened"))
    )
    # Each category partition now has at most one row per hour of history, regardless of volume.
    category_window = Window.partitionBy("category_id")
    at_risk = (
        F.sum("ended").over(category_window.orderBy(F.desc("hours"))).alias("at_risk")
    )
    risk_table = durations.select("category_id", "hours", at_risk, "opened").filter(
        F.col("opened") > 0
    )
    conditional_survival = 1 - F.col("opened") / F.col("at_risk")
    return risk_table.withColumn(
        "survival",
        F.product(conditional_survival).over(category_window.orderBy("hours")),
    )


def _months_since_cohort_start(month: Column) -> Column:
    return F.months_between(month, "cohort_month").cast("int")
