"""Reports on the status, reach and impact of the reactivation campaign."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import (
    all_not_null,
    first_matching_label,
    explode_rows,
    sum_or_zero,
)
from mailtrail.functions.times import (
    DAY,
    MICROSECOND,
    shift_timestamp,
    utc_day,
    utc_month,
    fill_missing_days,
)
from mailtrail.operators.campaign import (
    has_expected_bonus_window,
    filter_non_campaign_emails,
    is_qualifying_campaign_email,
)
from mailtrail.operators.engagement import (
    has_status,
    get_last_engagements,
    filter_sent_emails,
    select_timestamped_events,
    with_event_flags,
)
from mailtrail.scale.joins import join_skewed
from mailtrail.scale.sequences import (
    with_window_measures,
    detect_hot_keys,
    last_before,
    sum_before,
)
from mailtrail.sources.folders import materialize

# Maximum number of recipients for which an email's events are replicated per recipient.
_MAX_WINDOW_COPIES = 8


def audit_bonus_windows(members: DataFrame, queue: DataFrame) -> DataFrame:
    """Report why each member has no bonus window, or whether the stored one meets the rules."""
    email_counts = (
        queue.filter(F.col("category_id") == rules.CAMPAIGN_CATEGORY)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("campaign_emails"),
            F.count_if(is_qualifying_campaign_email()).alias("qualifying_emails"),
            F.count_distinct(
                F.when(is_qualifying_campaign_email(), F.col("last_email_sent_at"))
            ).alias("send_times"),
        )
    )
    count_cols = ["campaign_emails", "qualifying_emails", "send_times"]
    no_emails, no_qualifying_emails, no_send_time = (
        F.col(name) == 0 for name in count_cols
    )
    sent_at_is_null = F.col("email_sent_at").isNull()
    state_conditions = {
        "no_user": F.col("user_id").isNull(),
        "not_mailed": sent_at_is_null & no_emails,
        "not_delivered": sent_at_is_null & no_qualifying_emails,
        "no_send_time": sent_at_is_null & no_send_time,
        "ready": sent_at_is_null,
        "unsupported": no_qualifying_emails,
        "bad_window": ~has_expected_bonus_window(),
    }
    joined = join_skewed(members, email_counts, "user_id", "left").fillna(0, count_cols)
    return joined.select(
        "id",
        first_matching_label(state_conditions, "stamped").alias("state"),
        *count_cols,
    )


def count_bonus_window_engagements(
    members: DataFrame, queue: DataFrame, events: DataFrame
) -> DataFrame:
    """Count each member's opens and clicks within their bonus window.

    Window bounds are unioned with the user's engagements and sorted by descending time. Each count
    is the difference between the running totals at the two bounds, which avoids a range join.
    """
    timeline = materialize(
        _union_window_bounds_and_engagements(members, queue, events), "window-timeline"
    )
    # Engagements have a null id and nulls sort first, so one on a bound counts as at or after it.
    is_bound = all_not_null("id")
    totals_at_bounds = with_window_measures(
        timeline.withColumn("age", -F.unix_micros("at")),
        "lane",
        ["age", "id", "sign", "provider_email_id", "status_id"],
        detect_hot_keys(timeline, "lane"),
        opens=sum_before(has_status(rules.OPENED).cast("int")),
        clicks=sum_before(has_status(rules.CLICKED).cast("int")),
        next_at=last_before(F.when(~is_bound, F.col("at"))),
    ).filter(is_bound)
    opens, clicks = (F.sum(F.col(name) * F.col("sign")) for name in ("opens", "clicks"))
    return totals_at_bounds.groupBy("id", "user_id").agg(
        opens.alias("opens"),
        clicks.alias("clicks"),
        F.when(opens + clicks > 0, F.min("next_at")).alias("first_engaged_at"),
    )


def _union_window_bounds_and_engagements(
    members: DataFrame, queue: DataFrame, events: DataFrame
) -> DataFrame:
    """Union bonus window bounds with engagements, adding the partition key `lane`.

    Rows are normally partitioned by user. An email with many recipients gets its own partition,
    which also receives their window bounds, so its events are not replicated per recipient.
    """
    email_key = "provider_email_id"
    windows = members.filter(
        all_not_null("user_id", "bonus_start_at", "bonus_expires_at")
    )
    users = windows.select("user_id").distinct()
    emails = join_skewed(filter_sent_emails(queue), users, "user_id", "left_semi")
    recipients = emails.select(email_key, "user_id").distinct()
    high_fanout_emails = (
        recipients.groupBy(email_key)
        .count()
        .filter(F.col("count") > _MAX_WINDOW_COPIES)
    )
    user_partition = F.concat(F.lit("user "), "user_id")
    email_partition = F.concat(F.lit("email "), email_key)
    partition_keys = join_skewed(
        recipients, high_fanout_emails, email_key, "left"
    ).withColumn(
        "lane", F.when(all_not_null("count"), email_partition).otherwise(user_partition)
    )
    partition_keys = materialize(partition_keys, "lanes")

    start = F.col("bonus_start_at")
    bound_rows = explode_rows(
        ["at", "sign"], (start, 1), (F.greatest(start, "bonus_expires_at"), -1)
    )
    keyed_windows = join_skewed(
        windows, partition_keys.select("user_id", "lane").distinct(), "user_id", "left"
    )
    bounds = keyed_windows.select(
        "id", "user_id", F.coalesce("lane", user_partition).alias("lane"), bound_rows
    )
    engagement_events = select_timestamped_events(events, rules.ENGAGED_STATUSES)
    engagements = join_skewed(
        engagement_events,
        partition_keys.select(email_key, "lane").distinct(),
        email_key,
    ).distinct()
    engagements = engagements.withColumnRenamed("webhook_received_at", "at")
    return bounds.unionByName(engagements, allowMissingColumns=True)


def count_active_bonus_windows(members: DataFrame) -> DataFrame:
    """Count the active bonus windows and their users per day.

    Each bonus window explodes into three rows regardless of its length, and rows are aggregated
    by day before the running totals are computed.
    """
    windows = members.filter(F.col("bonus_start_at") < F.col("bonus_expires_at"))
    first_day = utc_day("bonus_start_at")
    last_day = utc_day(shift_timestamp("bonus_expires_at", -MICROSECOND))
    delta_rows = explode_rows(
        ["day", "change", "starting", "ending"],
        (first_day, 1, 1, 0),
        (last_day, 0, 0, 1),
        (F.date_add(last_day, 1), -1, 0, 0),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("change", "starting", "ending")]
    per_user = (
        windows.select("user_id", delta_rows).groupBy("user_id", "day").agg(*sum_exprs)
    )

    active_count = F.sum("change").over(Window.partitionBy("user_id").orderBy("day"))
    user_delta = (active_count > 0).cast("int") - (
        active_count - F.col("change") > 0
    ).cast("int")
    daily = (
        per_user.withColumn(
            "users", F.when(all_not_null("user_id"), user_delta).otherwise(0)
        )
        .groupBy("day")
        .agg(*sum_exprs, F.sum("users").alias("users"))
    )
    day_window = Window.orderBy("day")
    running_totals = fill_missing_days(daily).select(
        "day",
        F.sum("change").over(day_window).alias("active_windows"),
        F.sum("users").over(day_window).alias("active_users"),
        "starting",
        "ending",
        F.lead("day").over(day_window).alias("next_day"),
    )
    return running_totals.filter(all_not_null("next_day")).drop("next_day")


def before_and_after(
    members: DataFrame, queue: DataFrame, events: DataFrame, days: int = 30
) -> DataFrame:
    """Compare non-campaign engagement before and after the campaign email, by monthly cohort."""
    treated_users = (
        members.filter(all_not_null("user_id", "email_sent_at"))
        .groupBy("user_id")
        .agg(F.min("email_sent_at").alias("treated_at"))
    )
    created_at = F.col("created_at")
    start = shift_timestamp("treated_at", -days * DAY)
    end = shift_timestamp("treated_at", days * DAY)
    emails = join_skewed(filter_non_campaign_emails(queue), treated_users, "user_id")
    emails_in_range = emails.filter((created_at >= start) & (created_at < end))
    is_before = created_at < F.col("treated_at")
    is_engaged = F.col("engaged")
    count_conditions = {
        "emails_before": is_before,
        "engaged_before": is_before & is_engaged,
        "emails_after": ~is_before,
        "engaged_after": ~is_before & is_engaged,
    }
    per_user = (
        with_event_flags(emails_in_range, events, engaged=rules.ENGAGED_STATUSES)
        .groupBy("user_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    is_reactivated = (F.col("engaged_after") > 0) & (F.col("engaged_before") == 0)
    cohorts = (
        treated_users.join(per_user, "user_id", "left")
        .groupBy(utc_month("treated_at").alias("cohort_month"))
        .agg(
            F.count("*").alias("users"),
            *(sum_or_zero(name).alias(name) for name in count_conditions),
            F.count_if(is_reactivated).alias("reactivated"),
        )
    )
    periods = ("before", "after")
    return cohorts.withColumns(
        {
            f"rate_{period}": F.try_divide(f"engaged_{period}", f"emails_{period}")
            for period in periods
        }
    )


def sample_holdout_group(
    members: DataFrame,
    queue: DataFrame,
    events: DataFrame,
    percent: int = 10,
    salt: str = "holdout:",
) -> DataFrame:
    """Sample a deterministic holdout of members with no send time, stratified by past engagement."""
    population = (
        members.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(F.count("email_sent_at").alias("stamps"))
        .filter(F.col("stamps") == 0)
    )
    engaged_users = (
        join_skewed(queue, get_last_engagements(events), "provider_email_id")
        .groupBy("user_id")
        .agg(F.bool_or("was_clicked").alias("clicked"))
    )
    stratum_conditions = {
        "clicked": F.col("clicked"),
        "opened": all_not_null("clicked"),
    }
    users = population.join(engaged_users, "user_id", "left").select(
        "user_id",
        first_matching_label(stratum_conditions, otherwise="silent").alias("stratum"),
        F.sha2(F.concat(F.lit(salt), "user_id"), 256).alias("draw"),
    )
    users = materialize(users, "holdout-population")
    stratum_sizes = users.groupBy("stratum").agg(F.count("*").alias("stratum_users"))
    hot_keys = detect_hot_keys(users, "stratum")
    ranked = with_window_measures(
        users, "stratum", ["draw"], hot_keys, ahead=sum_before(F.lit(1))
    )
    # There are only three strata, so their sizes are safe to broadcast.
    sampled = ranked.join(F.broadcast(stratum_sizes), "stratum").filter(
        F.col("ahead") * 100 < F.col("stratum_users") * percent
    )
    return sampled.select("user_id", "stratum", "stratum_users")
