"""Assign send times and bonus windows to members of the reactivation campaign."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import (
    all_not_null,
    holds,
    preserve_stored_values,
    update_where,
)
from mailtrail.functions.times import DAY, to_utc, timestamp_literal, shift_timestamp
from mailtrail.operators.engagement import (
    get_last_engagements,
    filter_sent_emails,
    with_opt_out_time,
)
from mailtrail.scale.joins import join_skewed
from mailtrail.scale.sequences import with_row_numbers


def is_qualifying_campaign_email(category_id: int = rules.CAMPAIGN_CATEGORY) -> Column:
    """Check whether a queue row is a campaign email with an outcome. Bounces count; delays don't."""
    return (F.col("category_id") == category_id) & F.col("status_id").isin(
        rules.OUTCOME_STATUSES
    )


def filter_non_campaign_emails(queue: DataFrame) -> DataFrame:
    """Return sent emails outside the campaign, including those with a null category."""
    return filter_sent_emails(queue).filter(
        ~F.col("category_id").eqNullSafe(rules.CAMPAIGN_CATEGORY)
    )


def get_first_campaign_sends(
    queue: DataFrame, category_id: int = rules.CAMPAIGN_CATEGORY
) -> DataFrame:
    """Return the earliest `sent_at` for each user with a qualifying email, or null if unknown."""
    qualifying_emails = queue.filter(
        is_qualifying_campaign_email(category_id) & all_not_null("user_id")
    )
    return qualifying_emails.groupBy("user_id").agg(
        F.min("last_email_sent_at").alias("sent_at")
    )


def apply_bonus_windows(
    members: DataFrame,
    sends: DataFrame,
    as_of: datetime,
    length: timedelta = rules.BONUS_LENGTH,
) -> DataFrame:
    """Return all members, setting the bonus window and `changed` where a send is not yet recorded.

    A send with a null timestamp writes three nulls, so that row matches again on every run.
    """
    joined = join_skewed(
        members, sends.withColumn("was_sent", F.lit(True)), "user_id", "left"
    )
    updates = {
        "email_sent_at": F.col("sent_at"),
        "bonus_start_at": F.col("sent_at"),
        "bonus_expires_at": shift_timestamp("sent_at", length),
        "updated_at": timestamp_literal(as_of),
    }
    needs_update = F.col("was_sent") & F.col("email_sent_at").isNull()
    return update_where(joined, needs_update, updates).select(
        *members.columns, "changed"
    )


def merge_existing_bonus_windows(members: DataFrame, stamped: DataFrame) -> DataFrame:
    """Return current members, keeping values from earlier runs where `email_sent_at` is null."""
    has_stored_update = F.col("stored.email_sent_at").isNotNull() | (
        F.col("stored.updated_at") > F.col("updated_at")
    )
    preserved_columns = (
        "email_sent_at",
        "bonus_start_at",
        "bonus_expires_at",
        "updated_at",
    )
    is_stale = F.col("email_sent_at").isNull() & has_stored_update
    return preserve_stored_values(
        members, stamped, ["id", "user_id"], preserved_columns, is_stale
    )


def has_expected_bonus_window() -> Column:
    """Check whether a member's stored bonus window matches the one derived from its send time."""
    return holds(
        (F.col("bonus_start_at") == F.col("email_sent_at"))
        & (
            F.col("bonus_expires_at")
            == shift_timestamp("email_sent_at", rules.BONUS_LENGTH)
        )
    )


def users_at_risk(
    queue: DataFrame,
    events: DataFrame,
    members: DataFrame,
    opt_outs: DataFrame,
    as_of: datetime,
    inactive_days: int = 90,
    min_ignored_emails: int = 2,
) -> DataFrame:
    """Find previously engaged users who now ignore their emails, excluding members and opt-outs."""
    emails = queue.filter(all_not_null("user_id"))
    opted_out = with_opt_out_time(emails, opt_outs).filter(
        all_not_null("unsubscribed_at")
    )
    excluded_users = (
        members.select("user_id").union(opted_out.select("user_id")).distinct()
    )
    inactive_users = (
        join_skewed(emails, get_last_engagements(events), "provider_email_id")
        .groupBy("user_id")
        .agg(F.max("last_engaged_at").alias("last_engaged_at"))
        .filter(
            F.col("last_engaged_at")
            < timestamp_literal(to_utc(as_of) - inactive_days * DAY)
        )
        .join(excluded_users, "user_id", "left_anti")
    )
    return (
        join_skewed(
            emails.filter(all_not_null("provider_email_id")), inactive_users, "user_id"
        )
        .filter(F.col("created_at") > F.col("last_engaged_at"))
        .groupBy("user_id", "last_engaged_at")
        .agg(F.count("*").alias("ignored_emails"))
        .filter(F.col("ignored_emails") >= min_ignored_emails)
    )


def build_new_members(
    users: DataFrame, members: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a member row with no bonus window per user, with ids following the current maximum."""
    max_id = members.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    null_timestamp = F.lit(None).cast("timestamp")
    return with_row_numbers(users.select("user_id"), ["user_id"], "number").select(
        (max_id + F.col("number")).alias("id"),
        "user_id",
        null_timestamp.alias("email_sent_at"),
        null_timestamp.alias("bonus_start_at"),
        null_timestamp.alias("bonus_expires_at"),
        timestamp_literal(as_of).alias("updated_at"),
    )
