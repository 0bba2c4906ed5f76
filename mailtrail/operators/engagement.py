"""Email and user engagement transformations shared by the reports and models.

The event log is always aggregated per email before it is joined to the queue. Duplicate events
therefore cannot inflate counts, and an email with millions of events is a single row in the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import all_not_null
from mailtrail.operators.messages import EVENT_KEY
from mailtrail.scale.joins import join_skewed


def has_status(statuses: int | Sequence[int]) -> Column:
    return F.col("status_id").isin(statuses)


def filter_sent_emails(queue: DataFrame, *required_columns: str) -> DataFrame:
    """Return queue rows that reached the provider and are non-null in all `required_columns`."""
    return queue.filter(all_not_null("provider_email_id", *required_columns))


def filter_events_by_status(
    events: DataFrame, statuses: int | Sequence[int]
) -> DataFrame:
    """Return events with one of the given statuses and a non-null `provider_email_id`."""
    return events.filter(has_status(statuses) & all_not_null("provider_email_id"))


def select_timestamped_events(
    events: DataFrame, statuses: int | Sequence[int]
) -> DataFrame:
    """Select the email id, status and time of matching events, dropping nulls but not duplicates."""
    timestamped_events = filter_events_by_status(events, statuses).filter(
        all_not_null("webhook_received_at")
    )
    return timestamped_events.select(*EVENT_KEY)


def with_event_flags(
    emails: DataFrame, events: DataFrame, **flags: Sequence[int]
) -> DataFrame:
    """Add a boolean column per keyword, true if the email has an event with one of its statuses."""
    all_statuses = sorted(
        {status for statuses in flags.values() for status in statuses}
    )
    email_flags = (
        filter_events_by_status(events, all_statuses)
        .groupBy("provider_email_id")
        .agg(
            *(
                F.bool_or(has_status(statuses)).alias(name)
                for name, statuses in flags.items()
            )
        )
    )
    return join_skewed(emails, email_flags, "provider_email_id", "left").fillna(
        False, list(flags)
    )


def with_opt_out_time(emails: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Add `unsubscribed_at`, the email's earliest opt-out. Message ids match case-insensitively."""
    first_opt_outs = opt_outs.groupBy(F.lower("message_id").alias("_link")).agg(
        F.min("created_at").alias("unsubscribed_at")
    )
    keyed_emails = emails.withColumn("_link", F.lower("message_id"))
    return join_skewed(keyed_emails, first_opt_outs, "_link", "left").drop("_link")


def get_last_engagements(events: DataFrame) -> DataFrame:
    """Return the latest open or click time for each engaged email, and whether it was clicked."""
    return (
        filter_events_by_status(events, rules.ENGAGED_STATUSES)
        .groupBy("provider_email_id")
        .agg(
            F.max("webhook_received_at").alias("last_engaged_at"),
            F.bool_or(has_status(rules.CLICKED)).alias("was_clicked"),
        )
    )


def with_recipients(per_email: DataFrame, queue: DataFrame) -> DataFrame:
    """Join each row to the distinct `user_id`s its email was sent to, usually just one."""
    recipients = (
        filter_sent_emails(queue, "user_id")
        .select("provider_email_id", "user_id")
        .distinct()
    )
    return join_skewed(per_email, recipients, "provider_email_id")
