"""Reports on opt-out compliance, suppression and attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import (
    all_not_null,
    first_matching_label,
    explode_rows,
    extract_uuids,
)
from mailtrail.functions.times import (
    DAY,
    HOUR,
    micros_between,
    shift_timestamp,
    micros_to_whole_units,
)
from mailtrail.operators.engagement import (
    filter_events_by_status,
    has_status,
    filter_sent_emails,
    with_opt_out_time,
)
from mailtrail.operators.unsubscribe import (
    concat_id_sources,
    extract_message_ids,
    get_distinct_message_ids,
    validate_message_ids,
)
from mailtrail.scale.joins import join_skewed
from mailtrail.scale.sequences import (
    with_window_measures,
    detect_hot_keys,
    last_before,
    sum_before,
)
from mailtrail.sources.folders import materialize

# Tie-break order for rows with the same timestamp, which makes both period bounds inclusive.
_PERIOD_START, _EMAIL, _PERIOD_END = -1, 0, 1


def lost_opt_outs(
    requests: DataFrame, queue: DataFrame, opt_outs: DataFrame
) -> DataFrame:
    """Find known message ids embedded or malformed in rejected requests, with no opt-out yet."""
    is_valid = all_not_null("valid_id")
    extracted_ids = extract_uuids(concat_id_sources())
    validated = validate_message_ids(extract_message_ids(requests))
    candidates = validated.filter(F.col("id_state") != "wrapped").select(
        F.explode(F.when(is_valid, F.array("valid_id")).otherwise(extracted_ids)).alias(
            "message_id"
        ),
        F.struct("received_at", "request_id").alias("request"),
        is_valid.alias("is_valid"),
    )
    # A known, unrecorded id is accepted from its first valid request, so it needs no recovery.
    rejected_only = (
        candidates.groupBy("message_id")
        .agg(
            F.count("*").alias("requests"),
            F.min("request").alias("first"),
            F.bool_or("is_valid").alias("was_valid"),
        )
        .filter(~F.col("was_valid"))
    )
    return (
        rejected_only.join(get_distinct_message_ids(queue, "message_id"), "message_id")
        .join(
            get_distinct_message_ids(opt_outs, "message_id"), "message_id", "left_anti"
        )
        .select(
            "message_id",
            "requests",
            F.col("first.request_id").alias("first_request_id"),
            F.col("first.received_at").alias("first_received_at"),
        )
    )


def build_suppression_list(
    queue: DataFrame, events: DataFrame, opt_outs: DataFrame
) -> DataFrame:
    """Return the users to suppress because of a complaint, an opt-out or a bounce."""
    complaints_and_bounces = (
        filter_events_by_status(events, [rules.COMPLAINED, rules.BOUNCED])
        .groupBy("provider_email_id")
        .agg(
            F.bool_or(has_status(rules.COMPLAINED)).alias("complained"),
            F.min("webhook_received_at").alias("trouble_at"),
        )
    )
    emails = with_opt_out_time(queue.filter(all_not_null("user_id")), opt_outs)
    flagged_emails = join_skewed(
        emails, complaints_and_bounces, "provider_email_id", "left"
    ).filter(all_not_null("complained") | all_not_null("unsubscribed_at"))
    reason_conditions = {
        "complained": F.bool_or("complained"),
        "unsubscribed": F.count("unsubscribed_at") > 0,
    }
    return flagged_emails.groupBy("user_id").agg(
        first_matching_label(reason_conditions, otherwise="bounced").alias("reason"),
        F.min(F.least("trouble_at", "unsubscribed_at")).alias("suppressed_since"),
        F.count("*").alias("emails"),
    )


def find_emails_to_suppress(
    queue: DataFrame, events: DataFrame, opt_outs: DataFrame
) -> DataFrame:
    """Return pending emails addressed to users on the suppression list."""
    unsent = queue.filter(
        F.col("provider_email_id").isNull() & has_status(rules.OPEN_STATUSES)
    )
    to_suppress = join_skewed(
        unsent, build_suppression_list(queue, events, opt_outs), "user_id"
    )
    return to_suppress.select(
        "id", "user_id", "category_id", "reason", "suppressed_since"
    )


def sends_after_opt_out(queue: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Return every email sent to a user after their first opt-out."""
    first_opt_outs = (
        with_opt_out_time(queue, opt_outs)
        .filter(all_not_null("user_id", "unsubscribed_at"))
        .groupBy("user_id")
        .agg(F.min("unsubscribed_at").alias("opted_out_at"))
    )
    sends_after_opt_out = join_skewed(
        filter_sent_emails(queue), first_opt_outs, "user_id"
    ).filter(F.col("created_at") > F.col("opted_out_at"))
    numbered = with_window_measures(
        sends_after_opt_out.select(
            "id", "user_id", "category_id", "created_at", "opted_out_at"
        ),
        "user_id",
        ["created_at", "id"],
        detect_hot_keys(queue, "user_id"),
        store_first=True,
        earlier=sum_before(F.lit(1)),
    )
    return numbered.select(
        "id",
        "user_id",
        "category_id",
        "opted_out_at",
        micros_to_whole_units(micros_between("opted_out_at", "created_at"), HOUR).alias(
            "hours_after"
        ),
        (F.col("earlier") + 1).alias("send_number"),
    )


def attribute_last_touch(opt_outs: DataFrame, queue: DataFrame) -> DataFrame:
    """Return the user's last email and trailing 30-day email count as of each opt-out.

    The as-of join is implemented by unioning the period bounds with the user's emails and sorting
    by time, which avoids joining each opt-out to all of those emails.
    """
    linked_opt_outs = materialize(
        _join_opt_outs_to_emails(opt_outs, queue), "linked-opt-outs"
    )
    bound_rows = explode_rows(
        ["at", "kind"],
        (shift_timestamp("created_at", -30 * DAY), _PERIOD_START),
        (F.col("created_at"), _PERIOD_END),
    )
    bounds = linked_opt_outs.select("message_id", "linked_id", "user_id", bound_rows)
    users = linked_opt_outs.select("user_id").distinct()
    emails = join_skewed(
        filter_sent_emails(queue, "created_at"), users, "user_id", "left_semi"
    ).select(
        "user_id",
        "id",
        "category_id",
        F.col("created_at").alias("at"),
        F.lit(_EMAIL).alias("kind"),
    )
    is_email = F.col("kind") == _EMAIL
    totals_at_bounds = with_window_measures(
        bounds.unionByName(emails, allowMissingColumns=True),
        "user_id",
        ["at", "kind", "id", "message_id"],
        detect_hot_keys(
            queue.select("user_id").union(linked_opt_outs.select("user_id")), "user_id"
        ),
        store_first=True,
        emails_before=sum_before(is_email.cast("int")),
        last=last_before(F.when(is_email, F.struct("id", "category_id"))),
    ).filter(~is_email)
    return totals_at_bounds.groupBy("message_id", "linked_id", "user_id").agg(
        F.max_by("last.id", "kind").alias("last_id"),
        F.max_by("last.category_id", "kind").alias("last_category_id"),
        (F.max("emails_before") - F.min("emails_before")).alias("emails_30d"),
    )


def _join_opt_outs_to_emails(opt_outs: DataFrame, queue: DataFrame) -> DataFrame:
    """Left join each opt-out to the id and user of the first queue row with its message id."""
    keyed_opt_outs = opt_outs.withColumn("link", F.lower("message_id"))
    emails = queue.select(F.lower("message_id").alias("link"), "id", "user_id")
    first_emails = (
        join_skewed(emails, keyed_opt_outs, "link", "left_semi")
        .groupBy("link")
        .agg(F.min("id").alias("linked_id"), F.min_by("user_id", "id").alias("user_id"))
    )
    joined = keyed_opt_outs.join(first_emails, "link", "left")
    return joined.select("message_id", "created_at", "linked_id", "user_id")
