"""Per-user churn risk and reactivation campaign uplift models."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import all_not_null
from mailtrail.functions.times import DAY, to_utc, timestamp_literal, shift_timestamp
from mailtrail.models.features import (
    aggregate_behaviour_before,
    behaviour_features,
    with_first_engagement,
)
from mailtrail.models.logistic import fit_logistic, probability
from mailtrail.operators.campaign import filter_non_campaign_emails
from mailtrail.operators.engagement import filter_sent_emails, select_timestamped_events
from mailtrail.scale.joins import join_skewed
from mailtrail.sources.folders import materialize

_START_DATE_QUANTILES = 100


def predict_churn_risk(
    queue: DataFrame, events: DataFrame, cutoff: datetime, horizon_days: int = 60
) -> DataFrame:
    """Return the churn probability and actual outcome for each user who engaged before the cutoff.

    The model is trained on features from one horizon earlier, so that its labels are known by the
    cutoff.
    """
    scoring_cutoff = timestamp_literal(cutoff)
    training_cutoff = timestamp_literal(to_utc(cutoff) - horizon_days * DAY)
    event_time = F.col("webhook_received_at")
    last_engagements = (
        select_timestamped_events(events, rules.ENGAGED_STATUSES)
        .groupBy("provider_email_id")
        .agg(
            F.max(F.when(event_time < training_cutoff, event_time)).alias(
                "last_by_then"
            ),
            F.max(F.when(event_time < scoring_cutoff, event_time)).alias("last_by_now"),
            F.max(event_time).alias("last_ever"),
        )
    )
    is_retained = (F.col("created_at") < scoring_cutoff) & (
        F.col("last_by_now") >= training_cutoff
    )
    users = (
        join_skewed(
            filter_sent_emails(queue, "user_id"),
            last_engagements,
            "provider_email_id",
            "left",
        )
        .groupBy("user_id")
        .agg(
            F.max("last_by_now").alias("last_engaged_at"),
            (F.max("last_ever") < scoring_cutoff).alias("lapsed"),
            (F.count_if(is_retained) == 0).alias("lapsed_then"),
            aggregate_behaviour_before(training_cutoff, F.col("last_by_then")).alias(
                "then"
            ),
            aggregate_behaviour_before(scoring_cutoff, F.col("last_by_now")).alias(
                "now"
            ),
        )
    )
    users = materialize(users.filter(all_not_null("last_engaged_at")), "engaged-users")
    training_users = users.filter(F.col("then.engaged") > 0)
    model = fit_logistic(
        training_users, behaviour_features(users, "then"), F.col("lapsed_then")
    )
    score = probability(model, behaviour_features(users, "now"))
    return users.select("user_id", "last_engaged_at", "lapsed", score.alias("score"))


def estimate_campaign_uplift(
    members: DataFrame,
    queue: DataFrame,
    events: DataFrame,
    as_of: datetime,
    horizon_days: int = 30,
) -> DataFrame:
    """Estimate how much a campaign email at `as_of` raises each member's engagement probability.

    Fits separate models on the treatment (mailed) and control groups; uplift is the difference in
    their predictions. The outcome is a first open or click of a non-campaign email in the horizon.
    Without a random holdout, the estimate is causal only if past behaviour captures all confounding.
    """
    horizon = horizon_days * DAY
    start_times = materialize(
        _assign_start_times(members, queue, to_utc(as_of) - horizon), "campaign-starts"
    )
    emails = with_first_engagement(
        filter_non_campaign_emails(queue), events, "webhook_received_at"
    )
    # Add a placeholder row per member to retain those with no non-campaign emails.
    member_emails = join_skewed(emails, start_times, "user_id").unionByName(
        start_times, allowMissingColumns=True
    )
    start = F.col("start")
    engaged_at = F.col("engaged_at")
    in_horizon = (engaged_at >= start) & (engaged_at < shift_timestamp(start, horizon))
    users = member_emails.groupBy("user_id", "mailed", "start").agg(
        (F.count_if(in_horizon) > 0).alias("responded"),
        aggregate_behaviour_before(start, engaged_at).alias("then"),
        aggregate_behaviour_before(timestamp_literal(as_of), engaged_at).alias("now"),
    )
    users = materialize(users, "member-behaviour")
    training_users = users.filter(
        shift_timestamp(start, horizon) <= timestamp_literal(as_of)
    )
    training_features = behaviour_features(users, "then")
    scoring_features = behaviour_features(users, "now")
    treatment_prob, control_prob = (
        probability(
            fit_logistic(
                training_users.filter(arm), training_features, F.col("responded")
            ),
            scoring_features,
        )
        for arm in (F.col("mailed"), ~F.col("mailed"))
    )
    return users.select(
        "user_id",
        "mailed",
        treatment_prob.alias("chance_if_mailed"),
        control_prob.alias("chance_if_not_mailed"),
        (treatment_prob - control_prob).alias("uplift"),
    )


def _assign_start_times(
    members: DataFrame, queue: DataFrame, fallback: datetime
) -> DataFrame:
    """Return each member's first campaign send time, sampled from others' times if never mailed."""
    first_sends = (
        filter_sent_emails(queue, "created_at")
        .filter(F.col("category_id") == rules.CAMPAIGN_CATEGORY)
        .groupBy("user_id")
        .agg(F.min("created_at").alias("sent_at"))
    )
    probabilities = [
        (i + 0.5) / _START_DATE_QUANTILES for i in range(_START_DATE_QUANTILES)
    ]
    quantiles = first_sends.agg(
        F.percentile_approx("sent_at", probabilities, 10 * _START_DATE_QUANTILES)
    ).scalar()
    sampled_start = F.get(
        quantiles, F.pmod(F.hash("user_id"), F.lit(_START_DATE_QUANTILES))
    )
    users = members.filter(all_not_null("user_id")).select("user_id").distinct()
    return users.join(first_sends, "user_id", "left").select(
        "user_id",
        all_not_null("sent_at").alias("mailed"),
        F.coalesce("sent_at", sampled_start, timestamp_literal(fallback)).alias(
            "start"
        ),
    )
