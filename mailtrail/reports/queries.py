"""Report entry points, each run on a dataset folder. Reports used downstream are also published."""

from pyspark.sql import DataFrame, SparkSession

from mailtrail.dataset import Dataset
from mailtrail.reports import (
    callbacks,
    campaign,
    compliance,
    deliverability,
    engagement,
    lifecycle,
    payloads,
    quality,
    schema_drift,
)


def webhook_signature_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report why each webhook passes or fails signature verification."""
    dataset = Dataset(spark, folder)
    return callbacks.signature_verdicts(dataset.deliveries, dataset.key)


def signing_key_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """Count webhooks per day that verify with the new key, the old key, both or neither."""
    dataset = Dataset(spark, folder)
    return callbacks.audit_key_rotation(
        dataset.deliveries, dataset.key, dataset.old_key
    )


def webhook_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List every field and JSON type that the provider sends, per webhook type."""
    dataset = Dataset(spark, folder)
    return schema_drift.payload_fields(dataset.deliveries, dataset.key)


def webhook_rejections_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Count webhook outcomes per day and source address."""
    dataset = Dataset(spark, folder)
    return callbacks.rejections_by_source(dataset.deliveries, dataset.key)


def webhook_retry_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Group retried webhook deliveries by webhook id."""
    return callbacks.retry_chains(Dataset(spark, folder).deliveries)


def webhook_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the pipeline stage at which events from accepted webhooks were lost, per day."""
    dataset = Dataset(spark, folder)
    return callbacks.audit_event_loss(
        dataset.deliveries,
        dataset.key,
        dataset.messages,
        dataset.statuses,
        dataset.events,
    )


def recipient_domain_deliverability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delivery, delay and bounce metrics per recipient domain."""
    dataset = Dataset(spark, folder)
    return payloads.domain_deliverability(dataset.deliveries, dataset.key)


def top_clicked_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most clicked links per category."""
    dataset = Dataset(spark, folder)
    return payloads.get_top_clicked_links(
        dataset.deliveries, dataset.key, dataset.queue
    )


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of accounts that share recipient addresses."""
    dataset = Dataset(spark, folder)
    return payloads.find_linked_accounts(dataset.deliveries, dataset.key, dataset.queue)


def frozen_status_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find emails that reconciliation skips despite a higher-precedence event."""
    dataset = Dataset(spark, folder)
    return quality.frozen_statuses(dataset.queue, dataset.events, dataset.as_of)


def expiring_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize pending status changes in the order they will leave the lookback window."""
    dataset = Dataset(spark, folder)
    return quality.expiring_changes(dataset.queue, dataset.events, dataset.as_of)


def orphan_events(spark: SparkSession, folder: str) -> DataFrame:
    """Find provider ids that have events but no outbound email."""
    dataset = Dataset(spark, folder)
    return quality.orphan_events(dataset.events, dataset.queue)


def stuck_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Find emails with no outcome after 24 hours, and the stage at which each stalled."""
    dataset = Dataset(spark, folder)
    return quality.stuck_emails(dataset.queue, dataset.events, dataset.as_of)


def unmapped_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Find event types that are logged without a status."""
    dataset = Dataset(spark, folder)
    return quality.find_unmapped_event_types(dataset.messages, dataset.statuses)


def table_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of the constraints the update jobs assume on the five stored tables."""
    dataset = Dataset(spark, folder)
    return quality.build_integrity_report(
        dataset.queue,
        dataset.events,
        dataset.members,
        dataset.opt_outs,
        dataset.statuses,
    )


def lost_opt_out_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Find rejected opt-out requests that can still be honoured."""
    dataset = Dataset(spark, folder)
    return compliance.lost_opt_outs(dataset.requests, dataset.queue, dataset.opt_outs)


def suppression_list(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the list of users who should no longer be emailed."""
    dataset = Dataset(spark, folder)
    suppressed_users = compliance.build_suppression_list(
        dataset.queue, dataset.events, dataset.opt_outs
    )
    return dataset.publish("suppression_list", suppressed_users)


def emails_to_hold_back(spark: SparkSession, folder: str) -> DataFrame:
    """Find unsent emails addressed to suppressed users."""
    dataset = Dataset(spark, folder)
    return compliance.find_emails_to_suppress(
        dataset.queue, dataset.events, dataset.opt_outs
    )


def sends_after_opt_out(spark: SparkSession, folder: str) -> DataFrame:
    """Find emails sent to users who had already unsubscribed."""
    dataset = Dataset(spark, folder)
    return compliance.sends_after_opt_out(dataset.queue, dataset.opt_outs)


def unsubscribe_last_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Report last-touch email attribution for each opt-out."""
    dataset = Dataset(spark, folder)
    return compliance.attribute_last_touch(dataset.opt_outs, dataset.queue)


def campaign_stamp_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the state of each member's bonus window and the reason for it."""
    dataset = Dataset(spark, folder)
    return campaign.audit_bonus_windows(dataset.members, dataset.queue)


def bonus_window_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Count opens and clicks within each bonus window."""
    dataset = Dataset(spark, folder)
    return campaign.count_bonus_window_engagements(
        dataset.members, dataset.queue, dataset.events
    )


def active_bonus_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count active bonus windows and users per day."""
    return campaign.count_active_bonus_windows(Dataset(spark, folder).members)


def campaign_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Compare members' engagement in the 30 days before and after their campaign email."""
    dataset = Dataset(spark, folder)
    return campaign.before_and_after(dataset.members, dataset.queue, dataset.events)


def campaign_holdout_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a deterministic 10% holdout group from members with no bonus window yet."""
    dataset = Dataset(spark, folder)
    return campaign.sample_holdout_group(dataset.members, dataset.queue, dataset.events)


def delivery_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the email funnel from sent to unsubscribed, by month and category."""
    dataset = Dataset(spark, folder)
    return deliverability.build_delivery_funnel(
        dataset.queue, dataset.events, dataset.opt_outs
    )


def sender_reputation_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and rolling seven-day bounce and complaint rates."""
    dataset = Dataset(spark, folder)
    return deliverability.compute_sender_reputation(dataset.queue, dataset.events)


def delivery_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles of delivery, open and click latency per category."""
    dataset = Dataset(spark, folder)
    return deliverability.latency_percentiles(dataset.queue, dataset.events)


def delay_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the outcomes of delayed emails per week."""
    return deliverability.summarize_delay_outcomes(Dataset(spark, folder).events)


def bounce_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of consecutive bounces per user."""
    dataset = Dataset(spark, folder)
    return deliverability.bounce_streaks(dataset.queue, dataset.events)


def email_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the lifecycle milestones of each outbound email."""
    dataset = Dataset(spark, folder)
    timeline = lifecycle.build_email_timeline(
        dataset.queue, dataset.events, dataset.opt_outs
    )
    return dataset.publish("email_timeline", timeline)


def status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each email's status history with validity intervals."""
    dataset = Dataset(spark, folder)
    return dataset.publish(
        "status_history", lifecycle.build_status_history(dataset.events)
    )


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize transitions between consecutive events of the same email."""
    return lifecycle.summarize_status_transitions(Dataset(spark, folder).events)


def user_engagement_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one engagement profile per user."""
    dataset = Dataset(spark, folder)
    return dataset.publish(
        "user_profiles", engagement.user_profiles(dataset.queue, dataset.events)
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each monthly cohort that remains engaged."""
    dataset = Dataset(spark, folder)
    return engagement.compute_cohort_retention(dataset.queue, dataset.events)


def send_frequency_fatigue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute response metrics by the number of emails sent in the preceding week."""
    dataset = Dataset(spark, folder)
    return engagement.compute_send_fatigue(
        dataset.queue, dataset.events, dataset.opt_outs
    )


def automated_open_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect emails with bursts of opens too rapid to be human."""
    return engagement.open_bursts(Dataset(spark, folder).events)


def best_send_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the best hour of day to email each user."""
    dataset = Dataset(spark, folder)
    return engagement.compute_best_send_hours(dataset.queue, dataset.events)


def time_to_open_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how long delivered emails remain unopened, per category."""
    dataset = Dataset(spark, folder)
    return engagement.estimate_time_to_open(
        dataset.queue, dataset.events, dataset.as_of
    )
