"""Map each named query to the reference SQL statement that defines its expected result."""

from mailtrail.operators import queries as operator_queries
from mailtrail.plans import queries as job_queries
from mailtrail.reports import queries as report_queries
from mailtrail.sources import queries as source_queries
from mailtrail.streaming import queries as stream_queries

SPECS = {
    source_queries.read_webhooks: "captured_callbacks",
    source_queries.read_messages: "all_messages",
    source_queries.read_table: "stored_queue",
    source_queries.read_unsubscribe_requests: "captured_requests",
    operator_queries.clean_headers: "nonempty_headers",
    operator_queries.verify_signatures: "signature_validity",
    operator_queries.normalize_webhooks: "callback_fields",
    operator_queries.classify_webhooks: "callback_outcomes",
    operator_queries.publish_messages: "published_records",
    operator_queries.parse_messages: "parsed_feed",
    operator_queries.valid_messages: "valid_feed",
    operator_queries.rejected_messages: "rejected_feed",
    operator_queries.resolve_status_ids: "feed_status_ids",
    operator_queries.append_events: "appended_events",
    operator_queries.ingest_summary: "feed_summary",
    operator_queries.open_emails: "open_emails",
    operator_queries.candidate_events: "events_of_open_emails",
    operator_queries.rank_events: "ranked_events",
    operator_queries.best_event_per_email: "best_events",
    operator_queries.status_changes: "pending_changes",
    operator_queries.cap_batch: "capped_candidates",
    operator_queries.apply_status_changes: "flagged_queue",
    operator_queries.sync_summary: "reconciliation_summary",
    operator_queries.campaign_sends: "unstamped_sends",
    operator_queries.apply_bonus_windows: "flagged_members",
    operator_queries.extract_message_ids: "carried_ids",
    operator_queries.validate_message_ids: "validated_ids",
    operator_queries.flag_known_messages: "known_requests",
    operator_queries.flag_repeat_unsubscribes: "repeated_requests",
    operator_queries.classify_unsubscribes: "request_outcomes",
    operator_queries.append_unsubscribes: "new_opt_outs",
    job_queries.webhook_intake: "intake_outcomes",
    job_queries.event_ingest: "message_fates",
    job_queries.event_batch_ingest: "batch_outcomes",
    job_queries.dead_letter_messages: "dead_letters",
    job_queries.status_reconciliation: "reconciled_queue",
    job_queries.capped_status_run: "capped_changes",
    job_queries.status_sync_until_done: "bounded_runs",
    job_queries.daily_reconciliation_backfill: "nightly_changes",
    job_queries.incremental_status_merge: "merged_changes",
    job_queries.campaign_attribution: "attributed_members",
    job_queries.at_risk_enrolment: "users_at_risk",
    job_queries.unsubscribe_processing: "request_outcomes",
    job_queries.scheduled_sync: "scheduled_summaries",
    job_queries.webhook_to_campaign: "members_after_all_stages",
    job_queries.event_log_compaction: "compacted_events",
    job_queries.event_log_backfill: "missing_events",
    job_queries.event_log_retention: "retention_counts",
    stream_queries.webhook_intake_stream: "published_messages",
    stream_queries.event_ingest_stream: "events_from_messages",
    stream_queries.ingest_stream_counts: "ingest_counts",
    stream_queries.webhook_to_event_log_stream: "events_from_callbacks",
    stream_queries.event_dedup_stream: "distinct_events",
    stream_queries.unsubscribe_stream: "all_opt_outs",
    stream_queries.status_reconciliation_stream: "reconciled_queue",
    stream_queries.best_status_stream: "best_events",
    stream_queries.campaign_attribution_stream: "member_stamps",
    stream_queries.hourly_event_counts_stream: "hourly_counts",
    stream_queries.bounce_alert_stream: "bounce_windows",
    stream_queries.delivery_timeout_stream: "timed_out_emails",
    stream_queries.engagement_sessions_stream: "reading_sessions",
    report_queries.webhook_signature_check: "signature_verdicts",
    report_queries.webhook_rejections_by_source: "rejections_by_source",
    report_queries.webhook_retry_chains: "retry_chains",
    report_queries.webhook_loss_audit: "daily_losses",
    report_queries.recipient_domain_deliverability: "domain_deliverability",
    report_queries.top_clicked_links: "top_links",
    report_queries.linked_accounts: "account_groups",
    report_queries.frozen_status_audit: "frozen_statuses",
    report_queries.expiring_status_changes: "expiring_changes",
    report_queries.orphan_events: "orphan_events",
    report_queries.stuck_emails: "stuck_emails",
    report_queries.unmapped_event_types: "unmapped_types",
    report_queries.table_integrity_report: "integrity_checks",
    report_queries.lost_opt_out_recovery: "lost_opt_outs",
    report_queries.suppression_list: "suppressed_users",
    report_queries.emails_to_hold_back: "held_back_emails",
    report_queries.sends_after_opt_out: "sends_after_opt_out",
    report_queries.unsubscribe_last_touch: "last_touches",
    report_queries.campaign_stamp_audit: "stamp_states",
    report_queries.bonus_window_engagement: "engagement_in_windows",
    report_queries.active_bonus_windows: "daily_active_windows",
    report_queries.campaign_before_after: "before_and_after",
    report_queries.campaign_holdout_sample: "holdout_users",
    report_queries.delivery_funnel: "funnel_counts",
    report_queries.sender_reputation_daily: "daily_reputation",
    report_queries.delivery_latency_percentiles: "latency_percentiles",
    report_queries.delay_outcomes: "weekly_delay_outcomes",
    report_queries.bounce_streaks: "bounce_streaks",
    report_queries.email_timeline: "email_milestones",
    report_queries.status_history: "status_intervals",
    report_queries.status_transitions: "transition_counts",
    report_queries.user_engagement_profile: "user_profiles",
    report_queries.cohort_retention: "retention_by_cohort",
    report_queries.send_frequency_fatigue: "response_by_pressure",
    report_queries.automated_open_bursts: "open_bursts",
    report_queries.best_send_hour: "send_hours",
    report_queries.time_to_open_survival: "open_survival",
    report_queries.signing_key_rotation: "daily_key_use",
    report_queries.webhook_schema_drift: "payload_fields",
    job_queries.user_erasure: "erased_row_counts",
    job_queries.raw_capture_purge: "purged_capture_counts",
}
