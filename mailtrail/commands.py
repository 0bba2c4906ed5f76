"""Registry of CLI commands. Each function's parameters become its command-line options."""

from mailtrail.models import (
    email_scores,
    forecast,
    recommendations,
    segments,
    user_scores,
)
from mailtrail.operators import messages, reconcile
from mailtrail.plans import campaign as campaign_jobs
from mailtrail.plans import (
    database_sync,
    erasure,
    ingest,
    intake,
    log_upkeep,
    opt_outs,
    service,
    status_sync,
)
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
from mailtrail.sketches import audiences, screen, traffic
from mailtrail.streaming import feeds, monitors, sessions, updates

COMMANDS = {
    "run": {
        "intake": intake.run_webhook_intake,
        "ingest": ingest.run_event_ingest,
        "batch-ingest": ingest.run_batch_ingest,
        "reconcile": status_sync.run_status_reconciliation,
        "reconcile-capped": status_sync.run_capped_reconciliation,
        "reconcile-until-done": status_sync.run_until_done,
        "reconcile-nights": status_sync.run_nightly_backfill,
        "reconcile-incremental": status_sync.run_incremental_merge,
        "attribute": campaign_jobs.run_campaign_attribution,
        "enrol": campaign_jobs.run_enrolment,
        "unsubscribe": opt_outs.run_unsubscribe_processing,
        "sync": service.run_scheduled_sync,
        "all-stages": service.run_webhook_to_campaign,
        "service": service.run_service,
        "erase-users": erasure.run_user_erasure,
        "purge-captures": erasure.run_capture_purge,
        "compact-log": log_upkeep.run_log_compaction,
        "backfill-log": log_upkeep.run_log_backfill,
        "archive-log": log_upkeep.run_log_retention,
        "database-import": database_sync.run_open_email_import,
        "database-writeback": database_sync.run_status_writeback,
    },
    "stream": {
        "intake": feeds.stream_webhook_intake,
        "archive": feeds.stream_webhook_archive,
        "ingest": feeds.stream_event_ingest,
        "intake-and-ingest": feeds.stream_webhooks_to_log,
        "distinct-events": feeds.stream_distinct_events,
        "unsubscribe": feeds.stream_unsubscribes,
        "reconcile": updates.stream_status_reconciliation,
        "best-statuses": updates.stream_best_statuses,
        "attribute": updates.stream_campaign_attribution,
        "hourly-counts": monitors.stream_hourly_counts,
        "bounce-alerts": monitors.stream_bounce_alerts,
        "delivery-timeouts": monitors.stream_delivery_timeouts,
        "sessions": sessions.stream_engagement_sessions,
    },
    "report": {
        "pending-changes": reconcile.pending_changes,
        "dead-letters": messages.dead_letters,
        "signature-verdicts": callbacks.signature_verdicts,
        "key-rotation": callbacks.audit_key_rotation,
        "payload-fields": schema_drift.payload_fields,
        "archive-manifest": callbacks.build_archive_manifest,
        "rejections-by-source": callbacks.rejections_by_source,
        "retry-chains": callbacks.retry_chains,
        "loss-audit": callbacks.audit_event_loss,
        "domain-deliverability": payloads.domain_deliverability,
        "top-links": payloads.get_top_clicked_links,
        "linked-accounts": payloads.find_linked_accounts,
        "frozen-statuses": quality.frozen_statuses,
        "expiring-changes": quality.expiring_changes,
        "orphan-events": quality.orphan_events,
        "stuck-emails": quality.stuck_emails,
        "unmapped-types": quality.find_unmapped_event_types,
        "integrity": quality.build_integrity_report,
        "lost-opt-outs": compliance.lost_opt_outs,
        "suppression-list": compliance.build_suppression_list,
        "emails-to-hold-back": compliance.find_emails_to_suppress,
        "sends-after-opt-out": compliance.sends_after_opt_out,
        "last-touch": compliance.attribute_last_touch,
        "stamp-audit": campaign.audit_bonus_windows,
        "window-engagement": campaign.count_bonus_window_engagements,
        "active-windows": campaign.count_active_bonus_windows,
        "before-and-after": campaign.before_and_after,
        "holdout-sample": campaign.sample_holdout_group,
        "funnel": deliverability.build_delivery_funnel,
        "sender-reputation": deliverability.compute_sender_reputation,
        "latency-percentiles": deliverability.latency_percentiles,
        "delay-outcomes": deliverability.summarize_delay_outcomes,
        "bounce-streaks": deliverability.bounce_streaks,
        "email-timeline": lifecycle.build_email_timeline,
        "status-history": lifecycle.build_status_history,
        "status-transitions": lifecycle.summarize_status_transitions,
        "user-profiles": engagement.user_profiles,
        "cohort-retention": engagement.compute_cohort_retention,
        "send-fatigue": engagement.compute_send_fatigue,
        "open-bursts": engagement.open_bursts,
        "send-hours": engagement.compute_best_send_hours,
        "time-to-open": engagement.estimate_time_to_open,
        "rolling-reach": audiences.store_rolling_reach,
        "audience-overlap": audiences.estimate_audience_overlap,
        "ingest-lag": traffic.estimate_ingest_lag,
        "noisy-emails": traffic.find_heavy_hitter_emails,
        "screened-requests": screen.check_requests_with_bloom_filter,
    },
    "model": {
        "open-propensity": email_scores.train_open_propensity,
        "unsubscribe-risk": email_scores.train_unsubscribe_risk,
        "score-emails": email_scores.score_emails,
        "lapse-risk": user_scores.predict_churn_risk,
        "campaign-uplift": user_scores.estimate_campaign_uplift,
        "segments": segments.cluster_users_by_engagement,
        "recommendations": recommendations.recommend_categories,
        "volume-forecast": forecast.run_volume_forecast,
    },
}
