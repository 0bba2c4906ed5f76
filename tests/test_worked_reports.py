"""Report tests with small inputs and hand-computed results, covering boundaries, ties and nulls.

Addresses, keys and malformed bodies are synthetic.
"""

import hashlib
from datetime import date

import pytest

from mailtrail.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from mailtrail.plans import queries as jobs
from mailtrail.reports import callbacks
from mailtrail.reports import queries as reports
from tests.builders import (
    AS_OF,
    SIGNING_KEY,
    OLD_SAMPLE_SECRET,
    STATUSES,
    T1,
    T2,
    T3,
    at,
    delivery,
    email,
    event,
    message,
    make_message_body,
    message_id,
    opt_out,
    make_payload,
    request,
    compute_signature,
    table,
    write_table,
)
from tests.compare import rows

TABLE_ALIASES = {
    "statuses": "email_statuses",
    "queue": "email_queue",
    "events": "email_events",
    "members": "campaign_members",
    "opt_outs": "unsubscribes",
    "deliveries": "webhook_deliveries",
    "messages": "event_messages",
    "requests": "unsubscribe_requests",
}
CUTOFF = at("2023-08-01")
JANUARY = date(2024, 1, 1)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on input rows keyed by table alias.

    Omitted tables are empty, except for statuses, which defaults to `STATUSES`.
    """

    def run_query(query, **inputs):
        for alias, table_name in TABLE_ALIASES.items():
            records = ({"statuses": STATUSES} | inputs).get(alias, [])
            write_table(tmp_path / f"{table_name}.parquet", table_name, records)
        return rows(query(spark, str(tmp_path)))

    return run_query


def override_headers(callback, **overrides):
    headers = {name.replace("_", "-"): value for name, value in overrides.items()}
    return callback | {"headers": callback["headers"] | headers}


def make_callbacks(*bodies):
    return [delivery(delivery_id, body) for delivery_id, body in enumerate(bodies)]


def member(member_id, user_id, sent_at=None, **overrides):
    bonus_window = {
        "bonus_start_at": sent_at,
        "bonus_expires_at": sent_at and sent_at + 7 * DAY,
    }
    return {
        "id": member_id,
        "user_id": user_id,
        "email_sent_at": sent_at,
        **bonus_window,
        **overrides,
    }


def test_peak_rejections_are_counted_per_clock_hour(report):
    times = [T1 - MICROSECOND, T1, T1 + 59 * MINUTE, T1 + HOUR]
    stale = [delivery(n, make_payload(), time, age=301) for n, time in enumerate(times)]
    deliveries = [
        override_headers(c, X_Forwarded_For=" 192.0.2.1 , 10.0.0.1") for c in stale
    ]
    deliveries += [
        override_headers(delivery(5, make_payload(), age=300), x_forwarded_for=" ,x"),
        delivery(6, "{}"),
    ]
    assert report(reports.webhook_rejections_by_source, deliveries=deliveries) == [
        (T1.date(), "192.0.2.1", 4, 0, 4, 0, 2),
        (T1.date(), "unknown", 2, 1, 0, 1, 0),
    ]


def test_retry_chain_rounds_gap_down_and_counts_replayed_signatures(report):
    first_attempt = delivery(1, "a")
    last_attempt_at = T1 + 12 * SECOND - MICROSECOND
    deliveries = [
        first_attempt,
        first_attempt | {"delivery_id": 2, "received_at": T1 + 2 * SECOND},
        override_headers(delivery(3, None, last_attempt_at), svix_signature=""),
        delivery(4, "a", webhook_id="W1"),
        *(override_headers(delivery(n, "a"), svix_id="") for n in (5, 6)),
    ]
    actual = report(reports.webhook_retry_chains, deliveries=deliveries)
    assert actual == [("w1", 3, T1, last_attempt_at, 9, 1, 1)]


def test_loss_audit_matches_on_exact_instant_and_null_safe_status(report):
    bodies = [
        make_payload("email.new"),
        *(make_payload(email_id=e) for e in ("e2", "e3", "e3", "e4")),
    ]
    actual = report(
        reports.webhook_loss_audit,
        deliveries=make_callbacks(*bodies),
        events=[event("e1", None), event("e3", 9, T1 + MICROSECOND), event("E4", 9)],
        messages=[message("r", make_message_body("e2", "2024-01-10T09:00:00+01:00"))],
    )
    assert actual == [(T1.date(), 4, 1, 1, 2, 0.5)]


def test_domain_is_extracted_after_last_at_sign_of_first_recipient(report):
    deliveries = make_callbacks(
        make_payload(
            "email.bounced",
            to=["a@b@ One.example ", "c@two.example"],
            bounce={"type": "Permanent"},
        ),
        *[make_payload("email.delivered", to=["a@one.example"])] * 2,
        make_payload(
            "email.bounced",
            email_id="e2",
            to=["b@one.example"],
            bounce={"type": "permanent"},
        ),
        make_payload("email.opened", email_id="e3", to=["b@one.example"]),
        *(make_payload(to=to) for to in (["nobody"], ["x@ "], "a@three.example", [5])),
        make_payload(email_id="", to=["a@four.example"]),
    )
    actual = report(reports.recipient_domain_deliverability, deliveries=deliveries)
    assert actual == [("one.example", 3, 1, 0, 2, 1, 0, 2 / 3)]


def test_links_rank_by_email_count_then_click_count_then_url(report):
    clicks = [
        ("e1", "z?x", "t"),
        ("e2", "z#y", "t"),
        ("e1", "m", "t"),
        ("e1", "m", None),
    ]
    clicks += [
        ("e1", "a", "t"),
        ("e1", "a", "t"),
        ("e1", "B", "t"),
        ("e1", "?x", "t"),
        ("e3", "q", "t"),
    ]
    bodies = [
        make_payload(
            "email.clicked",
            email_id=email_id,
            click={"link": link},
            created_at=created_at,
        )
        for email_id, link, created_at in clicks
    ]
    queue = [
        email(1),
        email(2),
        email(3, category_id=None),
        email(4, provider_email_id="e1"),
    ]
    actual = report(
        reports.top_clicked_links, deliveries=make_callbacks(*bodies), queue=queue
    )
    assert actual == [
        (1, 1, "z", 2, 2),
        (1, 2, "m", 1, 2),
        (1, 3, "B", 1, 1),
        (1, 4, "a", 1, 1),
    ]


def test_frozen_status_audit_requires_strictly_higher_priority_event(report):
    queue = [
        email(1, 9),
        email(2, 6),
        email(3, 2, created_at=None),
        email(4, 4, created_at=CUTOFF),
    ]
    queue.append(email(5, 4, created_at=CUTOFF - MICROSECOND))
    events = [
        event("e1", 8, T2),
        event("e2", 7),
        event("e3", 5),
        event("e4", 9),
        event("e5", 9),
    ]
    assert report(reports.frozen_status_audit, queue=queue, events=events) == [
        (1, 9, "final_status", 8, T2),
        (3, 2, "too_old", 5, T1),
        (5, 4, "too_old", 9, T1),
    ]


def test_expiring_changes_running_total_starts_at_oldest_day(report):
    queue = [email(1, created_at=CUTOFF), email(2, created_at=CUTOFF - MICROSECOND)]
    queue += [email(3, category_id=43), email(4, category_id=43), email(5, 4)]
    events = [
        event(f"e{n}", status) for n, status in enumerate([7, 7, 4, 5, 4], start=1)
    ]
    actual = report(reports.expiring_status_changes, queue=queue, events=events)
    assert actual == [(CUTOFF.date(), 1, 1, 0, 1), (JANUARY, 2, 0, 1, 3)]


def test_orphan_events_list_statuses_in_numeric_order(report):
    events = [
        event("E1", 10, T2),
        *[event("E1", 4)] * 2,
        event("e1 ", None, None),
        event(None, 4),
    ]
    queue = [email(1), email(2, provider_email_id=None)]
    actual = report(
        reports.orphan_events, queue=queue, events=[*events, event("e1", 4)]
    )
    assert actual == [("E1", 3, 2, "4,10", T1, T2), ("e1 ", 1, 0, "", None, None)]


def test_stuck_email_threshold_is_one_day_inclusive(report):
    queue = [
        email(1, provider_email_id=None, created_at=AS_OF - DAY),
        email(2, created_at=AS_OF - DAY + MICROSECOND),
        email(3, created_at=CUTOFF - MICROSECOND),
        *(email(n) for n in (4, 5, 6)),
        email(7, 4),
    ]
    events = [
        event("e4", 5),
        event("e4", 3, T2),
        event("e5", None, None),
        event("e6", 4),
        event(None, 4),
    ]
    assert report(reports.stuck_emails, queue=queue, events=events) == [
        (1, "never_sent", 24, None, False),
        (3, "no_events", 184 * 24, None, True),
        (4, "delayed", 31 * 24, T2, False),
        (5, "no_outcome", 31 * 24, None, False),
    ]


def test_unmapped_event_type_is_matched_after_stripping_one_prefix(report):
    event_types = [
        " Email.Delivered ",
        " Email.Delivered ",
        "email.email.opened",
        7,
        "opened",
    ]
    messages = [
        message("r", make_message_body(kind=event_type)) for event_type in event_types
    ]
    messages += [
        messages[0] | {"received_at": T2},
        message("r", make_message_body(time="x", kind="new")),
    ]
    assert report(reports.unmapped_event_types, messages=messages) == [
        (" Email.Delivered ", 3, 1, T1, T2, 4),
        ("7", 1, 1, T1, T1, None),
        ("email.email.opened", 1, 1, T1, T1, None),
    ]


def test_integrity_report_counts_all_rows_with_duplicate_non_null_keys(report):
    null_keys = dict.fromkeys(["provider_email_id", "message_id", "user_id"])
    duplicate = email(2, 99, provider_email_id="E1", message_id=message_id(1).upper())
    actual = report(
        reports.table_integrity_report,
        queue=[email(1), duplicate, email(3, None, **null_keys), email(4, **null_keys)],
        events=[
            event("e1", 4, T2, created_at=T1),
            event("e1", None, None),
            event("e1", 4),
        ],
        members=[
            member(1, "a", T1),
            member(2, "a", T1, bonus_start_at=None),
            member(3, None),
            member(4, None),
        ],
        opt_outs=[opt_out(1), opt_out(9)],
    )
    assert actual == [
        ("events_from_future", 3, 1),
        ("events_incomplete", 3, 1),
        ("events_unknown_status", 3, 1),
        ("members_bad_window", 4, 1),
        ("members_shared_user", 4, 2),
        ("opt_outs_unknown_message", 2, 1),
        ("queue_null_user", 4, 2),
        ("queue_shared_message_id", 4, 2),
        ("queue_shared_provider_id", 4, 0),
        ("queue_unknown_status", 4, 2),
    ]


def test_opt_out_recovery_returns_only_known_unrecorded_ids_from_rejected_requests(
    report,
):
    recoverable_id, accepted_id, recorded_id, array_wrapped_id, unknown_id = map(
        message_id, range(1, 6)
    )
    requests = [
        request(
            3, T2, raw_path=f"/unsubscribe/{recoverable_id}/", message_id=recoverable_id
        ),
        request(
            5,
            body=f"messageId={recoverable_id.upper()}&{accepted_id}&{recorded_id}&{unknown_id}",
        ),
        request(4, query_parameters={"id": f"x{recoverable_id}x"}),
        request(6, T3, message_id=accepted_id),
        request(7, body=f'{{"messageId": ["{array_wrapped_id}"]}}'),
    ]
    queue = [email(n) for n in range(1, 5)]
    actual = report(
        reports.lost_opt_out_recovery,
        requests=requests,
        queue=queue,
        opt_outs=[opt_out(3)],
    )
    assert actual == [(recoverable_id, 3, 4, T1)]


SUPPRESSION_INPUTS = {
    "queue": [
        *(email(n) for n in (1, 2, 3)),
        email(4, user_id="b"),
        email(5, 7, user_id="c"),
        email(6, user_id=None),
        *(
            email(n, status, user_id=user_id, provider_email_id=None)
            for n, status, user_id in [(7, 2, "u1"), (8, 7, "u1"), (9, 2, "c")]
        ),
    ],
    "events": [
        event("e1", 7),
        event("e1", 7),
        event("e4", 6, None),
        event("e6", 6),
        event(None, 6),
    ],
    "opt_outs": [opt_out(2, T2)],
}


def test_suppression_uses_most_severe_reason_and_earliest_time_across_reasons(report):
    actual = report(reports.suppression_list, **SUPPRESSION_INPUTS)
    assert actual == [("b", "complained", None, 1), ("u1", "unsubscribed", T1, 2)]


def test_suppression_applies_only_to_pending_unsent_emails_of_suppressed_users(report):
    assert report(reports.emails_to_hold_back, **SUPPRESSION_INPUTS) == [
        (7, "u1", 1, "unsubscribed", T1)
    ]


def test_counts_only_sends_strictly_after_first_opt_out(report):
    after_opt_out = T1 + 2 * HOUR - MICROSECOND
    queue = [
        email(1),
        email(2, created_at=T1),
        email(4, created_at=after_opt_out),
        email(3, created_at=after_opt_out),
    ]
    queue += [
        email(5, created_at=T2, provider_email_id=None),
        email(6, message_id=message_id(1).upper()),
    ]
    actual = report(
        reports.sends_after_opt_out, queue=queue, opt_outs=[opt_out(1), opt_out(2, T3)]
    )
    assert actual == [(3, "u1", 1, T1, 1, 1), (4, "u1", 1, T1, 1, 2)]


def test_campaign_audit_classifies_every_attribution_state(report):
    sends = [
        ("delayed", 5, T1),
        ("timeless", 4, None),
        ("sent", 7, T1),
        ("sent", 9, T1),
        ("sent", 4, T2),
    ]
    queue = [
        email(n, status, user_id=user, category_id=43, last_email_sent_at=sent_at)
        for n, (user, status, sent_at) in enumerate([*sends, (None, 4, T1)])
    ]
    members = [
        member(n, user)
        for n, user in enumerate([None, "other", "delayed", "timeless", "sent"])
    ]
    members += [
        member(5, "delayed", T1),
        member(6, "sent", T1, bonus_expires_at=None),
        member(7, "sent", T3),
    ]
    assert report(reports.campaign_stamp_audit, queue=queue, members=members) == [
        (0, "no_user", 0, 0, 0),
        (1, "not_mailed", 0, 0, 0),
        (2, "not_delivered", 1, 0, 0),
        (3, "no_send_time", 1, 1, 0),
        (4, "ready", 3, 3, 2),
        (5, "unsupported", 1, 0, 0),
        (6, "bad_window", 3, 3, 2),
        (7, "stamped", 3, 3, 2),
    ]


def test_before_and_after_windows_are_half_open_around_earliest_campaign_send(report):
    offsets = [
        -30 * DAY - MICROSECOND,
        -30 * DAY,
        0 * DAY,
        30 * DAY - MICROSECOND,
        30 * DAY,
    ]
    queue = [
        email(n, category_id=None, created_at=T1 + offset)
        for n, offset in enumerate(offsets)
    ]
    actual = report(
        reports.campaign_before_after,
        queue=[*queue, email(9, category_id=43, created_at=T1)],
        events=[event("e0", 9), event("e2", 8, None), event("e9", 9)],
        members=[
            member(1, "u1", T1),
            member(2, "u1", T3),
            member(3, "b", CUTOFF),
            member(4, "c"),
        ],
    )
    assert actual == [
        (CUTOFF.date(), 1, 0, 0, 0, 0, 0, None, None),
        (JANUARY, 1, 1, 0, 2, 1, 1, 0.0, 0.5),
    ]


def test_holdout_samples_ten_percent_per_stratum_rounded_up(report):
    inactive_users = [f"s{n}" for n in range(11)]
    users = [*inactive_users, "s0", "u1", "reader", "stamped", None]
    actual = report(
        reports.campaign_holdout_sample,
        members=[
            *(member(n, user) for n, user in enumerate(users)),
            member(99, "stamped", T1),
        ],
        queue=[email(1), email(2), email(3, user_id="reader")],
        events=[event("e1", 9), event("e2", 8), event("e3", 9)],
    )
    lowest_hash_users = sorted(
        inactive_users,
        key=lambda user: hashlib.sha256(f"holdout:{user}".encode()).digest(),
    )[:2]
    assert actual == sorted(
        [
            ("reader", "opened", 1),
            ("u1", "clicked", 1),
            *((u, "silent", 11) for u in lowest_hash_users),
        ]
    )


def test_funnel_infers_earlier_stages_and_separates_null_groups_from_subtotals(report):
    queue = [
        email(1),
        email(2),
        email(3, 9, category_id=None, created_at=None),
        email(4, provider_email_id=None),
    ]
    events = [event("e1", 8), event("e2", 4), event("e2", 4), event("e3", 7)]
    non_null_metrics = (2, 2, 1, 1, 0, 1, 0.5, 0.5)
    null_metrics = (1, 0, 0, 0, 1, 0, None, None)
    assert report(
        reports.delivery_funnel, queue=queue, events=events, opt_outs=[opt_out(2)]
    ) == [
        ("category", None, 1, *non_null_metrics),
        ("category", None, None, *null_metrics),
        ("month", JANUARY, None, *non_null_metrics),
        ("month", None, None, *null_metrics),
        ("month_category", JANUARY, 1, *non_null_metrics),
        ("month_category", None, None, *null_metrics),
        ("total", None, None, 3, 2, 1, 1, 1, 1, 0.5, 0.5),
    ]


def test_reputation_uses_seven_day_rolling_window_and_fills_date_gaps(report):
    queue = [
        email(1),
        email(2, 7),
        email(3, created_at=at("2024-01-09")),
        email(4, created_at=None),
    ]
    actual = report(
        reports.sender_reputation_daily,
        queue=queue,
        events=[event("e1", 7), event("e1", 6)],
    )
    assert actual == [
        (JANUARY, 2, 1, 1, 2, 0.5, 0.5),
        *((date(2024, 1, day), 0, 0, 0, 2, 0.5, 0.5) for day in range(2, 8)),
        (date(2024, 1, 8), 0, 0, 0, 0, None, None),
        (date(2024, 1, 9), 1, 0, 0, 1, 0.0, 0.0),
    ]


def test_delay_resolves_at_or_after_start_and_ties_prefer_bounce(report):
    events = [event(e, 5) for e in "aabcd"] + [
        event("a", 5, T3),
        event("a", 4),
        event("a", 7),
    ]
    events += [
        event("b", 4, T1 + 1.5 * SECOND),
        event("c", 4, T1 + 0.5 * SECOND),
        event("c", 7, T2),
    ]
    events += [event("d", 4, T1 - MICROSECOND), event("timeless", 5, None)]
    week_start = date(2024, 1, 8)
    assert report(reports.delay_outcomes, events=events) == [
        (week_start, "bounced", 1, 2, 0.0, 0.0),
        (week_start, "delivered", 2, 2, 1.0, 1.5),
        (week_start, "unresolved", 1, 1, None, None),
    ]


def test_timeline_does_not_infer_milestones_and_counts_distinct_timestamps(report):
    queue = [
        email(1),
        email(2, provider_email_id="e1"),
        email(3, provider_email_id=None),
    ]
    events = [event("e1", 9, t) for t in (T3, T2, T2, None)] + [
        event("e1", 8),
        event(None, 4),
    ]
    milestones = None, None, T2, T1, None, None, 2, 1
    actual = report(
        reports.email_timeline, queue=queue, events=events, opt_outs=[opt_out(2, T3)]
    )
    assert actual == [
        (1, *milestones, None),
        (2, *milestones, T3),
        (3, *[None] * 6, 0, 0, None),
    ]


def test_transitions_break_ties_by_status_and_use_earliest_ingestion_time(report):
    events = [
        event("a", 9),
        event("a", 4, created_at=T2),
        event("a", 9, T1 + SECOND, created_at=None),
    ]
    events += [
        event("b", 4),
        event("b", 4, created_at=T3),
        event("b", 9, T1 + 3 * SECOND),
        event("b", None),
    ]
    actual = report(reports.status_transitions, events=events)
    assert actual == [(4, 9, 2, 2, 1.5, 1), (9, 9, 1, 1, 1.0, 0)]


def test_tied_users_share_decile_and_category_ties_prefer_lowest_id(report):
    queue = [email(n, category_id=c) for n, c in enumerate([7, 5, None, None])]
    queue += [
        email(4, user_id="a"),
        email(5, user_id="b"),
        email(6, user_id="c", category_id=None),
    ]
    events = [
        event("e0", 8, T2),
        *(event(f"e{n}", 9) for n in (1, 1, 2, 3)),
        event("e6", 9, None),
    ]
    assert report(reports.user_engagement_profile, queue=queue, events=events) == [
        ("a", 1, 0, 0, None, None, 1),
        ("b", 1, 0, 0, None, None, 1),
        ("c", 1, 1, 0, None, None, 6),
        ("u1", 4, 4, 1, T2, 5, 8),
    ]


def test_retention_includes_inactive_months_and_ignores_out_of_range_activity(report):
    november_end = at("2023-12-01") - MICROSECOND
    queue = [
        email(1, created_at=november_end),
        email(2, user_id="b", created_at=november_end),
        email(3),
    ]
    events = [
        event("e1", 9),
        event("e3", 8),
        event("e2", 9, AS_OF),
        event("e2", 9, CUTOFF),
    ]
    cohort = date(2023, 11, 1)
    actual = report(reports.cohort_retention, queue=queue, events=events)
    assert actual == [
        (cohort, 0, 2, 0, 0.0),
        (cohort, 1, 2, 0, 0.0),
        (cohort, 2, 2, 1, 0.5),
    ]


def test_per_user_send_hour_requires_three_reads_and_ties_prefer_earliest_hour(report):
    reads = [("u1", 9), ("u1", 3), ("u1", 5), ("b", 9), ("b", 1)]
    queue = [email(n, user_id=user) for n, (user, _) in enumerate(reads)]
    queue += [
        email(8, user_id="b", provider_email_id="e4"),
        email(9, user_id="c", provider_email_id=None),
    ]
    events = [
        event(f"e{n}", 9, T1 + hours * HOUR) for n, (_, hours) in enumerate(reads)
    ]
    actual = report(
        reports.best_send_hour, queue=queue, events=[*events, event("e4", 8, T2)]
    )
    assert actual == [
        ("b", 2, 17, "overall"),
        ("c", 0, 17, "overall"),
        ("u1", 3, 11, "user"),
    ]


def test_dead_letters_are_deduplicated_by_record_id_and_body(report):
    zero_id_body = make_message_body(0)
    bad_time_body = make_message_body(time="2024")
    bodies = [
        None,
        None,
        zero_id_body,
        bad_time_body,
        make_message_body("0", kind=[]),
        "null",
    ]
    messages = [
        *(message("r", body) for body in bodies),
        message("r", None) | {"received_at": T2},
    ]
    assert report(jobs.dead_letter_messages, messages=messages) == [
        ("r", "null", "parse_error", 1, T1, T1),
        ("r", bad_time_body, "bad_time", 1, T1, T1),
        ("r", zero_id_body, "missing_properties", 1, T1, T1),
        ("r", None, "parse_error", 3, T1, T2),
    ]


def test_key_rotation_distinguishes_old_new_both_and_neither(report, spark):
    def make_signed_delivery(delivery_id, body, *secrets, age=0):
        callback = delivery(delivery_id, body, T1 + delivery_id * MINUTE, age)
        signed_content = f"w1.{callback['headers']['svix-timestamp']}.{body}"
        signature_header = " ".join(
            f"v1,{compute_signature(signed_content, secret)}" for secret in secrets
        )
        return override_headers(callback, svix_signature=signature_header)

    new_key = SIGNING_KEY.material
    old_key = OLD_SAMPLE_SECRET.encode()
    deliveries = [
        make_signed_delivery(0, "[]", new_key),
        make_signed_delivery(1, "{}", old_key, old_key),
        make_signed_delivery(2, "1", old_key, age=300),
    ]
    deliveries += [
        make_signed_delivery(3, "{}", old_key, new_key),
        make_signed_delivery(4, "{", old_key, new_key),
        make_signed_delivery(5, "{}", old_key, age=301),
    ]
    deliveries.append(delivery(6, "{}") | {"headers": None})
    actual = report(reports.signing_key_rotation, deliveries=deliveries)
    assert actual == [(T1.date(), 7, 1, 2, 1, 3, T1 + 2 * MINUTE)]
    with pytest.raises(ValueError, match="key is missing"):
        callbacks.audit_key_rotation(
            table(spark, "webhook_deliveries", []), SIGNING_KEY, None
        )


def test_schema_drift_handles_arbitrary_nesting_and_keeps_last_duplicate_key(report):
    bodies = [
        r'{"type": "t", "a": 1, "a": [-2.5e3, "x\": \"y", null, 7], "b": {"c": true}}',
        '{"type":"t","b.c":false,"b":{"c":true}}',
        "[" * 7 + "]" * 7,
        "{",
    ]
    actual = report(reports.webhook_schema_drift, deliveries=make_callbacks(*bodies))
    assert [row[:5] for row in actual] == [
        ("t", "$", "object", 2, 1.0),
        ("t", "$.a", "array", 1, 0.5),
        *(
            ("t", "$.a[]", json_type, 1, 0.5)
            for json_type in ("null", "number", "string")
        ),
        ("t", "$.b", "object", 2, 1.0),
        ("t", "$.b.c", "boolean", 2, 1.0),
        ("t", "$.type", "string", 2, 1.0),
        *((None, "$" + "[]" * depth, "array", 1, 1.0) for depth in range(7)),
    ]
