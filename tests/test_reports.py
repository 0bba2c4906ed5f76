"""Edge-case tests for the more complex reports, with hand-computed expected values."""

from datetime import date

import pytest

from mailtrail.functions.times import DAY, HOUR, MICROSECOND, SECOND
from mailtrail.reports import (
    campaign,
    compliance,
    deliverability,
    engagement,
    lifecycle,
    payloads,
)
from tests.builders import (
    AS_OF,
    SIGNING_KEY,
    T1,
    at,
    delivery,
    email,
    event,
    opt_out,
    make_payload,
    table,
)
from tests.compare import rows


@pytest.fixture
def queue(spark):
    return lambda records: table(spark, "email_queue", list(records))


@pytest.fixture
def log(spark):
    return lambda records: table(spark, "email_events", list(records))


@pytest.fixture
def windows(spark):
    def make_members_df(*bonus_windows):
        columns = ["id", "user_id", "bonus_start_at", "bonus_expires_at"]
        records = [
            dict(zip(columns, (member_id, *window)))
            for member_id, window in enumerate(bonus_windows)
        ]
        return table(spark, "campaign_members", records)

    return make_members_df


def test_status_history_only_increases_in_priority_except_between_bounce_and_complaint(
    log,
):
    status_hours = [
        (5, 0),
        (4, 1),
        (9, 1),
        (4, 2),
        (9, 2),
        (7, 3),
        (8, 4),
        (7, 4),
        (6, 5),
    ]
    history = lifecycle.build_status_history(
        log(event("e1", s, T1 + n * HOUR) for s, n in status_hours)
    )
    assert rows(history, "version", "status_id", "valid_from", "valid_to") == [
        (1, 5, T1, T1 + HOUR),
        (2, 9, T1 + HOUR, T1 + 3 * HOUR),
        (3, 7, T1 + 3 * HOUR, T1 + 5 * HOUR),
        (4, 6, T1 + 5 * HOUR, None),
    ]


def test_bounce_streak_ends_on_delivery_but_not_on_missing_outcome(queue, log):
    outcomes = [(1, 7), (2, 5), (3, 4), (3, 7), (4, 9), (5, 7), (6, 4), (7, 7), (8, 7)]
    events = log(event(f"e{queue_id}", status) for queue_id, status in outcomes)
    streaks = deliverability.bounce_streaks(queue(map(email, range(1, 10))), events)
    assert rows(streaks, "first_id", "bounces", "ongoing") == [
        (1, 2, False),
        (7, 2, True),
    ]


def test_requeued_email_latency_is_measured_to_next_delivery(queue, log):
    sends = [(1, 0), (2, 20), (3, 50), (4, 51)]
    emails = queue(
        email(n, provider_email_id="e", created_at=T1 + s * SECOND) for n, s in sends
    )
    events = log(event("e", 4, T1 + s * SECOND) for s in (10, 50))
    assert rows(deliverability.latency_percentiles(emails, events)) == [
        (1, "delivered", 3, 10.0, 30.0, 30.0)
    ]


def test_send_pressure_includes_seven_day_boundary_and_excludes_same_timestamp(
    spark, queue, log
):
    offsets = [0 * DAY, 0 * DAY, 7 * DAY, 7 * DAY + MICROSECOND]
    emails = queue(email(n, created_at=T1 + offset) for n, offset in enumerate(offsets))
    opt_outs = table(spark, "unsubscribes", [opt_out(2)])
    fatigue = engagement.compute_send_fatigue(
        emails, log([event("e0", 9)] * 2), opt_outs
    )
    assert rows(fatigue, "pressure", "emails", "engaged", "unsubscribed") == [
        (0, 2, 1, 0),
        (1, 1, 0, 0),
        (2, 1, 0, 1),
    ]


def test_open_burst_ignores_duplicates_and_excludes_one_minute_boundary(log):
    status_seconds = [(9, 0), (8, 0), (9, 1), (9, 1), (9, 2)]
    events = [
        event(email_id, s, T1 + n * SECOND)
        for email_id in ("in", "out")
        for s, n in status_seconds
    ]
    events += [
        event("in", 9, T1 + 60 * SECOND - MICROSECOND),
        event("out", 9, T1 + 60 * SECOND),
    ]
    assert rows(engagement.open_bursts(log(events))) == [("in", 5, T1, 5, 1)]


def test_survival_curve_drops_censored_emails_from_risk_set(queue, log):
    events = [event(f"e{n}", 4, T1) for n in (1, 2, 3)] + [
        event("e4", 4, AS_OF - 2 * HOUR)
    ]
    events += [
        event("e1", 9, T1 + HOUR),
        event("e2", 8, T1 + 5 * HOUR),
        event("e3", 9, T1 - HOUR),
    ]
    curve = engagement.estimate_time_to_open(
        queue(map(email, range(1, 5))), log(events), AS_OF
    )
    assert rows(curve) == [(1, 1, 4, 1, 0.75), (1, 5, 2, 1, 0.375)]


def test_last_touch_thirty_day_lookback_includes_both_bounds(spark, queue):
    offsets = [-30 * DAY - MICROSECOND, -30 * DAY, 0 * DAY, 0 * DAY, MICROSECOND]
    emails = queue(email(n, created_at=T1 + offset) for n, offset in enumerate(offsets))
    touches = compliance.attribute_last_touch(
        table(spark, "unsubscribes", [opt_out(0), opt_out(9)]), emails
    )
    assert rows(touches, "linked_id", "last_id", "emails_30d") == [
        (0, 3, 3),
        (None, None, 0),
    ]


def test_active_bonus_windows_count_distinct_users_and_fill_date_gaps(windows):
    members = windows(
        ("u1", at("2024-01-01 12:00"), at("2024-01-03")),
        ("u1", at("2024-01-02"), at("2024-01-02 01:00")),
        (None, at("2024-01-04"), at("2024-01-04 01:00")),
        ("reversed", at("2024-01-09"), at("2024-01-08")),
    )
    assert rows(campaign.count_active_bonus_windows(members)) == [
        (date(2024, 1, 1), 1, 1, 1, 0),
        (date(2024, 1, 2), 2, 1, 1, 2),
        (date(2024, 1, 3), 0, 0, 0, 0),
        (date(2024, 1, 4), 1, 0, 1, 1),
    ]


def test_bonus_window_counts_engagements_for_unique_and_shared_email_ids(
    windows, queue, log
):
    members = windows(*((f"u{n}", T1, T1 + DAY) for n in range(20)))
    emails = [email(n, user_id=f"u{n}", provider_email_id="shared") for n in range(20)]
    events = [
        event("shared", 9, T1 + offset) for offset in (-MICROSECOND, HOUR, HOUR, DAY)
    ]
    tables = queue([*emails, email(99, user_id="u0")]), log(
        [*events, event("e99", 8, T1)]
    )
    counts = rows(campaign.count_bonus_window_engagements(members, *tables))
    assert [row[2:] for row in counts] == [(1, 1, T1)] + [(1, 0, T1 + HOUR)] * 19


def test_accounts_are_linked_transitively_by_shared_addresses(spark, queue):
    # These addresses are synthetic test data.
    recipients = [
        ["a@x.example"],
        [" A@X.example", "b@x.example"],
        ["b@x.example"],
        ["no"],
        ["no"],
    ]
    deliveries = [
        delivery(n, make_payload(email_id=f"e{n}", to=to))
        for n, to in enumerate(recipients)
    ]
    emails = queue(email(n, user_id=f"u{n}") for n in range(5))
    groups = payloads.find_linked_accounts(
        table(spark, "webhook_deliveries", deliveries), SIGNING_KEY, emails
    )
    assert [row[1:] for row in rows(groups)] == [("u0", 3, 2)] * 3 + [
        ("u3", 1, 0),
        ("u4", 1, 0),
    ]
