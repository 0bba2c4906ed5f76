"""Tests for joining emails to events received within an hour of their creation."""

import pytest

from mailtrail.functions.times import HOUR, MINUTE, SECOND
from mailtrail.operators import deadlines
from mailtrail.scale.joins import join_skewed
from tests.builders import T1, at, email, event, table
from tests.compare import rows


def run_deadline_match(spark, emails, events, how="left"):
    emails_df = deadlines.add_deadlines(table(spark, "email_queue", emails), HOUR)
    spans_df = deadlines.event_spans(table(spark, "email_events", events), HOUR)
    return deadlines.match_timely_events(emails_df, spans_df, HOUR, how)


def test_most_emails_are_not_replicated_for_the_join(spark, monkeypatch):
    left_row_counts = []

    def spy_join_skewed(left, *args):
        left_row_counts.append(left.count())
        return join_skewed(left, *args)

    monkeypatch.setattr(deadlines, "join_skewed", spy_join_skewed)
    run_deadline_match(
        spark, [email(n, created_at=T1 + n * HOUR) for n in range(24)], []
    )
    assert left_row_counts == [27]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_window_bounds_are_inclusive_at_any_time_of_day(spark, how):
    times = [at("1969-12-31 12:00") + n * 30 * MINUTE for n in range(48)]
    lags = [-SECOND, 0 * SECOND, HOUR, HOUR + SECOND]
    cases = list(enumerate((time, lag) for time in times for lag in lags))
    emails = [email(n, created_at=time) for n, (time, _) in cases]
    events = [event(f"e{n}", 4, time + lag) for n, (time, lag) in cases]
    matched_df = run_deadline_match(spark, emails, events, how).filter("answered")
    assert rows(matched_df, "id") == [(n,) for n, (_, lag) in cases if lag in lags[1:3]]


def test_handles_nulls_duplicates_and_shared_provider_id(spark):
    emails = [
        *[email(1, created_at=T1)] * 2,
        email(2, provider_email_id="e1", created_at=T1 + 3 * HOUR),
        email(3, provider_email_id=None, created_at=T1),
        email(4, created_at=None),
        email(5, created_at=T1),
    ]
    events = [event("e1", 5), event("e1", 4, T1 + 3 * HOUR)] * 2
    events += [event(None, 4), event("e5", None), event("e5", 4, None)]
    actual = rows(
        run_deadline_match(spark, emails, events), "id", "answered", "delay_reported"
    )
    assert actual == [(1, False, True), (2, True, False), (5, False, False)]
    assert run_deadline_match(spark, [], events).isEmpty()
