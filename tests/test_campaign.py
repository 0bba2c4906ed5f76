"""Tests for campaign attribution and member enrolment."""

from mailtrail.dataset import Dataset
from mailtrail.functions.times import DAY
from mailtrail.plans.campaign import run_campaign_attribution, run_enrolment
from mailtrail.sources.store import TableStore
from tests.builders import AS_OF, T1, T2, T3, email, table
from tests.compare import assert_tables_equal, rows


def test_attribution_sets_timestamps_for_eligible_members(spark, output):
    sends = [
        ("several", 4, T2),
        ("several", 9, T1),
        ("several", 8, None),
        ("bounced", 7, T2),
    ]
    sends += [
        ("delayed", 5, T1),
        ("timeless", 4, None),
        ("stamped", 4, T1),
        (None, 4, T1),
    ]
    queue = [
        email(
            email_id, status, user_id=user, category_id=43, last_email_sent_at=sent_at
        )
        for email_id, (user, status, sent_at) in enumerate(sends)
    ]
    queue.append(email(99, 4, user_id="other mail", last_email_sent_at=T1))
    users = ["several", "several", "bounced", "delayed", "other mail", None]
    members = [
        {"id": member_id, "user_id": user} for member_id, user in enumerate(users)
    ]
    members.append({"id": 6, "user_id": "timeless", "bonus_start_at": T3})
    members.append({"id": 7, "user_id": "stamped", "email_sent_at": T3})
    queue = table(spark, "email_queue", queue)
    members = table(spark, "campaign_members", members)

    first = run_campaign_attribution(members, queue, output, AS_OF)
    assert [row[2:] for row in rows(first.rows)] == [
        *[(T1, T1, T1 + 7 * DAY, AS_OF)] * 2,
        (T2, T2, T2 + 7 * DAY, AS_OF),
        *[(None, None, None, None)] * 3,
        (None, None, None, AS_OF),
        (T3, None, None, None),
    ]
    second = run_campaign_attribution(first.rows, queue, output, AS_OF)
    assert (first.summary["batch_size"], second.summary["batch_size"]) == (4, 1)
    assert_tables_equal(second.rows, first.rows)


def test_enrolment_is_idempotent_and_assigns_new_ids(spark, awkward_data, output):
    data = Dataset(spark, awkward_data)
    tables = data.members, data.queue, data.events, data.opt_outs
    first, second = (run_enrolment(*tables, output, AS_OF) for _ in range(2))
    assert first.summary["enrolled"] > 1 and second.summary["enrolled"] == 0

    before = rows(data.members)
    after = rows(TableStore(spark, output).members.read())
    first_id = before[-1][0] + 1
    users = enumerate(rows(first.rows, "user_id"), first_id)
    assert after == before + [
        (new_id, user, None, None, None, AS_OF) for new_id, (user,) in users
    ]
