"""Jobs that maintain the reactivation campaign members table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.operators.campaign import (
    apply_bonus_windows,
    get_first_campaign_sends,
    merge_existing_bonus_windows,
    build_new_members,
    users_at_risk,
)
from mailtrail.plans.results import JobResult, finish_job, publish_updated_table
from mailtrail.sources.folders import materialize
from mailtrail.sources.following import detect_source_changes
from mailtrail.sources.store import TableStore


def run_campaign_attribution(
    members: DataFrame,
    queue: DataFrame,
    output: str,
    as_of: datetime,
    run_id: str | None = None,
    category_id: int = rules.CAMPAIGN_CATEGORY,
) -> JobResult:
    """Set the send time and bonus window of members with no send time, and publish the full table.

    Never loop on `more_to_process`: a member whose email has no send time matches on every run.
    """
    table = TableStore(members.sparkSession, output).members
    updated_members = apply_bonus_windows(
        members, get_first_campaign_sends(queue, category_id), as_of
    )
    return publish_updated_table(
        "campaign attribution", table, updated_members, as_of, run_id
    )


def run_enrolment(
    members: DataFrame,
    queue: DataFrame,
    events: DataFrame,
    opt_outs: DataFrame,
    output: str,
    as_of: datetime,
) -> JobResult:
    """Enrol inactive users in the campaign, with no send time yet, and return those users.

    New and changed rows of `members` are upserted first, preserving existing send times and bonus
    windows. No user is enrolled twice.
    """
    table = TableStore(members.sparkSession, output).members
    with detect_source_changes(
        table, members, merge_existing_bonus_windows
    ) as source_changes:
        if source_changes is not None:
            table.upsert(source_changes)
    current_members = table.read()
    at_risk_users = materialize(
        users_at_risk(queue, events, current_members, opt_outs, as_of), "users-at-risk"
    )
    enrolled = table.upsert(build_new_members(at_risk_users, current_members, as_of))
    return finish_job(
        "enrolment", at_risk_users, enrolled.agg(F.count("*").alias("enrolled"))
    )
