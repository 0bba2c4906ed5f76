"""Tests for physical plans: predicate pushdown, column pruning, shuffles and redundant work."""

import re

import pytest

from mailtrail.operators import queries as steps
from mailtrail.reports import queries as reports
from mailtrail.scale.sequences import HOT_ROWS_SETTING
from mailtrail.sketches import queries as sketches
from tests.builders import override_conf
from tests.compare import get_explain_output, capture_write_plans


@pytest.fixture
def plan(spark, awkward_data):
    def explain_query(query):
        with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            return get_explain_output(query(spark, awkward_data))

    return explain_query


@pytest.mark.parametrize(
    "query", [steps.classify_webhooks, steps.valid_messages, steps.validate_message_ids]
)
def test_body_is_parsed_once_without_shuffle(plan, query):
    plan_text = plan(query)
    assert plan_text.count("parseJson") == 1 and "Exchange" not in plan_text


def test_signature_is_computed_once_despite_downstream_filters(plan):
    plan_text = plan(reports.recipient_domain_deliverability)
    assert plan_text.count("sha2(") == 2 and plan_text.count("parseJson") == 1


def test_reconciliation_uses_predicate_pushdown_and_partial_aggregation(plan):
    plan_text = plan(steps.status_changes)
    assert (
        "In(status_id, [4,5,6,7,8,9])" in plan_text
        and "GreaterThanOrEqual(created_at" in plan_text
    )
    assert "partial_max" in plan_text and "Window" not in plan_text
    assert "message_id" not in plan_text and "updated_at" not in plan_text


def test_top_links_are_limited_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan(reports.top_clicked_links))


def test_fatigue_report_scans_event_log_once_with_hot_key(spark, awkward_data):
    with override_conf(
        spark, {HOT_ROWS_SETTING: 5}
    ), capture_write_plans() as write_plans:
        final_plan = get_explain_output(
            reports.send_frequency_fatigue(spark, awkward_data), "simple"
        )
    plans = [final_plan, *(plan_text for _, plan_text in write_plans)]
    scans = re.findall(
        r"FileScan parquet \[provider_email_id#\d+,status_id", "".join(plans)
    )
    assert len(plans) > 2 and len(scans) == 1


def test_audience_overlap_avoids_window_over_sketches(spark, awkward_data):
    with capture_write_plans() as write_plans:
        final_plan = get_explain_output(
            sketches.approx_audience_overlap(spark, awkward_data), "simple"
        )
    plans = [final_plan, *(plan_text for _, plan_text in write_plans)]
    assert not any(
        "Window" in plan_text and "sketch" in plan_text for plan_text in plans
    )
