"""Tests that sketch estimates stay within their error bounds relative to exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from pathlib import Path

from pyspark.sql import functions as F

from mailtrail.functions.times import timestamp_literal
from mailtrail.sketches import audiences, queries, screen, traffic
from mailtrail.sql_specs import load_spec
from tests.builders import T1
from tests.compare import rows, run_sql


def is_close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (exact if scale is None else scale))


def group_values_by_key(pairs):
    grouped = defaultdict(set)
    for key, value in pairs:
        grouped[key].add(value)
    return grouped


def test_rolling_reach(spark, any_data):
    sql = f"SELECT webhook_received_at::DATE, user_id FROM ({load_spec('user_engagements')})"
    users = group_values_by_key(rows(run_sql(any_data, sql)))
    estimates = rows(queries.approx_rolling_reach(spark, any_data))
    assert [day for day, *_ in estimates] == sorted(users)
    for day, *reach in estimates:
        for estimate, window_days in zip(reach, (1, 7, 30)):
            exact = set().union(
                *(users[day - timedelta(days_ago)] for days_ago in range(window_days))
            )
            assert is_close(estimate, len(exact))


def test_audience_overlap(spark, any_data):
    sql = """SELECT category_id, user_id FROM email_queue
        WHERE category_id IS NOT NULL AND user_id IS NOT NULL AND provider_email_id IS NOT NULL"""
    users = group_values_by_key(rows(run_sql(any_data, sql)))
    estimates = rows(queries.approx_audience_overlap(spark, any_data))
    assert [row[:2] for row in estimates] == list(combinations(sorted(users), 2))
    for a, b, users_a, users_b, overlap in estimates:
        assert is_close(users_a, len(users[a])) and is_close(users_b, len(users[b]))
        assert is_close(overlap, len(users[a] & users[b]), len(users[a] | users[b]))


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    queue = spark.range(400_000).select(
        F.hex("id").alias("provider_email_id"),
        F.hex(F.col("id") % 300_000).alias("user_id"),
        F.floor(F.col("id") / 200_000).alias("category_id"),
    )
    [(_, _, users_a, users_b, overlap)] = rows(
        audiences.estimate_audience_overlap(queue)
    )
    assert is_close(users_a, 200_000) and is_close(users_b, 200_000)
    assert is_close(overlap, 100_000, 300_000)

    open_event_cols = {
        "status_id": F.lit(9),
        "webhook_received_at": timestamp_literal(T1),
    }
    events = queue.select("provider_email_id").withColumns(open_event_cols)
    sketches = audiences.build_daily_reach_sketches(queue, events)
    assert len(sketches.first()["sketch"]) < 17_000
    assert is_close(
        audiences.estimate_rolling_reach(sketches).first()["users_30d"], 300_000
    )


def test_ingest_lag(spark, any_data):
    sql = """SELECT created_at::DATE, list(lag ORDER BY lag) FROM (
        SELECT *, (epoch_us(created_at) - epoch_us(webhook_received_at)) / 1e6 AS lag
        FROM email_events) WHERE lag IS NOT NULL GROUP BY 1"""
    exact = dict(rows(run_sql(any_data, sql)))
    estimates = rows(queries.approx_ingest_lag(spark, any_data))
    assert [day for day, *_ in estimates] == list(exact)
    for day, count, *percentiles, max_lag in estimates:
        lags = exact[day]
        assert (count, max_lag) == (len(lags), lags[-1])
        for estimate, quantile in zip(percentiles, (0.5, 0.95, 0.99)):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


def assert_counts_within_tolerance(estimates, exact_counts):
    monthly_totals = Counter()
    for (month, _), count in exact_counts.items():
        monthly_totals[month] += count
    estimated_counts = {
        (month, email_id): estimate for month, email_id, estimate, _ in estimates
    }
    assert all(total == monthly_totals[month] for month, _, _, total in estimates)
    for key, count in exact_counts.items():
        tolerance = 0.001 * monthly_totals[key[0]]
        if key in estimated_counts:
            assert (
                count >= tolerance and abs(estimated_counts[key] - count) <= tolerance
            )
        else:
            assert count < 2 * tolerance


def test_heavy_hitter_emails(spark, any_data):
    sql = """SELECT date_trunc('month', webhook_received_at)::DATE, provider_email_id
        FROM email_events WHERE provider_email_id IS NOT NULL AND webhook_received_at IS NOT NULL"""
    counts = Counter(rows(run_sql(any_data, sql)))
    assert_counts_within_tolerance(
        rows(queries.approx_noisy_emails(spark, any_data)), counts
    )


def test_heavy_hitter_emails_with_far_more_ids_than_counters(spark):
    row_id = F.col("id")
    email_id = (
        F.when(row_id % 500 < 100, row_id % 500).otherwise(row_id + 500).cast("string")
    )
    events = spark.range(500_000).select(
        email_id.alias("provider_email_id"),
        timestamp_literal(T1).alias("webhook_received_at"),
    )
    month = T1.date().replace(day=1)
    counts = Counter(
        (month, value) for value in events.toArrow()["provider_email_id"].to_pylist()
    )
    assert_counts_within_tolerance(
        rows(traffic.find_heavy_hitter_emails(events)), counts
    )


def test_bloom_filter_has_no_false_negatives(spark, any_data):
    sql = f"""SELECT valid_id, count(*), bool_or(known) FROM ({load_spec('known_requests')})
        WHERE valid_id IS NOT NULL GROUP BY 1"""
    exact = rows(run_sql(any_data, sql))
    estimates = rows(queries.approx_known_message_screen(spark, any_data))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    confusion_matrix = Counter(
        (actual[2], predicted[2]) for actual, predicted in zip(exact, estimates)
    )
    assert confusion_matrix[True, False] == 0
    assert (
        confusion_matrix[False, True]
        <= 0.02 * (confusion_matrix[False, True] + confusion_matrix[False, False]) + 3
    )


def test_persisted_bloom_filter_is_compact_with_low_false_positive_rate(spark, output):
    ids_df = spark.range(400_000).withColumn("message_id", F.md5(F.hex("id")))
    screen.build_bloom_filter(ids_df.filter("id < 200000")).write.parquet(output)
    assert sum(path.stat().st_size for path in Path(output).iterdir()) < 3 * 200_000
    positives_df = screen.probe_bloom_filter(ids_df, spark.read.parquet(output)).filter(
        "maybe_known"
    )
    assert positives_df.filter("id < 200000").count() == 200_000
    assert positives_df.filter("id >= 200000").count() < 0.005 * 200_000
