"""Test models against simple baselines on a time-based holdout and check for data leakage."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mailtrail.dataset import Dataset
from mailtrail.functions.times import DAY, HOUR, timestamp_literal
from mailtrail.models import (
    email_scores,
    forecast,
    queries,
    recommendations,
    segments,
    user_scores,
)
from mailtrail.sql_specs import load_spec
from tests.builders import AS_OF, at, email, event, table
from tests.compare import assert_tables_equal, rows, run_sql

JANUARY = at("2024-01-01")
DECEMBER = at("2023-12-01")
SHARE_COLUMNS = ["open_share", "click_share", "bounce_share"]

EMAILS_SQL = f"""
SELECT *, created_at < '2024-01-01' AS past, seen && [8, 9] AS engaged,
    EXISTS (FROM email_events e WHERE e.provider_email_id = q.provider_email_id
        AND e.status_id IN (8, 9) AND e.created_at < '2024-01-01') AS engaged_in_time,
    unsubscribed_at IS NOT NULL AS unsubscribed,
    coalesce(unsubscribed_at < '2024-01-01', false) AS unsubscribed_in_time
FROM ({load_spec("email_facts")}) q
WHERE user_id IS NOT NULL AND provider_email_id IS NOT NULL AND created_at IS NOT NULL
ORDER BY id
"""


@pytest.fixture(scope="module")
def data(spark, medium_data):
    return Dataset(spark, medium_data)


def auc(labels, scores):
    labels = np.asarray(labels, bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].mean() - (positives + 1) / 2) / (len(labels) - positives)


def to_sorted_pandas(df, key):
    return df.toArrow().sort_by(key).to_pandas()


def split_train_test(data_dir):
    emails = run_sql(data_dir, EMAILS_SQL).to_pandas()
    return emails[emails.past], emails[~emails.past]


def filter_before_cutoff(df, column, cutoff):
    return df.where(F.col(column) < timestamp_literal(cutoff))


def test_open_propensity_beats_user_rate_baseline(spark, large_data):
    train, test = split_train_test(large_data)
    scored = to_sorted_pandas(queries.open_propensity_model(spark, large_data), "id")
    assert list(scored.id) == list(test.id) and list(scored.engaged) == list(
        test.engaged
    )
    history = train.groupby("user_id").engaged_in_time
    baseline = test.user_id.map((history.sum() + 1) / (history.size() + 2)).fillna(0.5)
    assert auc(scored.engaged, scored.score) > auc(test.engaged, baseline)


def test_unsubscribe_risk_matches_category_baseline_and_is_calibrated(
    spark, large_data
):
    train, test = split_train_test(large_data)
    scored = to_sorted_pandas(queries.unsubscribe_risk_model(spark, large_data), "id")
    assert list(scored.unsubscribed) == list(test.unsubscribed)
    base_rate = train.unsubscribed_in_time.mean()
    category_rates = train.groupby("category_id").unsubscribed_in_time.mean()
    baseline = test.category_id.map(category_rates).fillna(base_rate)
    assert (
        auc(scored.unsubscribed, scored.score)
        >= auc(test.unsubscribed, baseline) - 0.01
    )
    assert base_rate / 2 < scored.score.mean() < base_rate * 2


def test_email_models_match_baselines_without_recent_training_data(
    spark, large_data, tmp_path
):
    data = Dataset(spark, large_data)
    gap_start = JANUARY - 120 * DAY
    created_at = F.col("created_at")
    queue = data.queue.where(
        (created_at < timestamp_literal(gap_start))
        | (created_at >= timestamp_literal(JANUARY))
    )
    train, test = split_train_test(large_data)
    train = train[train.created_at < gap_start]

    open_scores = to_sorted_pandas(
        email_scores.train_open_propensity(
            queue, data.events, JANUARY, f"{tmp_path}/a"
        ),
        "id",
    )
    history = train.groupby("user_id").engaged_in_time
    baseline = test.user_id.map((history.sum() + 1) / (history.size() + 2)).fillna(0.5)
    assert (
        auc(open_scores.engaged, open_scores.score)
        >= auc(test.engaged, baseline) - 0.01
    )

    risk_scores = email_scores.train_unsubscribe_risk(
        queue, data.events, data.opt_outs, JANUARY, f"{tmp_path}/b"
    )
    risk_scores = to_sorted_pandas(risk_scores, "id")
    base_rate = train.unsubscribed_in_time.mean()
    category_rates = train.groupby("category_id").unsubscribed_in_time.mean()
    baseline = test.category_id.map(category_rates).fillna(base_rate)
    assert (
        auc(risk_scores.unsubscribed, risk_scores.score)
        >= auc(test.unsubscribed, baseline) - 0.03
    )
    assert base_rate / 2 < risk_scores.score.mean() < base_rate * 2


def test_email_scores_have_no_leakage_and_match_after_model_reload(data, tmp_path):
    full_inputs = data.events, data.opt_outs
    truncated_inputs = [
        filter_before_cutoff(df, "created_at", JANUARY) for df in full_inputs
    ]
    full, truncated = (
        to_sorted_pandas(
            email_scores.train_unsubscribe_risk(
                data.queue, *inputs, JANUARY, f"{tmp_path}/{n}"
            ),
            "id",
        )
        for n, inputs in enumerate([full_inputs, truncated_inputs])
    )
    reloaded = to_sorted_pandas(
        email_scores.score_emails(data.queue, f"{tmp_path}/0"), "id"
    )
    assert np.allclose(full.score, truncated.score, rtol=1e-6)
    assert np.allclose(full.score, reloaded.set_index("id").score[full.id], rtol=1e-9)


def test_churn_risk_beats_recency_baseline(spark, large_data):
    sql = f"""
        SELECT user_id, max(t) FILTER (t < '2023-12-01') AS last_engaged_at,
            max(t) < '2023-12-01' AS lapsed
        FROM (SELECT user_id, webhook_received_at AS t FROM ({load_spec("user_engagements")}))
        GROUP BY user_id HAVING last_engaged_at IS NOT NULL"""
    result = queries.user_lapse_model(spark, large_data)
    assert_tables_equal(result.drop("score"), run_sql(large_data, sql))
    scored = to_sorted_pandas(result, "user_id")
    recency = -scored.last_engaged_at.astype("int64")
    assert auc(scored.lapsed, scored.score) > auc(scored.lapsed, recency)


def test_user_models_and_forecast_have_no_leakage(data):
    def run_models(events):
        return [
            user_scores.predict_churn_risk(data.queue, events, DECEMBER).select(
                "user_id", F.round("score", 8)
            ),
            recommendations.recommend_categories(data.queue, events, DECEMBER),
            forecast.forecast_volume(events, DECEMBER).drop("actual"),
        ]

    truncated_events = filter_before_cutoff(
        data.events, "webhook_received_at", DECEMBER
    )
    for full, truncated in zip(run_models(data.events), run_models(truncated_events)):
        assert_tables_equal(full, truncated)


def test_uplift_recovers_simulated_treatment_effect(spark):
    """Treatment raises the response rate from 20% to 80%, but only for previously engaged users."""
    rng, start = random.Random(3), at("2023-10-01")
    queue, events = [], []
    for i in range(800):
        user, is_engaged, is_treated = f"u{i}", i % 2, i // 2 % 2
        responds = rng.random() < (0.8 if is_engaged and is_treated else 0.2)
        sends = [(-days * DAY, 1, is_engaged) for days in (9, 19, 29)] + [
            (5 * DAY, 1, responds)
        ]
        sends += [(days * DAY, 1, is_engaged) for days in (94, 104, 114)]
        for offset, category, is_opened in sends + [(0 * DAY, 43, False)] * is_treated:
            row = email(
                len(queue),
                user_id=user,
                category_id=category,
                created_at=start + offset,
            )
            queue.append(row)
            events += [
                event(row["provider_email_id"], 9, start + offset + HOUR)
            ] * is_opened
    members = [{"id": i, "user_id": f"u{i % 801}"} for i in range(900)]
    tables = zip(
        ["campaign_members", "email_queue", "email_events"], [members, queue, events]
    )
    result = user_scores.estimate_campaign_uplift(
        *(table(spark, *args) for args in tables), AS_OF
    )
    uplift = dict(rows(result, "user_id", "uplift"))
    unengaged_uplift, engaged_uplift = (
        np.mean([uplift[f"u{n}"] for n in range(parity, 800, 2)]) for parity in (0, 1)
    )
    assert len(uplift) == 801
    assert engaged_uplift == pytest.approx(
        0.6, abs=0.15
    ) and unengaged_uplift == pytest.approx(0, abs=0.15)


def assert_valid_segments(users):
    points = users[SHARE_COLUMNS]
    num_distinct = len(points.drop_duplicates())
    assert (
        users.segment.nunique() == min(5, num_distinct)
        and users.segment.between(0, 4).all()
    )
    assert len(users[[*SHARE_COLUMNS, "segment"]].drop_duplicates()) == num_distinct
    if users.empty:
        return

    def squared_distances(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum(axis=1)

    centroids = points.groupby(users.segment).mean().to_numpy()
    min_squared_distances = (
        ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert (
        squared_distances(users.segment) <= min_squared_distances + 1e-12
    ).mean() >= 0.98
    baseline_bins = np.digitize(users.open_share, [0.2, 0.4, 0.6, 0.8])
    assert (
        squared_distances(users.segment).sum()
        <= squared_distances(baseline_bins).sum() + 1e-12
    )


def test_engagement_segments(spark, any_data):
    sql = f"""
        SELECT user_id, avg((seen && [8, 9])::INT) AS open_share,
            avg((8 IN seen)::INT) AS click_share, avg((7 IN seen)::INT) AS bounce_share
        FROM ({load_spec("email_facts")})
        WHERE user_id IS NOT NULL AND provider_email_id IS NOT NULL
        GROUP BY user_id HAVING count(*) >= 3"""
    result = queries.engagement_segments(spark, any_data)
    assert_tables_equal(result.drop("segment"), run_sql(any_data, sql))
    assert_valid_segments(to_sorted_pandas(result, "user_id"))


@pytest.mark.parametrize("points", [1, 3, 7])
def test_engagement_segments_with_no_opens(spark, points):
    queue = [
        email(10 * n + m, user_id=f"u{n}") for n in range(3 * points) for m in range(10)
    ]
    events = [
        event(f"e{10 * n + m}", 7)
        for n in range(3 * points)
        for m in range(n % points + 1)
    ]
    tables = table(spark, "email_queue", queue), table(spark, "email_events", events)
    assert_valid_segments(
        to_sorted_pandas(segments.cluster_users_by_engagement(*tables), "user_id")
    )


def test_recommendations_beat_popularity_baseline(spark, large_data):
    sql = """
        SELECT user_id, category_id, min(webhook_received_at) < '2023-12-01' AS is_early
        FROM email_queue JOIN email_events e USING (provider_email_id)
        WHERE e.status_id IN (8, 9) AND user_id IS NOT NULL AND category_id IS NOT NULL
        GROUP BY ALL HAVING is_early IS NOT NULL"""
    train = defaultdict(set)
    test = defaultdict(set)
    recommended = defaultdict(list)
    for user, category, is_train in rows(run_sql(large_data, sql)):
        (train if is_train else test)[user].add(category)
    for user, _, category, score in rows(
        queries.category_recommendations(spark, large_data)
    ):
        recommended[user].append((category, score))
    popularity = Counter(category for engaged in train.values() for category in engaged)
    popular = sorted(popularity, key=lambda category: (-popularity[category], category))

    hits = Counter()
    for user, engaged in train.items():
        candidates = [category for category in popular if category not in engaged]
        scores = dict(recommended[user])
        assert len(scores) == len(candidates[:3]) and set(scores) <= set(candidates)
        assert list(scores.values()) == sorted(scores.values(), reverse=True)
        hits["model"] += bool(test[user] & set(scores))
        hits["popular"] += bool(test[user] & set(candidates[:3]))
    assert hits["model"] > hits["popular"]


def test_recommendations_handle_high_cardinality_categories(spark):
    queue = [email(n, user_id=f"u{n % 50}", category_id=n * 2**32) for n in range(2500)]
    events = [event(f"e{n}", 9) for n in range(2500)]
    tables = table(spark, "email_queue", queue), table(spark, "email_events", events)
    actual = rows(recommendations.recommend_categories(*tables, AS_OF))
    assert [rank for _, rank, _, _ in actual] == [1, 2, 3] * 50
    assert all(f"u{category // 2**32 % 50}" != user for user, _, category, _ in actual)


def test_forecast_trains_on_full_history(data):
    recent = data.events.where(
        F.col("webhook_received_at") >= timestamp_literal(DECEMBER - 140 * DAY)
    )
    full, truncated = (
        rows(forecast.forecast_volume(df, DECEMBER)) for df in (data.events, recent)
    )
    assert len(full) == len(truncated) == 168 and full != truncated


def test_forecast_beats_trailing_mean_baseline(spark, large_data, output):
    result = forecast.run_volume_forecast(
        Dataset(spark, large_data).events, DECEMBER, output
    )
    sql = "SELECT status_id, webhook_received_at::DATE FROM email_events"
    volumes = Counter(rows(run_sql(large_data, sql)))
    days = [(DECEMBER + offset * DAY).date() for offset in range(-28, 28)]
    means = {
        status: np.mean([volumes[status, day] for day in days[:28]])
        for status in range(4, 10)
    }
    expected = [
        (status, day, volumes[status, day]) for status in means for day in days[28:]
    ]
    assert rows(result.rows, "status_id", "day", "actual") == expected
    baseline_error = sum(abs(actual - means[status]) for status, _, actual in expected)
    assert result.summary["baseline_error"] == pytest.approx(baseline_error)
    assert result.summary["forecast_error"] < baseline_error


@pytest.mark.parametrize("folder", ["awkward_data", "empty_data"])
@pytest.mark.parametrize(
    "query, column, low, high",
    [
        (queries.open_propensity_model, "score", 0, 1),
        (queries.unsubscribe_risk_model, "score", 0, 1),
        (queries.user_lapse_model, "score", 0, 1),
        (queries.campaign_uplift_model, "uplift", -1, 1),
        (queries.category_recommendations, "score", -math.inf, math.inf),
        (queries.event_volume_forecast, "forecast", 0, math.inf),
    ],
)
def test_predictions_stay_in_range_on_edge_cases(
    spark, request, folder, query, column, low, high
):
    values = [
        value
        for (value,) in rows(query(spark, request.getfixturevalue(folder)), column)
    ]
    assert values or folder == "empty_data"
    assert all(math.isfinite(value) and low <= value <= high for value in values)
