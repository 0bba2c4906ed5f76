"""Entry points that run the models on a dataset folder, holding out the last one or two months."""

from pyspark.sql import DataFrame, SparkSession

from mailtrail.dataset import Dataset
from mailtrail.functions.times import subtract_months
from mailtrail.models import (
    email_scores,
    forecast,
    recommendations,
    segments,
    user_scores,
)


def open_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of an open or click for each email in the last month."""
    dataset = Dataset(spark, folder)
    cutoff = subtract_months(dataset.as_of, 1)
    return email_scores.train_open_propensity(
        dataset.queue, dataset.events, cutoff, dataset.output("open-model")
    )


def unsubscribe_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of an opt-out for each email in the last month."""
    dataset = Dataset(spark, folder)
    cutoff = subtract_months(dataset.as_of, 1)
    model_path = dataset.output("opt-out-model")
    return email_scores.train_unsubscribe_risk(
        dataset.queue, dataset.events, dataset.opt_outs, cutoff, model_path
    )


def user_lapse_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each previously engaged user's risk of not engaging in the last two months."""
    dataset = Dataset(spark, folder)
    return user_scores.predict_churn_risk(
        dataset.queue, dataset.events, subtract_months(dataset.as_of, 2)
    )


def campaign_uplift_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the campaign email's uplift in engagement probability for each member."""
    dataset = Dataset(spark, folder)
    return user_scores.estimate_campaign_uplift(
        dataset.members, dataset.queue, dataset.events, dataset.as_of
    )


def engagement_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into five segments by engagement behaviour."""
    dataset = Dataset(spark, folder)
    return segments.cluster_users_by_engagement(dataset.queue, dataset.events)


def category_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend three new categories per user, holding out the last two months from training."""
    dataset = Dataset(spark, folder)
    cutoff = subtract_months(dataset.as_of, 2)
    return recommendations.recommend_categories(dataset.queue, dataset.events, cutoff)


def event_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a four-week daily event volume forecast from a cutoff two months ago."""
    dataset = Dataset(spark, folder)
    cutoff = subtract_months(dataset.as_of, 2)
    return forecast.run_volume_forecast(
        dataset.events, cutoff, dataset.output("forecast")
    ).rows
