"""Entry points that run each approximate report on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from mailtrail.dataset import Dataset
from mailtrail.sketches import audiences, screen, traffic


def approx_rolling_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly engaged users from stored daily sketches."""
    dataset = Dataset(spark, folder)
    return audiences.store_rolling_reach(
        dataset.queue, dataset.events, dataset.output("reach")
    )


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of recipients shared by each pair of categories."""
    return audiences.estimate_audience_overlap(Dataset(spark, folder).queue)


def approx_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily percentiles of the lag between receiving and storing an event."""
    return traffic.estimate_ingest_lag(Dataset(spark, folder).events)


def approx_noisy_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Find each month's heavy-hitter emails in the event log."""
    return traffic.find_heavy_hitter_emails(Dataset(spark, folder).events)


def approx_known_message_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Check each requested id against a stored Bloom filter of known message ids."""
    dataset = Dataset(spark, folder)
    return screen.check_requests_with_bloom_filter(
        dataset.queue, dataset.requests, dataset.output("screen")
    )
