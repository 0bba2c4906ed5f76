"""Entry points that run each reader on a dataset folder. Map columns are serialized as JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail.dataset import Dataset
from mailtrail.sources import readers


def read_webhooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the captured webhook deliveries with their bodies unmodified."""
    dataset = Dataset(spark, folder)
    deliveries = readers.read_webhooks(spark, dataset.path("webhook_deliveries"))
    return deliveries.withColumn("headers", F.to_json("headers"))


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all queue records, whether stored individually or in batch envelopes."""
    dataset = Dataset(spark, folder)
    unbatched = readers.read_messages(spark, dataset.path("event_messages"))
    batched = readers.read_messages(
        spark, dataset.path("message_batches"), envelopes=True
    )
    return unbatched.unionByName(batched)


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the outbound email queue with its fixed schema."""
    dataset = Dataset(spark, folder)
    return readers.read_table(spark, "email_queue", dataset.path("email_queue"))


def read_unsubscribe_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the captured unsubscribe requests, with all five fields that may contain a message id."""
    dataset = Dataset(spark, folder)
    requests = readers.read_unsubscribe_requests(
        spark, dataset.path("unsubscribe_requests")
    )
    map_columns = ["path_parameters", "query_parameters"]
    return requests.withColumns({name: F.to_json(name) for name in map_columns})
