"""Input dataset for the named queries: a directory with one Parquet table per input."""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from mailtrail.functions.signing import OLD_SECRET_ENV_VAR, SECRET_ENV_VAR, SigningKey
from mailtrail.session import configure
from mailtrail.sources.folders import new_scratch_path
from mailtrail.sources.readers import read_table
from mailtrail.sources.store import TableStore

# Cutoff timestamp of the sample data.
SAMPLE_AS_OF = datetime(2024, 2, 1, tzinfo=UTC)

AS_OF_CONF_KEY = "spark.mailtrail.asOf"


def _table_property(name: str) -> property:
    return property(lambda self: self.table(name), doc=f"The `{name}` table.")


def _signing_key_property(env_var: str) -> property:
    def get_key(self) -> SigningKey:
        if not os.environ.get(env_var):
            raise ValueError(f"set {env_var} to the provider's signing secret")
        return SigningKey.from_secret(os.environ[env_var])

    return property(get_key, doc=f"The signing key in {env_var}.")


class Dataset:
    """Provides the tables at `<folder>/<name>.parquet`, the as-of time and the signing keys.

    The as-of time defaults to the sample data's cutoff; for other data, set `spark.mailtrail.asOf`
    on the session. Signing keys have no default and are read from environment variables.
    """

    statuses = _table_property("email_statuses")
    queue = _table_property("email_queue")
    events = _table_property("email_events")
    members = _table_property("campaign_members")
    opt_outs = _table_property("unsubscribes")
    deliveries = _table_property("webhook_deliveries")
    messages = _table_property("event_messages")
    envelopes = _table_property("message_batches")
    requests = _table_property("unsubscribe_requests")
    erasures = _table_property("erasure_requests")
    key = _signing_key_property(SECRET_ENV_VAR)
    old_key = _signing_key_property(OLD_SECRET_ENV_VAR)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        as_of = spark.conf.get(AS_OF_CONF_KEY, None)
        self.as_of = datetime.fromisoformat(as_of) if as_of else SAMPLE_AS_OF

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.path(name))

    def stream(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.path(name), streaming=True)

    def output(self, label: str) -> str:
        """Return a new scratch path for query output. The dataset itself is read-only."""
        return new_scratch_path(self.spark, label)

    def store(self, label: str) -> TableStore:
        return TableStore(self.spark, self.output(label))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report as a table in a new output directory and return the stored table."""
        return self.store(name).versioned(name).publish(df)
