"""The shared job output folder, with one subfolder per table plus streaming checkpoints."""

from pyspark.sql import SparkSession

from mailtrail.session import configure
from mailtrail.sources.schemas import PRIMARY_KEYS, SCHEMAS
from mailtrail.sources.tables import AppendTable, VersionedTable


class TableStore:
    """The tables under an output folder. `<folder>/<table>` can be used as input to any job."""

    def __init__(self, spark: SparkSession, folder: str):
        if not folder:
            raise ValueError("the output folder is missing")
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, colocated with its tables so neither is reused alone."""
        return self.path(f"_checkpoints/{stream_name}")

    def appended(self, name: str) -> AppendTable:
        return AppendTable(self.spark, self.path(name), SCHEMAS.get(name))

    def versioned(self, name: str, lookup_by: str | None = None) -> VersionedTable:
        path = self.path(name)
        keys = PRIMARY_KEYS.get(name, ())
        return VersionedTable(
            self.spark, path, SCHEMAS.get(name), keys, lookup_by=lookup_by
        )

    @property
    def messages(self) -> AppendTable:
        return self.appended("event_messages")

    @property
    def quarantine(self) -> AppendTable:
        return self.appended("quarantine")

    @property
    def events(self) -> AppendTable:
        return self.appended("email_events")

    @property
    def opt_outs(self) -> AppendTable:
        return self.appended("unsubscribes")

    @property
    def queue(self) -> VersionedTable:
        return self.versioned("email_queue")

    @property
    def members(self) -> VersionedTable:
        return self.versioned("campaign_members")
