"""Append-only and versioned Parquet tables with atomic, idempotent writes.

Both write to a hidden staging directory and commit with a single rename, so readers never see a
partial write. Each write has a label that acts as an idempotency key: an already committed label
is skipped, so jobs and streams can be replayed safely. Nothing is overwritten or deleted. As with
streaming checkpoints, the file system must rename atomically and a table must have a single writer.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from mailtrail.scale.joins import make_broadcast_prefilter
from mailtrail.sources.folders import Folder

_TOMBSTONE_COLUMN = "_removed"
_COUNTS_FILE = "_counts.json"
# Deltas are compacted into a new snapshot once they reach this fraction of the snapshot's size.
_COMPACTION_RATIO = 0.25


class _StagedTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.schema = schema

    def _write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        counts: Observation | None = None,
    ) -> None:
        if not re.fullmatch(r"[\w.=-]+", name):
            raise ValueError(
                f"{name!r} cannot be a folder name; use letters, digits, '.' and '-'"
            )
        staging_dir = f"_staging/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{staging_dir}")
        if check:
            check(self._read([staging_dir], df.schema))
        if counts:
            self.folder.write_bytes(
                f"{staging_dir}/{_COUNTS_FILE}", json.dumps(counts.get).encode()
            )
        self.folder.rename(staging_dir, name)

    def _counts(self, name: str) -> dict[str, int]:
        return json.loads(self.folder.read_bytes(f"{name}/{_COUNTS_FILE}"))

    def _read(self, names: Sequence[str], schema: StructType | None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        df = reader.parquet(*(f"{self.path}/{name}" for name in names))
        return df.select(*schema.names) if schema else df


class AppendTable(_StagedTable):
    """An append-only table with one `batch=<label>` partition per write.

    The layout is standard partitioned Parquet, so any batch or streaming job can read it.
    """

    def append(
        self,
        df: DataFrame,
        label: str,
        partition_by: Sequence[str] = (),
        counts: Observation | None = None,
    ) -> DataFrame:
        """Append the rows unless the label is already committed, and return the stored batch.

        Metrics collected by `counts` during the write are stored with the batch.
        """
        if not self.has(label):
            self._write(df, f"batch={label}", partition_by, counts=counts)
        return self._read([f"batch={label}"], df.schema)

    def counts(self, label: str) -> dict[str, int]:
        return self._counts(f"batch={label}")

    def batch(self, label: str) -> DataFrame:
        return self._read([f"batch={label}"], self.schema)

    def batch_path(self, label: str) -> str:
        return f"{self.path}/batch={label}"

    def labels(self) -> list[str]:
        return [name.removeprefix("batch=") for name in self.folder.matching("batch=*")]

    def exists(self) -> bool:
        return bool(self.labels())

    def has(self, label: str) -> bool:
        return self.folder.has(f"batch={label}")

    def read(self, with_label: bool = False) -> DataFrame:
        """Read all rows, optionally with the `batch` column. An empty table requires a schema."""
        self.folder.create()
        batch_field = StructField("batch", StringType())
        df = self._read(
            [""], self.schema and StructType([*self.schema.fields, batch_field])
        )
        return df if with_label else df.drop("batch")


@dataclass(frozen=True)
class _Version:
    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        return f"version-{self.number:09d}-{self.kind}-{self.label}"


class VersionedTable(_StagedTable):
    """A merge-on-read table stored as full snapshots with deltas between them.

    `publish` writes a snapshot. `upsert` writes a delta of changed rows, which `read` merges into
    the latest snapshot on `keys`. Once `fold_after` deltas accumulate, the most recent ones are
    compacted into one; the snapshot is rewritten only when the deltas are large relative to it.
    Files are sorted by `lookup_by`, so a `lookup` on that column can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        keys: Sequence[str] = (),
        fold_after: int = 32,
        lookup_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.fold_after = fold_after
        self.lookup_by = lookup_by

    def exists(self) -> bool:
        return bool(self._versions())

    def latest_path(self) -> str:
        """Return the latest version's path. After `publish`, it holds the full table as Parquet."""
        return f"{self.path}/{self._versions()[-1].name}"

    def labels(self) -> list[str]:
        return [version.label for version in self._versions()]

    def has(self, label: str | None) -> bool:
        return label in self.labels()

    def counts(self, label: str) -> dict[str, int]:
        return self._counts(next(v.name for v in self._versions() if v.label == label))

    def publish(
        self,
        df: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        counts: Observation | None = None,
    ) -> DataFrame:
        """Write a new snapshot unless the label is already committed; return the stored version.

        `check` validates the staged rows and can raise to abort the commit, keeping the previous
        version. Metrics collected by `counts` during the write are stored with the snapshot.
        """
        return self._add(
            df, "whole", label, partition_by=partition_by, check=check, counts=counts
        )

    def upsert(
        self, df: DataFrame, label: str | None = None, remove_where: str | None = None
    ) -> DataFrame:
        """Update or insert rows, one per key, unless the label is already committed.

        `remove_where` names an extra boolean column that marks keys for deletion. Returns the
        updated and inserted rows as stored.
        """
        if not self.keys:
            raise ValueError("a table needs keys to take changed rows")
        if remove_where:
            delta_df = df.withColumnRenamed(remove_where, _TOMBSTONE_COLUMN)
        else:
            delta_df = df.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        active_versions = self._current_versions()
        if not active_versions:
            return self.publish(_drop_tombstones(delta_df), label)
        if active_versions[0].label == label:
            return self._read(
                [active_versions[0].name], _drop_tombstones(delta_df).schema
            )
        if len(active_versions) > self.fold_after and not self.has(label):
            self._fold(*active_versions)
        return _drop_tombstones(self._add(delta_df, "changes", label))

    def read(self) -> DataFrame:
        """Return the latest snapshot with all later deltas applied."""
        return self._overlaid(*self._layers())

    def lookup(self, keys_df: DataFrame, column: str) -> DataFrame:
        """Return a superset of the rows matching `keys_df` on `column`; the caller must still join.

        When there are few lookup values, other rows are filtered at scan time and never shuffled.
        """
        layers = self._layers()
        prefilter = make_broadcast_prefilter(keys_df, column)
        if column not in self.keys and len(layers) > 1:
            # A non-key value can change between versions of a row, so all versions must be read.
            snapshot_keys, delta_keys = (
                prefilter(layer).select(self.keys[0]) for layer in layers
            )
            delta_prefilter = make_broadcast_prefilter(
                snapshot_keys.union(delta_keys), self.keys[0]
            )
            return self._overlaid(prefilter(layers[0]), delta_prefilter(layers[1]))
        return self._overlaid(*map(prefilter, layers))

    def _layers(self) -> list[DataFrame]:
        """Return the latest snapshot, followed by the union of later deltas if there are any."""
        active_versions = self._current_versions()
        if not active_versions:
            raise FileNotFoundError(f"{self.path} has no published version")
        snapshot, *deltas = active_versions
        snapshot_df = self._read([snapshot.name], self.schema)
        if deltas and not self.keys:
            raise ValueError(
                f"{self.path} holds changed rows, so its keys must be given"
            )
        return (
            [snapshot_df, self._changed_rows(deltas, snapshot_df.schema)]
            if deltas
            else [snapshot_df]
        )

    def _changed_rows(
        self, deltas: Sequence[_Version], schema: StructType
    ) -> DataFrame:
        schema = StructType(
            [*schema.fields, StructField(_TOMBSTONE_COLUMN, BooleanType())]
        )
        delta_df = self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{v.name}" for v in deltas)
        )
        # Version numbers are zero-padded, so file paths sort in version order.
        return delta_df.withColumn("_version", F.col("_metadata.file_path"))

    def _latest(self, delta_df: DataFrame) -> DataFrame:
        value_columns = delta_df.drop("_version", *self.keys).columns
        latest = F.max_by(F.struct(*value_columns), "_version").alias("latest")
        return delta_df.groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*")

    def _overlaid(
        self, snapshot_df: DataFrame, delta_df: DataFrame | None = None
    ) -> DataFrame:
        if delta_df is None:
            return snapshot_df
        latest_df = self._latest(delta_df)
        changed_keys = delta_df.select(
            *(F.col(key).alias(f"_{key}") for key in self.keys)
        )
        join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in self.keys]
        return snapshot_df.join(changed_keys, join_condition, "left_anti").unionByName(
            _drop_tombstones(latest_df)
        )

    def _fold(self, snapshot: _Version, *deltas: _Version) -> None:
        """Compact deltas into a new snapshot or a single merged delta.

        To limit write amplification, a large delta is merged only once later ones match its size.
        """
        sizes = [self.folder.size(version.name) for version in deltas]
        if len(deltas) == 1 or sum(sizes) >= _COMPACTION_RATIO * self.folder.size(
            snapshot.name
        ):
            df = self.read()
            self.publish(
                df.repartitionByRange(self.lookup_by) if self.lookup_by else df
            )
            return
        start = len(deltas) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        schema = self._read([snapshot.name], self.schema).schema
        merged_df = self._latest(self._changed_rows(deltas[start:], schema))
        self._add(merged_df, "merged", f"{deltas[start].number}-to-{deltas[-1].number}")

    def _add(
        self, df: DataFrame, kind: str, label: str | None, **write_options
    ) -> DataFrame:
        versions = self._versions()
        version = next((v for v in versions if v.label == label), None)
        if version is None:
            number = versions[-1].number + 1 if versions else 1
            version = _Version(number, kind, label or uuid.uuid4().hex)
            sorted_df = (
                df.sortWithinPartitions(self.lookup_by) if self.lookup_by else df
            )
            self._write(sorted_df, version.name, **write_options)
        return self._read([version.name], df.schema)

    def _versions(self) -> list[_Version]:
        names = self.folder.matching("version-*-{whole,changes,merged}-*")
        parts = (name.split("-", 3) for name in names)
        return [_Version(int(number), kind, label) for _, number, kind, label in parts]

    def _current_versions(self) -> list[_Version]:
        """Return the latest snapshot and later deltas, excluding those superseded by compaction."""
        active_versions = []
        for version in self._versions():
            if version.kind == "whole":
                active_versions = []
            elif version.kind == "merged":
                active_versions = [
                    v
                    for v in active_versions
                    if v.number < int(version.label.split("-")[0])
                ]
            active_versions.append(version)
        return active_versions


def _drop_tombstones(delta_df: DataFrame) -> DataFrame:
    return delta_df.filter(~F.col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
