"""Folder operations on any Hadoop file system, and scratch space shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Folder:
    """A minimal Hadoop FileSystem wrapper for the stored tables. It never deletes anything."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def file_state(self) -> tuple[int, int]:
        """Return the size and modification time of this path, which must be a single file."""
        status = self._files.getFileStatus(self._root)
        return status.getLen(), status.getModificationTime()

    def has(self, child: str) -> bool:
        return self._files.exists(self._child(child))

    def holds(self, qualified_path: str) -> bool:
        """Return whether a fully qualified path, as Spark prints it, is at or under this folder."""
        return f"{qualified_path}/".startswith(
            f"{self._files.makeQualified(self._root)}/"
        )

    def size(self, child: str) -> int:
        return self._files.getContentSummary(self._child(child)).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted names of the children that match a glob pattern."""
        statuses = self._files.globStatus(self._child(pattern))
        if not statuses:
            return []
        # A long-running stream creates many thousands of entries, so fetch them from the JVM as one string.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.split("\n"))

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def write_bytes(self, child: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._child(child), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_lines(self, child: str, scala_seq) -> None:
        """Write a Scala sequence one item per line, without transferring it out of the JVM."""
        self.create()
        text = scala_seq.addString(
            self._jvm.scala.collection.mutable.StringBuilder(), "\n"
        )
        self._jvm.org.apache.hadoop.fs.FileUtil.write(
            self._files, self._child(child), text
        )

    def read_bytes(self, child: str) -> bytes:
        stream = self._files.open(self._child(child))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def rename(self, child: str, new_name: str) -> None:
        """Rename a child, failing if the destination already exists."""
        if self.has(new_name) or not self._files.rename(
            self._child(child), self._child(new_name)
        ):
            raise OSError(
                f"could not publish {self.path}/{new_name}; is another job writing there?"
            )

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under the folder that `spark.checkpoint.dir` names."""
    return f"{_get_shared_scratch_root(spark).rstrip('/')}/mailtrail/{prefix}-{uuid.uuid4().hex}"


class ScratchFolder(Folder):
    """A temporary folder in shared scratch space, deleted on `release` or when the JVM exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, new_scratch_path(spark, prefix))
        self.create()
        self._files.deleteOnExit(self._root)
        _scoped_scratch_folders.get([]).append(self)

    def release(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)


_materialized: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()
_scoped_scratch_folders: ContextVar[list[ScratchFolder]] = ContextVar("scratch")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release the scratch folders created in the block, such as a streaming micro-batch."""
    scratch_folders = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for scratch in scratch_folders:
            scratch.release()


def materialize(
    df: DataFrame, prefix: str, replacing: DataFrame | None = None
) -> DataFrame:
    """Write an intermediate result to shared scratch space and read it back.

    The result is computed only once, survives executor loss, and has a known size that Spark can
    use to choose join strategies. `replacing` is an earlier result of this function to release
    after the write, such as the previous iteration of a loop.
    """
    scratch = ScratchFolder(df.sparkSession, prefix)
    df.write.parquet(scratch.path, mode="append")
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(scratch.path)
    _materialized[materialized_df] = scratch
    if replacing is not None:
        _materialized.pop(replacing).release()
    return materialized_df


def _get_shared_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="mailtrail-")
