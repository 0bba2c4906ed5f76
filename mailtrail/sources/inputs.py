"""Input fingerprinting, used to distinguish a rerun from a run with new input."""

import hashlib
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.times import to_utc
from mailtrail.sources.folders import Folder, ScratchFolder

# Matches the string representation of a Hadoop FileStatus.
_FILE_STATUS_PATTERN = (
    r"path=(.*); isDirectory=false; length=(\d+);.*? modification_time=(\d+);"
)
_FILE_FILTERS = "pathGlobFilter", "modifiedBefore", "modifiedAfter"


def make_time_label(as_of: datetime) -> str:
    """Build a run label from `as_of`, so that restarting with the same time resumes the run."""
    return to_utc(as_of).strftime("%Y%m%dT%H%M%S.%fZ")


def make_input_label(
    sources: DataFrame | list[DataFrame], as_of: datetime | None = None
) -> str:
    """Build a run label from a fingerprint of the input and the optional `as_of` time.

    A plain file scan is fingerprinted by its file paths, sizes and modification times. Any other
    input requires a full pass to hash its rows; pass the job a `run_id` to avoid that cost.
    """
    checksums = []
    for source in sources if isinstance(sources, list) else [sources]:
        files = list_scanned_files(source)
        df = source if files is None else files
        checksums.append(tuple(df.agg(F.count("*"), F.sum(row_hash(df))).first()))
    digest = hashlib.sha256(repr(checksums).encode()).hexdigest()[:24]
    return f"{make_time_label(as_of) if as_of else 'input'}-{digest}"


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, including null positions, to a value that can be summed without overflow."""
    values = [
        F.to_json(name) if "<" in dtype else F.col(name) for name, dtype in df.dtypes
    ]
    return F.xxhash64(*values, *(value.isNull() for value in values)).cast(
        "decimal(19,0)"
    )


def list_scanned_files(df: DataFrame) -> DataFrame | None:
    """List each file's `path`, `size` and `modified` time, or return None if not a plain file scan.

    This is the same listing that the scan will use. It is written from the JVM directly to scratch
    space and never collected into Python.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    if plan.nodeName() == "Project" and plan.outputSet().subsetOf(
        plan.child().outputSet()
    ):
        plan = plan.child()
    if (file_index := _get_file_index(plan)) is None:
        return None
    if any(plan.relation().options().contains(option) for option in _FILE_FILTERS):
        return None
    spark = df.sparkSession
    listing = ScratchFolder(spark, "listing")
    listing.write_lines("files", file_index.allFiles())
    path, size, modified = (
        F.regexp_extract("value", _FILE_STATUS_PATTERN, group) for group in (1, 2, 3)
    )
    return spark.read.text(listing.path).select(
        path.alias("path"),
        size.cast("long").alias("size"),
        modified.cast("long").alias("modified"),
    )


def reads_from(df: DataFrame, folder: Folder) -> bool:
    """Return whether any file scan in the DataFrame's plan reads from `folder`."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    file_indexes = (_get_file_index(leaves.apply(i)) for i in range(leaves.size()))
    root_paths = (
        file_index.rootPaths() for file_index in file_indexes if file_index is not None
    )
    return any(
        paths.nonEmpty() and folder.holds(paths.head().toString())
        for paths in root_paths
    )


def _get_file_index(plan):
    is_relation = plan.nodeName() == "LogicalRelation"
    if is_relation and plan.relation().getClass().getSimpleName() == "HadoopFsRelation":
        file_index = plan.relation().location()
        return (
            None
            if file_index.getClass().getSimpleName() == "CatalogFileIndex"
            else file_index
        )
    return None
