"""Setup and helpers for operators that run Python code on executors."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

import numpy as np
from pyspark import SparkContext
from pyspark.sql import SparkSession

from mailtrail.session import apply_defaults
from mailtrail.sources.folders import Folder, new_scratch_path

# Text lengths vary by orders of magnitude, so limit Arrow batches by bytes as well as row count.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20)}

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and distribute this package to the executors.

    The package is staged in shared scratch storage so executors added later can also fetch it.
    """
    apply_defaults(spark, _ARROW_BATCH_CONF)
    if spark.sparkContext not in _prepared_contexts:
        staging_dir = Folder(spark, new_scratch_path(spark, "library"))
        staging_dir.write_bytes("mailtrail-workers.zip", _zip_library())
        spark.sparkContext.addPyFile(f"{staging_dir.path}/mailtrail-workers.zip")
        _prepared_contexts.add(spark.sparkContext)


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        ends - np.cumsum(sizes), sizes
    )
