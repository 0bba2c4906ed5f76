"""Two-stage aggregation for merging sketches.

Every scan task builds its own partial sketch per group. With few groups and a million tasks,
merging them all in a single final task per group would be the bottleneck of the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MERGE_BUCKETS = 256


def merge_bucket() -> Column:
    """Return a salt for the first stage. It is constant per task, so it adds no partial sketches."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_BUCKETS))
