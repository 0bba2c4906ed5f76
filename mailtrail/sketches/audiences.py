"""Approximate distinct user counts using bounded-size HyperLogLog and theta sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.times import utc_day
from mailtrail.operators.engagement import (
    filter_sent_emails,
    select_timestamped_events,
    with_recipients,
)
from mailtrail.scale.sequences import with_row_numbers
from mailtrail.session import shuffle_partitions
from mailtrail.sketches.merging import merge_bucket
from mailtrail.sources.folders import materialize
from mailtrail.sources.store import TableStore

# 2^14 registers or entries give a standard error of about 0.8 percent.
_PRECISION = 14
_REACH_DAYS = (1, 7, 30)


def build_daily_reach_sketches(queue: DataFrame, events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch (at most 16 KB) per day of the users who opened or clicked."""
    email_days = select_timestamped_events(events, rules.ENGAGED_STATUSES).select(
        "provider_email_id", utc_day("webhook_received_at").alias("day")
    )
    engaged_users = with_recipients(email_days.distinct(), queue)
    # Sketches ignore empty strings, so hash the user id to make sure every user is counted.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _PRECISION)
    return engaged_users.groupBy("day").agg(sketch.alias("sketch"))


def estimate_rolling_reach(sketches: DataFrame) -> DataFrame:
    """Estimate rolling 1-, 7- and 30-day engaged users from the daily sketches alone."""
    age = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(_REACH_DAYS) - 1)))
    )
    unions = {
        days: F.hll_union_agg(F.when(age < days, F.col("sketch")))
        for days in _REACH_DAYS
    }
    reach = exploded.groupBy(F.date_add("day", age).alias("day")).agg(
        F.min(age).alias("age"),
        *(
            F.hll_sketch_estimate(union).alias(f"users_{days}d")
            for days, union in unions.items()
        ),
    )
    return reach.filter(age == 0).drop("age")


def store_rolling_reach(queue: DataFrame, events: DataFrame, output: str) -> DataFrame:
    """Publish mergeable daily sketches of engaged users, and estimate rolling reach from them."""
    table = TableStore(queue.sparkSession, output).versioned("reach_sketches")
    return estimate_rolling_reach(
        table.publish(build_daily_reach_sketches(queue, events))
    )


def estimate_audience_overlap(queue: DataFrame) -> DataFrame:
    """Estimate the recipients shared by each pair of categories, from per-category theta sketches.

    Pairs are generated from category indices alone and joined to their two sketches afterwards,
    so any task can process any pair.
    """
    audiences = (
        filter_sent_emails(queue, "category_id", "user_id")
        .withColumn("branch", merge_bucket())
        .groupBy("category_id", "branch")
        .agg(F.theta_sketch_agg(F.xxhash64("user_id"), _PRECISION).alias("sketch"))
        .groupBy("category_id")
        .agg(F.theta_union_agg("sketch", _PRECISION).alias("sketch"))
        .withColumn("users", F.theta_sketch_estimate("sketch"))
    )
    audiences = materialize(audiences, "audiences")
    category_indices = with_row_numbers(
        audiences.select("category_id"), ["category_id"], "number"
    )
    lower_index = F.explode(F.sequence(F.lit(1), F.col("number") - 1))
    pairs = (
        category_indices.filter(F.col("number") > 1)
        .select(lower_index, "number")
        .toDF("a", "b")
    )
    pairs = pairs.repartition(shuffle_partitions(queue.sparkSession))
    sketches = category_indices.join(audiences, "category_id").select(
        "number", *audiences.columns
    )
    for side in "ab":
        side_sketches = sketches.toDF(
            side, f"category_{side}", f"sketch_{side}", f"users_{side}"
        )
        pairs = pairs.join(side_sketches, side)
    overlap = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    capped_overlap = F.least(overlap, "users_a", "users_b").alias("shared_users")
    return pairs.select(
        "category_a", "category_b", "users_a", "users_b", capped_overlap
    )
