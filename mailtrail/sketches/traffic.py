"""Event log ingest lag and heavy hitters, each computed in one pass that shuffles only sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.columns import all_not_null
from mailtrail.functions.times import (
    micros_between,
    micros_to_seconds,
    utc_day,
    utc_month,
)
from mailtrail.sketches.merging import merge_bucket

_LAG_PERCENTILES = (50, 95, 99)


def estimate_ingest_lag(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate daily percentiles of receipt-to-storage lag, to reveal backlogs and outages."""
    lag = micros_between("webhook_received_at", "created_at")
    quantiles = [percentile / 100 for percentile in _LAG_PERCENTILES]
    daily = (
        events.filter(all_not_null("webhook_received_at", "created_at"))
        .groupBy(utc_day("created_at").alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.percentile_approx(lag, quantiles, round(1 / rank_error)).alias("lags"),
            F.max(lag).alias("longest"),
        )
    )
    return daily.select(
        "day",
        "events",
        *(
            micros_to_seconds(F.col("lags")[i]).alias(f"p{p}_seconds")
            for i, p in enumerate(_LAG_PERCENTILES)
        ),
        micros_to_seconds(F.col("longest")).alias("max_seconds"),
    )


def find_heavy_hitter_emails(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find all emails with at least `share` of a month's events, and none with under half that.

    A frequent-items sketch with k counters has an error of at most 3.5 / k of the row count. With
    20 / `share` counters, that is within the `share` / 4 margin on either side of the threshold.
    """
    num_counters = F.lit(round(20 / share))
    top_k = F.lit(round(2 / share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("provider_email_id"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    heavy_hitters = F.call_function("approx_top_k_estimate", merged_sketch, top_k)
    monthly = (
        events.filter(all_not_null("provider_email_id", "webhook_received_at"))
        .withColumn("branch", merge_bucket())
        .groupBy(utc_month("webhook_received_at").alias("month"), "branch")
        .agg(sketch.alias("sketch"), F.count("*").alias("events"))
        .groupBy("month")
        .agg(heavy_hitters.alias("heaviest"), F.sum("events").alias("month_events"))
    )
    return monthly.select(
        "month",
        F.inline("heaviest").alias("provider_email_id", "estimated_events"),
        "month_events",
    ).filter(F.col("estimated_events") >= F.col("month_events") * (0.75 * share))
