"""Daily event volume forecasts for capacity planning."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import sum_or_zero
from mailtrail.functions.times import DAY, to_utc, timestamp_literal, utc_day
from mailtrail.operators.engagement import has_status
from mailtrail.plans.results import JobResult, finish_job
from mailtrail.sources.folders import materialize
from mailtrail.sources.store import TableStore

_BASELINE_DAYS = 28


def forecast_volume(
    events: DataFrame, cutoff: datetime, days: int = 28, half_life_weeks: float = 4.0
) -> DataFrame:
    """Return daily `forecast`, `actual` and `baseline` volumes per status from the cutoff date on.

    The forecast is a weighted linear trend over all prior weeks, scaled by day-of-week seasonality.
    Weekly weights decay exponentially with a half-life of `half_life_weeks`. The baseline, for
    comparison, is the mean of the last four weeks. The event log is scanned once; later steps
    operate on one row per status and day.
    """
    start_day = to_utc(cutoff).replace(hour=0, minute=0, second=0, microsecond=0)
    daily_df = _aggregate_daily_volumes(events, start_day, days)
    offset, actual = F.col("offset"), F.col("actual")
    status_window = Window.partitionBy("status_id")
    week = F.floor(offset / 7)

    # Exclude weeks before a status first appeared, since they carry no trend information.
    is_training_day = (offset < 0) & (
        week >= F.min(F.when(actual > 0, week)).over(status_window)
    )
    daily_df = daily_df.withColumn(
        "weight", F.when(is_training_day, F.pow(2.0, week / half_life_weeks))
    )

    def weighted_mean(value: Column, window: WindowSpec = status_window) -> Column:
        return F.sum(F.col("weight") * value).over(window) / F.sum("weight").over(
            window
        )

    week_midpoint = week * 7 + 3
    mean_volume = weighted_mean(actual)
    mean_offset = weighted_mean(week_midpoint)
    weekday_mean = weighted_mean(
        actual, Window.partitionBy("status_id", F.weekday("day"))
    )
    variance = weighted_mean(week_midpoint * week_midpoint) - mean_offset * mean_offset
    covariance = weighted_mean(week_midpoint * actual) - mean_offset * mean_volume
    slope = F.when(variance > 1e-6, covariance / variance).otherwise(0)
    trend = mean_volume + slope * (offset - mean_offset)
    recent_volume = F.when(offset.between(-_BASELINE_DAYS, -1), F.col("actual"))
    forecast_df = daily_df.withColumns(
        {
            "forecast": F.greatest(
                trend * F.try_divide(weekday_mean, mean_volume), F.lit(0.0)
            ),
            "baseline": F.avg(recent_volume).over(status_window),
        }
    )
    return forecast_df.filter(offset >= 0).select(
        "status_id", "day", "actual", "forecast", "baseline"
    )


def run_volume_forecast(
    events: DataFrame,
    cutoff: datetime,
    output: str,
    days: int = 28,
    half_life_weeks: float = 4.0,
) -> JobResult:
    """Publish a daily volume forecast and report total absolute error for it and the baseline."""
    table = TableStore(events.sparkSession, output).versioned("volume_forecast")
    published_df = table.publish(forecast_volume(events, cutoff, days, half_life_weeks))
    error_metrics = [
        sum_or_zero(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    return finish_job(
        "volume forecast",
        published_df.drop("baseline"),
        published_df.agg(*error_metrics),
    )


def _aggregate_daily_volumes(
    events: DataFrame, start_day: datetime, horizon_days: int
) -> DataFrame:
    """Return zero-filled counts per ranked status and day, with the `offset` from `start_day`."""
    statuses = sorted(rules.PRIORITIES)
    received_at = F.col("webhook_received_at")
    counts_df = (
        events.filter(
            has_status(statuses)
            & (received_at < timestamp_literal(start_day + horizon_days * DAY))
        )
        .groupBy("status_id", utc_day(received_at).alias("day"))
        .agg(F.count("*").alias("actual"))
    )
    counts_df = materialize(counts_df, "daily-volumes")
    history_days = F.date_diff(F.lit(start_day.date()), F.min("day"))
    lookback_days = counts_df.agg(
        F.greatest(history_days, F.lit(_BASELINE_DAYS))
    ).first()[0]
    date_spine_df = events.sparkSession.range(
        -lookback_days, horizon_days, numPartitions=1
    ).select(
        F.explode(F.lit(statuses).cast("array<long>")).alias("status_id"),
        F.date_add(F.lit(start_day.date()), F.col("id").cast("int")).alias("day"),
        F.col("id").alias("offset"),
    )
    return date_spine_df.join(counts_df, ["status_id", "day"], "left").fillna(
        {"actual": 0}
    )
