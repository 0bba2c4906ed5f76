"""Timestamp and UTC calendar helpers that use epoch microseconds to be time zone independent."""

import calendar
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_RFC_3339_PATTERN = rf"\A\d{{4}}-\d\d-\d\d[Tt]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d+)?(?:[Zz]|[+-]{_HOUR_MINUTE_PATTERN})\z"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def subtract_months(dt: datetime, months: int) -> datetime:
    """Subtract calendar months, preserving the time of day and clamping to the end of the month."""
    dt = to_utc(dt)
    year, month = divmod(dt.year * 12 + dt.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return dt.replace(year=year, month=month + 1, day=min(dt.day, last_day))


def format_iso_timestamp(dt: datetime) -> str:
    """UTC text with milliseconds, like 2024-02-01T00:00:00.000Z."""
    return to_utc(dt).isoformat(timespec="milliseconds").replace("+00:00", "Z")


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is independent of the system and session time zones."""
    return F.timestamp_micros(F.lit(to_micros(to_utc(dt) - EPOCH)))


def shift_timestamp(time: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def micros_to_whole_units(duration_micros: Column, unit: timedelta) -> Column:
    """Floor-divide a duration by `unit` using exact integer arithmetic."""
    unit_micros = F.lit(to_micros(unit))
    return F.call_function(
        "div", duration_micros - F.pmod(duration_micros, unit_micros), unit_micros
    )


def micros_to_seconds(duration_micros: Column) -> Column:
    return duration_micros / float(to_micros(SECOND))


def mean_seconds(duration_micros: Column) -> Column:
    """Average a duration in seconds. The sum is exact, so the result is independent of row order."""
    total_micros = F.sum(duration_micros.cast("decimal(19,0)")).cast("double")
    return micros_to_seconds(F.try_divide(total_micros, F.count(duration_micros)))


def period_index(time: Column | str, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return micros_to_whole_units(F.unix_micros(time), period)


def period_start(time: Column | str, period: timedelta) -> Column:
    return F.timestamp_micros(period_index(time, period) * to_micros(period))


def utc_hour(time: Column | str) -> Column:
    return F.pmod(period_index(time, HOUR), F.lit(24)).cast("int")


def utc_day(time: Column | str) -> Column:
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_week(time: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_day(time), "week")


def utc_month(time: Column | str) -> Column:
    return F.trunc(utc_day(time), "month")


def get_time_bounds(df: DataFrame, time: str) -> tuple[Column, Column]:
    """Return a timestamp column's min and max as literals, for file skipping in another scan."""
    bounds = df.agg(F.unix_micros(F.min(time)), F.unix_micros(F.max(time))).first()
    earliest, latest = (
        F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds
    )
    return earliest, latest


def fill_missing_days(daily_df: DataFrame) -> DataFrame:
    """Fill date gaps in a table of daily counts with zeros.

    The input has one row per `day`, so it is small enough for an unpartitioned window.
    """
    day = F.col("day")
    fill_until = F.coalesce(F.date_sub(F.lead(day).over(Window.orderBy(day)), 1), day)
    exploded_df = daily_df.withColumn("_until", fill_until).withColumn(
        "_day", F.explode(F.sequence(day, "_until"))
    )
    count_cols = [name for name in daily_df.columns if name != "day"]
    return exploded_df.select(
        F.col("_day").alias("day"),
        *(
            F.when(F.col("_day") == day, F.col(name)).otherwise(0).alias(name)
            for name in count_cols
        ),
    )


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, returning null for other formats and invalid dates.

    A plain cast would accept strings like "2024" and reject offsets beyond 18 hours, so the format
    is validated first and the offset applied manually. Leap seconds and instants outside the years
    1 to 9999 cannot be represented as Spark timestamps and also return null.
    """
    is_utc = text.endswith("Z") | text.endswith("z")
    time_part = text.substr(
        F.lit(12), F.length(text) - F.when(is_utc, 12).otherwise(17)
    )
    local_time = F.concat(
        text.substr(1, 10), F.lit("T"), time_part, F.lit("Z")
    ).try_cast("timestamp")
    minutes = text.substr(-5, 2).try_cast("long") * 60 + text.substr(-2, 2).try_cast(
        "long"
    )
    offset = (
        F.when(is_utc, 0).when(text.substr(-6, 1) == "-", -minutes).otherwise(minutes)
    )
    epoch_micros = F.unix_micros(local_time) - offset * to_micros(MINUTE)
    min_micros, max_micros = (
        to_micros(to_utc(dt) - EPOCH) for dt in (datetime.min, datetime.max)
    )
    in_range = text.between("0002", "9999") | epoch_micros.between(
        min_micros, max_micros
    )
    return F.when(
        text.rlike(_RFC_3339_PATTERN) & in_range, F.timestamp_micros(epoch_micros)
    )
