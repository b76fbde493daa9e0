"""Date and timestamp helpers that use UTC regardless of the Spark session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Create a timestamp literal from microseconds since the Unix epoch."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("bigint"))


def time_bucket_index(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(ts)
    width_micros = F.lit(to_micros(width))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def time_bucket_start(ts: Column | str, width: timedelta) -> Column:
    """Return the start of the time bucket that contains the timestamp."""
    return F.timestamp_micros(time_bucket_index(ts, width) * to_micros(width))


def utc_day(ts: Column | str = "ts") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def to_utc_ntz(ts: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def explode_report_periods(day: Column) -> Column:
    """Explode a date into three ``(level, period)`` rows: day, week and all time."""
    periods = {"day": day, "week": week_start(day), "all": F.lit("all")}
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(level).alias("level"), period.cast("string").alias("period")
                )
                for level, period in periods.items()
            )
        )
    )
