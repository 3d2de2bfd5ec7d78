"""Time parsing and local wall-clock columns.

All results are independent of ``spark.sql.session.timeZone``: instants are
carried as epoch seconds (DOUBLE) and wall clocks as TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export timestamps: "2024-01-01 23:00:00 +0100".
EXPORT_TS_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}$"
EXPORT_TS_FORMAT = "yyyy-MM-dd HH:mm:ss Z"



def epoch_seconds(text: Column) -> Column:
    """Epoch seconds of an export timestamp with UTC offset; null if malformed.

    The text must match the export format exactly and name a real calendar
    time (no 24:00, no 30 February).
    """
    parsed = F.try_to_timestamp(text, F.lit(EXPORT_TS_FORMAT))
    return F.when(text.rlike(EXPORT_TS_REGEX), F.unix_seconds(parsed).cast("double"))


def utc_wall_clock(epoch: Column) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall clock of epoch seconds (no zone lookup)."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), epoch.cast("decimal(18,6)")
    )


def local_wall_clock(epoch: Column, tz: str) -> Column:
    """Wall clock of an instant in ``tz``, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(epoch))


def sleep_date(local_date: Column, local_hour: Column, cutoff_hour: int = 12) -> Column:
    """The night a segment belongs to: a start before the cutoff hour counts
    toward the previous date. Segments are never split."""
    return F.when(local_hour < cutoff_hour, F.date_sub(local_date, 1)).otherwise(local_date)


def is_night(hour: Column, start: int = 22, end: int = 6) -> Column:
    """True for local hours in [start, 24) or [0, end)."""
    return (hour >= start) | (hour < end)


def day_of_week(date: Column) -> Column:
    """Weekday with Monday 0 ... Sunday 6."""
    return F.weekday(date).cast("int")
