"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SATURDAY = 5


def floor_days(start: str, end: str) -> Column:
    """Return elapsed 24-hour days, rounded down: an ``end`` one hour before ``start`` gives -1."""
    elapsed = F.col(end) - F.col(start)
    truncated_days = F.extract(F.lit("DAY"), elapsed)
    is_rounded_up = elapsed < F.make_dt_interval(truncated_days)
    return truncated_days - is_rounded_up.cast("long")


def subtract_days(timestamp: Column, days: Column) -> Column:
    """Subtract a number of 24-hour days from a timestamp."""
    return timestamp - F.make_dt_interval(days)


def extract_date_parts(timestamp: str) -> dict[str, Column]:
    """Return year, month, day, weekday (Monday is 0) and 0/1 weekend flag, keyed by column name."""
    weekday = F.weekday(timestamp)
    return {
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day": F.dayofmonth(timestamp),
        "day_of_week": weekday,
        "is_weekend": (weekday >= _SATURDAY).cast("int"),
    }


def month_start(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Return the first day of the month specified by ``year`` and ``month``."""
    return F.make_date(year, month, F.lit(1))


def truncate_to_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(F.col(timestamp).cast("date"), "month")
