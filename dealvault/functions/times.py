"""Arithmetic on timestamp_ntz values that does not depend on the session's time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, floor, lit, timestamp_add, when

EPOCH = datetime(1970, 1, 1)
HIGH_DATE = datetime(9999, 12, 31, 23, 59, 59)

# The years 1 to 9999 in epoch milliseconds.
EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
YEAR_MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def instant(moment: datetime) -> Column:
    """Return a timestamp_ntz literal. ``F.lit`` alone would produce a time-zone-aware timestamp."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def now() -> datetime:
    """Return the current UTC time truncated to seconds. It is naive, like all warehouse timestamps."""
    return datetime.now(UTC).replace(microsecond=0, tzinfo=None)


def millis_between(start: Column, end: Column) -> Column:
    """Return whole milliseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return ((end - start).cast("decimal(18,6)") * 1000).cast("bigint")


def to_epoch_millis(timestamp: Column) -> Column:
    return millis_between(instant(EPOCH), timestamp)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    timestamp = timestamp_add("MILLISECOND", millis, instant(EPOCH))
    return when(millis.between(*EPOCH_MILLIS_RANGE), timestamp)


def reverse_time_sort_key(timestamp: Column) -> Column:
    """Return a reverse-chronological sort key, for orderings that mix ascending and descending fields."""
    return instant(EPOCH) - timestamp


def floor_minutes(timestamp: Column, minutes: int) -> Column:
    """Round a timestamp down to the start of its tumbling window of length ``minutes``."""
    epoch_seconds = (timestamp - instant(EPOCH)).cast("decimal(18,6)")
    window_index = floor(epoch_seconds / (60 * minutes)).cast("bigint")
    return timestamp_add("MINUTE", window_index * minutes, instant(EPOCH))


def format_month(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM."""
    return date_format(timestamp.cast("date"), "yyyy-MM")


def to_month_index(timestamp: Column) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def parse_month_index(sale_month: Column) -> Column:
    """Parse a yyyy-MM string into a month index (see ``to_month_index``), or null if malformed."""
    year = sale_month.substr(1, 4).try_cast("int")
    month = sale_month.substr(6, 2).try_cast("int")
    return when(sale_month.rlike(YEAR_MONTH_PATTERN), year * 12 + month - 1)


def from_month_index(month_index: int) -> datetime:
    """Return the start of the month with the given index (see ``to_month_index``)."""
    return datetime(month_index // 12, month_index % 12 + 1, 1)


def list_month_starts(start: datetime, end: datetime) -> list[datetime]:
    """Return the start of every month from the month of ``start`` to the month of ``end``, inclusive."""
    start_index, end_index = (
        moment.year * 12 + moment.month - 1 for moment in (start, end)
    )
    return [
        from_month_index(month_index)
        for month_index in range(start_index, end_index + 1)
    ]
