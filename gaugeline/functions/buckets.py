"""Time bucketing: five-minute buckets, hours, UTC days and weeks.

All calculations use epoch seconds, so results are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_SECONDS = 300
HOUR_SECONDS = 3600
DAY_SECONDS = 86400
BUCKETS_PER_DAY = DAY_SECONDS // BUCKET_SECONDS

# Valid range: the full UTC days with ten-digit epochs, 2001-09-10 to 2286-11-19.
# A bucket start outside this range is a placeholder or is in the wrong unit.
FIRST_EPOCH = 1_000_080_000
LAST_EPOCH = 9_999_935_999


def is_valid_epoch(epoch: Column) -> Column:
    """Check whether an epoch is within the valid range for a bucket start."""
    return epoch.between(FIRST_EPOCH, LAST_EPOCH)


def utc_day(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch / DAY_SECONDS).try_cast("int"))


def date_sequence(start: Column, end: Column) -> Column:
    """Return the UTC dates from epoch ``start`` to the later epoch ``end``, inclusive."""
    day_starts = F.sequence(
        start - F.pmod(start, F.lit(DAY_SECONDS)), end, F.lit(DAY_SECONDS)
    )
    return F.transform(day_starts, utc_day)


def day_start(day: Column) -> Column:
    """Convert a date column to epoch seconds at midnight UTC."""
    return F.unix_date(day).cast("bigint") * DAY_SECONDS


def date_to_epoch(day: date) -> int:
    """Convert a Python date to epoch seconds at midnight UTC."""
    return (day - date(1970, 1, 1)).days * DAY_SECONDS


def hour_start(epoch: Column) -> Column:
    """Truncate an epoch to the start of its hour."""
    return epoch - F.pmod(epoch, F.lit(HOUR_SECONDS))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")
