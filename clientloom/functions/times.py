"""UTC date and time expressions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.lit(as_utc(moment).isoformat()).cast("timestamp")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
