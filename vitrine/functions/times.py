"""Column expressions for UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    dayofweek,
    expr,
    hour,
    minute,
    second,
    unix_date,
    when,
)

# The first and last epoch second of the years 1 to 9999.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    ts = (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL '1' SECOND") * seconds
    )
    return when(seconds.between(*EPOCH_SECONDS_RANGE), ts)


def timestamp_to_epoch(time: Column) -> Column:
    """Convert a timestamp to epoch seconds, dropping fractional seconds."""
    days = unix_date(time.cast("date")).cast("bigint")
    return ((days * 24 + hour(time)) * 60 + minute(time)) * 60 + second(time)


def week_start(time: Column) -> Column:
    """Return the date of the Sunday on or before a timestamp."""
    day = time.cast("date")
    return date_sub(day, dayofweek(day) - 1)
