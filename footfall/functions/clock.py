"""Time arithmetic on epoch seconds, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def period_number(ts: Column | str, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length UTC period containing `ts`."""
    return floor(unix_seconds(ts) / seconds)


def period_start(period_index: Column, seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_seconds(period_index * seconds)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(ts, DAY))


def utc_hour(ts: Column | str) -> Column:
    """Format a timestamp as its UTC date and hour, e.g. `2024-03-12T07`."""
    hour = lpad(hour_of_day(period_number(ts, HOUR)).cast("string"), 2, "0")
    return concat(utc_date(ts).cast("string"), lit("T"), hour)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add a number of seconds to a timestamp."""
    return timestamp_seconds(unix_seconds(ts) + seconds)


def hour_of_day(epoch_hour: Column) -> Column:
    """Convert hours since the epoch to the hour of the day (0 to 23)."""
    return pmod(epoch_hour, 24).cast("int")


def iso_weekday(epoch_hour: Column) -> Column:
    """Convert hours since the epoch to the ISO weekday (1 = Monday, 7 = Sunday)."""
    return weekday(date_from_unix_date(floor(epoch_hour / 24))) + 1


def is_weekend(epoch_hour: Column) -> Column:
    """Check whether an epoch hour falls on a Saturday or Sunday."""
    return iso_weekday(epoch_hour) > 5


def iso_time(ts: Column, offset_seconds: Column) -> Column:
    """Format `ts` as ISO-8601 at an offset, e.g. `2024-02-05T23:30:00-03:30`. UTC is `+00:00`."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    local_time = timestamp_add("SECOND", unix_seconds(ts) + offset_seconds, epoch)
    offset_minutes = floor(F.abs(offset_seconds) / MINUTE)
    return concat(
        replace(local_time.cast("string"), lit(" "), lit("T")),
        when(offset_seconds < 0, "-").otherwise("+"),
        lpad(floor(offset_minutes / 60).cast("string"), 2, "0"),
        lit(":"),
        lpad((offset_minutes % 60).cast("string"), 2, "0"),
    )
