"""UTC calendar arithmetic on timestamps, Unix seconds and GTFS service times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stoplag.functions.common import ColumnOrName, to_column

MINUTE = 60
QUARTER_HOUR = 900
HOUR = 3_600
DAY = 86_400

# Timestamp format of window bounds in result messages, in UTC.
WINDOW_BOUND_FORMAT = "yyyy-MM-dd HH:mm:ss"

_MAX_UNIX_SECONDS = (2**63 - 1) // 1_000_000 - DAY
_SERVICE_TIME_PATTERN = r"\A[0-9]{1,6}:[0-5][0-9]:[0-5][0-9]\z"


def from_unix_seconds(seconds: ColumnOrName) -> Column:
    """Convert Unix seconds to a timestamp; null if the value is out of range."""
    seconds = to_column(seconds)
    return F.when(
        seconds.between(-_MAX_UNIX_SECONDS, _MAX_UNIX_SECONDS),
        F.timestamp_seconds(seconds),
    )


def period_index(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return F.timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's hour of the day in UTC, from 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def parse_window_bound(text: ColumnOrName) -> Column:
    """Parse a result message's window bound as a timestamp; null if it is malformed."""
    return F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit(f"{WINDOW_BOUND_FORMAT}X")
    )


def parse_service_day(start_date: ColumnOrName) -> Column:
    """Parse a trip's ``yyyyMMdd`` start date as days since the epoch; null if it is malformed."""
    start_date = to_column(start_date)
    midnight = F.try_to_timestamp(
        F.concat(start_date, F.lit(" Z")), F.lit("yyyyMMdd X")
    )
    return F.when(start_date.rlike(r"\A[0-9]{8}\z"), period_index(midnight, DAY))


def parse_service_seconds(time: ColumnOrName) -> Column:
    """Parse ``H:MM:SS`` as seconds since midnight of the service day. Hours may exceed 23."""
    time = to_column(time)
    hours, minutes, seconds = (
        F.split(time, ":")[part].cast("long") for part in range(3)
    )
    return F.when(
        time.rlike(_SERVICE_TIME_PATTERN), hours * HOUR + minutes * MINUTE + seconds
    )


def scheduled_unix_seconds(start_date: ColumnOrName, time: ColumnOrName) -> Column:
    """Convert a service date and scheduled time to Unix seconds; null if either is malformed."""
    return parse_service_day(start_date) * DAY + parse_service_seconds(time)
