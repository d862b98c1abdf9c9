"""Time arithmetic that is independent of the Spark session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "CET"
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def hour_number(timestamp: Column | str) -> Column:
    """Return whole hours since the Unix epoch, so consecutive hours are consecutive integers."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def epoch_hour_to_timestamp(epoch_hour: Column) -> Column:
    """Convert hours since the Unix epoch to the timestamp at the start of that hour."""
    return F.timestamp_seconds(epoch_hour.cast("long") * SECONDS_PER_HOUR)


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp, unaffected by DST transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + hours * (SECONDS_PER_HOUR * 1_000_000)
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours; negative if ``end`` is before ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (SECONDS_PER_HOUR * 1_000_000)


def _epoch_day(timestamp: Column | str) -> Column:
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY)


def utc_midnight(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return F.timestamp_seconds(_epoch_day(timestamp) * SECONDS_PER_DAY)


def utc_date(timestamp: Column | str) -> Column:
    """Return the date in UTC."""
    return F.date_from_unix_date(_epoch_day(timestamp).cast("int"))


def utc_to_timestamp(timestamp_ntz: Column) -> Column:
    """Interpret a ``TIMESTAMP_NTZ`` as UTC and return a timestamp with second precision."""
    return F.timestamp_seconds(
        (timestamp_ntz - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast("long")
    )


def local_date(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the date in ``zone``."""
    return utc_date(F.from_utc_timestamp(timestamp, zone))


def local_hour(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the hour of day (0 to 23) in ``zone``."""
    return F.pmod(hour_number(F.from_utc_timestamp(timestamp, zone)), F.lit(24)).cast(
        "int"
    )


def _utc_hour_start(date: Column, hour: Column | int) -> Column:
    return epoch_hour_to_timestamp(F.unix_date(date).cast("long") * 24 + hour)


def local_hour_start(date: Column, hour: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the timestamp at the start of a local hour.

    An hour in the spring DST gap is null, and an ambiguous hour in the autumn overlap resolves to
    its second occurrence. By default, Spark would shift the former forward and resolve the latter
    to its first occurrence.
    """
    local_time = _utc_hour_start(date, hour)
    earlier = F.to_utc_timestamp(local_time, zone)
    later = add_hours(earlier, 1)
    return F.when(F.from_utc_timestamp(later, zone) == local_time, later).when(
        F.from_utc_timestamp(earlier, zone) == local_time, earlier
    )


def day_start_unless_dst_change(date: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the timestamp at the start of a local day, or null if it has a DST transition.

    On all other days, each hour can be derived by addition without another time zone lookup.
    """
    start = F.to_utc_timestamp(_utc_hour_start(date, 0), zone)
    end = F.to_utc_timestamp(_utc_hour_start(date, 24), zone)
    return F.when(add_hours(start, 24) == end, start)
