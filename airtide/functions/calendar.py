"""Calendar labels for analysis and cyclical encodings for models."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtide.functions.clock import LOCAL_ZONE, local_date, local_hour

# Morning and evening rush hours, in local time.
PEAK_HOURS = [7, 8, 9, 17, 18, 19]

# Length of each calendar cycle, in its own unit.
CYCLE_LENGTHS = {"hour": 24, "day_of_week": 7, "day_of_year": 365.25}

CALENDAR_FEATURES = [
    *(
        f"{cycle}_{func_name}"
        for cycle in CYCLE_LENGTHS
        for func_name in ("sin", "cos")
    ),
    "is_weekend",
]


def is_weekend(date: Column) -> Column:
    """Return whether a date or local timestamp falls on Saturday or Sunday."""
    return F.weekday(date) >= 5


def day_type(date: Column) -> Column:
    """Label a date as ``Weekend`` or ``Weekday``."""
    return F.when(is_weekend(date), "Weekend").otherwise("Weekday")


def traffic_period(local_time: Column) -> Column:
    """Return ``Peak`` during rush hours on any day of the week, otherwise ``Non-Peak``."""
    return F.when(F.hour(local_time).isin(PEAK_HOURS), "Peak").otherwise("Non-Peak")


def day_name(date: Column) -> Column:
    """Return the full English name of the day of the week."""
    return F.date_format(date.cast("date"), "EEEE")


def month_name(date: Column) -> Column:
    """Return the full English name of the month."""
    return F.date_format(date.cast("date"), "MMMM")


def cyclical_calendar_features(
    timestamp: Column | str, zone: str = LOCAL_ZONE
) -> dict[str, Column]:
    """Return sin/cos encodings of the local hour, weekday and day of year, plus a weekend flag.

    Cyclical encoding keeps the ends of each cycle adjacent, such as 23:00 and 00:00.
    """
    date = local_date(timestamp, zone)
    date_parts = [local_hour(timestamp, zone), F.weekday(date), F.dayofyear(date)]
    encodings = [
        trig_func(date_part * (math.tau / period))
        for date_part, period in zip(date_parts, CYCLE_LENGTHS.values())
        for trig_func in (F.sin, F.cos)
    ]
    return dict(zip(CALENDAR_FEATURES, [*encodings, is_weekend(date).cast("int")]))
