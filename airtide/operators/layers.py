"""Warehouse layer transformations, from the load log to daily statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide import schemas
from airtide.functions.clock import hour_number, utc_midnight
from airtide.operators.dedup import deduplicate_by_time
from airtide.operators.joins import is_broadcastable
from airtide.operators.wide import VALID_FLAG
from airtide.schemas import STATION_HOUR_KEY, WEATHER_VARIABLES
from airtide.sizing import repartition_by_row_count

STATION_DAY_KEY = ["station_id", "observed_date"]
COORDINATE_RENAMES = {"longitude": "station_longitude", "latitude": "station_latitude"}

_ATTRIBUTE_COLUMNS = [
    "station_name",
    "station_type",
    "altitude_m",
    *COORDINATE_RENAMES.values(),
]
_HOURS_PER_WEEK = 168


def current_readings(
    loads: DataFrame, count_as: str | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest load per station-hour, valid or not; see ``deduplicate_by_time``.

    ``within`` lists columns derived from the station-hour that already partition the loads.
    If empty, the loads are repartitioned by station and week without pre-aggregation: duplicates
    are rare, so it would add a sort for little gain, and adjacent hours compress well.
    Repartitioning triggers an eager count to size partitions for an in-memory sort.
    """
    if within:
        return deduplicate_by_time(
            loads, [*STATION_HOUR_KEY, *within], "ingested_at", count_as
        )
    loads_with_week = loads.withColumn(
        "_week", F.floor(hour_number("observed_at") / _HOURS_PER_WEEK)
    )
    repartitioned = repartition_by_row_count(loads_with_week, "station_id", "_week")
    return current_readings(repartitioned, count_as, ["_week"]).drop("_week")


def stage_readings(readings: DataFrame) -> DataFrame:
    """Enforce the readings schema and keep valid rows. Expects one row per station-hour."""
    readings = schemas.enforce_schema(readings, schemas.READINGS, "readings")
    return readings.filter(F.col("validity") == VALID_FLAG).drop("validity")


def stage_loads(loads: DataFrame) -> DataFrame:
    """Return the station-hours whose latest load is valid, with no fallback to older loads.

    Equivalent to staging ``current_readings``, but converts the flag to a boolean first to allow a
    hash aggregate. A sort is then only needed if the query selects the string ``source_file``.
    """
    flagged = loads.withColumn("validity", F.col("validity") == VALID_FLAG)
    return current_readings(flagged).filter("validity").drop("validity")


def stage_stations(stations: DataFrame) -> DataFrame:
    """Enforce the stations schema and keep the stations that measure NO2."""
    return schemas.enforce_schema(stations, schemas.STATIONS, "stations").filter(
        "measures_no2"
    )


def stage_weather(weather: DataFrame) -> DataFrame:
    """Enforce the weather schema, keeping only the declared columns."""
    return schemas.enforce_schema(weather, schemas.WEATHER, "weather")


def _select_attributes(stations: DataFrame) -> DataFrame:
    return stations.withColumnsRenamed(COORDINATE_RENAMES).select(
        "station_id", *_ATTRIBUTE_COLUMNS
    )


def _with_attributes(readings: DataFrame, stations: DataFrame) -> DataFrame:
    return readings.join(_select_attributes(stations), "station_id")


def can_broadcast_stations(stations: DataFrame) -> bool:
    """Check whether the station attributes joined to readings are small enough to broadcast."""
    return is_broadcastable(_select_attributes(stations))


def enrich_hourly_readings(
    readings: DataFrame, stations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Join staged readings to staged stations and add hourly weather where available."""
    hourly_weather = weather.select("observed_at", *WEATHER_VARIABLES)
    enriched = _with_attributes(readings, stations).join(
        hourly_weather, "observed_at", "left"
    )
    return enriched.select(
        *STATION_HOUR_KEY,
        "no2_ug_m3",
        *_ATTRIBUTE_COLUMNS,
        *WEATHER_VARIABLES,
        "source_year",
        "ingested_at",
    )


def build_observation_facts(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the same rows as ``enrich_hourly_readings``, skipping the weather join."""
    facts = _with_attributes(readings, stations)
    return facts.select(
        *STATION_HOUR_KEY, "no2_ug_m3", *_ATTRIBUTE_COLUMNS, "source_year"
    )


def compute_daily_statistics(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the reading count, mean, min and max per staged station and UTC day.

    Readings are aggregated before the station join, which reduces its input 24-fold.
    """
    daily = readings.groupBy(
        "station_id", utc_midnight("observed_at").alias("observed_date")
    ).agg(
        F.count("*").alias("observed_hours"),
        F.avg("no2_ug_m3").alias("avg_no2_ug_m3"),
        F.min("no2_ug_m3").alias("min_no2_ug_m3"),
        F.max("no2_ug_m3").alias("max_no2_ug_m3"),
    )
    enriched = daily.join(stations.select("station_id", "station_name"), "station_id")
    return enriched.select(*schemas.STATION_DAILY.names)


def find_affected_days(loads: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the distinct station-days in ``loads``, restricted to staged stations."""
    days = loads.select(
        "station_id", utc_midnight("observed_at").alias("observed_date")
    ).distinct()
    return days.join(stations, "station_id", "left_semi")


def diff_daily_statistics(
    days: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Compare two daily table versions on the given station-days; missing days get zero hours."""
    for prefix, table in (("old", before), ("new", after)):
        stats = table.select(
            *STATION_DAY_KEY,
            F.col("observed_hours").alias(f"{prefix}_hours"),
            F.col("avg_no2_ug_m3").alias(f"{prefix}_avg_no2_ug_m3"),
        )
        days = days.join(stats, STATION_DAY_KEY, "left").fillna({f"{prefix}_hours": 0})
    return days.select(
        *STATION_DAY_KEY,
        "old_hours",
        "new_hours",
        "old_avg_no2_ug_m3",
        "new_avg_no2_ug_m3",
    )


def classify_reading_changes(existing: DataFrame, submitted: DataFrame) -> DataFrame:
    """Classify each submitted reading as 'inserted', 'confirmed' or 'corrected'."""
    old = existing.select(
        *STATION_HOUR_KEY,
        F.lit(True).alias("was_stored"),
        F.col("no2_ug_m3").alias("old_no2_ug_m3"),
        F.col("validity").alias("old_validity"),
    )
    new = submitted.select(*STATION_HOUR_KEY, F.col("no2_ug_m3").alias("new_no2_ug_m3"))
    same_value = F.col("old_no2_ug_m3") == F.col("new_no2_ug_m3")
    outcome = (
        F.when(F.col("was_stored").isNull(), "inserted")
        .when(same_value & (F.col("old_validity") == VALID_FLAG), "confirmed")
        .otherwise("corrected")
    )
    return new.join(old, STATION_HOUR_KEY, "left").select(
        *STATION_HOUR_KEY,
        outcome.alias("outcome"),
        "old_no2_ug_m3",
        "old_validity",
        "new_no2_ug_m3",
    )
