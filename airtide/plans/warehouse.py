"""Warehouse queries: enriched hourly readings, the fact table and daily statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.jobs import warehouse
from airtide.jobs.ingestion import seed_store
from airtide.operators import layers
from airtide.plans.defaults import LOAD_CUTOFF
from airtide.sources.scratch import materialize
from airtide.sources.store import TableStore
from airtide.sources.tables import read_table


def staged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings flagged valid in the latest load of each station-hour."""
    return layers.stage_loads(read_table(spark, data_dir, "no2_readings"))


def staged_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations that measure NO2."""
    return layers.stage_stations(read_table(spark, data_dir, "stations"))


def staged_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly weather data with only the columns declared in its schema."""
    return layers.stage_weather(read_table(spark, data_dir, "weather_hours"))


def station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid reading with its station's attributes and the same hour's weather."""
    return layers.enrich_hourly_readings(
        staged_readings(spark, data_dir),
        staged_stations(spark, data_dir),
        staged_weather(spark, data_dir),
    )


def station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily statistics per station directly, without building the warehouse."""
    readings = staged_readings(spark, data_dir)
    stations = staged_stations(spark, data_dir)
    return layers.compute_daily_statistics(readings, stations)


def fct_observations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table of hourly observations and return the stored rows."""
    table = TableStore(spark, store_dir).observations
    table.replace(
        layers.build_observation_facts(
            staged_readings(spark, data_dir), staged_stations(spark, data_dir)
        )
    )
    return table.read()


def _build_layers(store: TableStore, data_dir: str) -> DataFrame:
    loads, stations, weather = (
        read_table(store.spark, data_dir, name)
        for name in ("no2_readings", "stations", "weather_hours")
    )
    latest_readings = materialize(layers.current_readings(loads))
    return warehouse.build_warehouse(store, latest_readings, stations, weather)


def build_warehouse(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build and test all layers, and return the stored daily statistics."""
    store = TableStore(spark, store_dir)
    _build_layers(store, data_dir)
    return store.station_daily.read()


def warehouse_tests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build all layers and return the violation count for each data quality test."""
    return _build_layers(TableStore(spark, store_dir), data_dir)


def refresh_station_daily(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = LOAD_CUTOFF,
) -> DataFrame:
    """Incrementally refresh the daily mart with loads ingested at or after ``cutoff``.

    Returns the old and new statistics for the affected days. If the mart does not exist, it is
    first initialized to its state as of the cutoff.
    """
    store = TableStore(spark, store_dir)
    loads = read_table(spark, data_dir, "no2_readings")
    stations = staged_stations(spark, data_dir)
    is_new = F.col("ingested_at") >= F.lit(cutoff)
    daily_mart = store.station_daily
    seed_store(store, loads=loads.filter(~is_new))
    if not daily_mart.exists():
        existing_readings = layers.stage_readings(store.readings.read())
        daily_mart.replace(layers.compute_daily_statistics(existing_readings, stations))
    old_stats = daily_mart.read()
    new_loads = loads.filter(is_new)
    warehouse.refresh_days(store.readings, daily_mart, new_loads, stations)
    return layers.diff_daily_statistics(
        layers.find_affected_days(new_loads, stations), old_stats, daily_mart.read()
    )
