"""Queries that build the clean hourly analysis table and explore temporal and spatial patterns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.operators import analysis, exploration, statistics
from airtide.sources.store import TableStore
from airtide.sources.tables import read_table


def _load_hourly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.hourly_levels(read_table(spark, data_dir, "wide_records"))


def _build_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ("wide_records", "hourly_temperatures", "stations")
    return analysis.build_clean_table(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def analysis_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean hourly table from all monthly files and return the stored result."""
    table = TableStore(spark, store_dir).analysis
    table.replace(_build_clean_table(spark, data_dir))
    return table.read()


def missing_levels(
    spark: SparkSession,
    data_dir: str,
    station_id: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """List the station-hours that need imputation, optionally filtered by station and day."""
    levels = analysis.hourly_levels(read_table(spark, data_dir, "wide_records"))
    if station_id is not None:
        levels = levels.filter(F.col("station_id") == station_id)
    if day is not None:
        levels = levels.filter(F.col("local_date") == day)
    return (
        levels.filter(F.col("no2_level").isNull())
        .select("station_id", "measured_at")
        .distinct()
    )


def temporal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean NO2 by hour of day, date, weekday and month."""
    return exploration.temporal_profiles(_load_hourly_levels(spark, data_dir))


def period_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare peak with off-peak hours, and weekdays with weekends, per station type."""
    stations = read_table(spark, data_dir, "stations")
    return exploration.compare_traffic_periods(
        _load_hourly_levels(spark, data_dir), stations
    )


def top_periods(
    spark: SparkSession, data_dir: str, hours: int = 4, dates: int = 2
) -> DataFrame:
    """Find the hours of day and the dates with the highest mean NO2."""
    return exploration.top_periods(
        _load_hourly_levels(spark, data_dir), {"hour": hours, "date": dates}
    )


def geo_heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed station's coordinates and mean NO2 as weighted heat map points."""
    stations = read_table(spark, data_dir, "stations")
    return exploration.station_means(
        exploration.station_daily_totals(_load_hourly_levels(spark, data_dir)), stations
    )


def extreme_stations(spark: SparkSession, data_dir: str, count: int = 2) -> DataFrame:
    """Find the stations with the lowest and highest mean NO2."""
    return exploration.rank_extreme_stations(geo_heat_points(spark, data_dir), count)


def station_monthly(
    spark: SparkSession, data_dir: str, station_ids: Sequence[str] | None = None
) -> DataFrame:
    """Compute monthly means for the given stations, defaulting to the least and most polluted."""
    stations = read_table(spark, data_dir, "stations")
    daily_totals = exploration.station_daily_totals(
        _load_hourly_levels(spark, data_dir)
    )
    if station_ids is None:
        selected_stations = exploration.rank_extreme_stations(
            exploration.station_means(daily_totals, stations)
        )
    else:
        selected_stations = stations.filter(F.col("station_id").isin(*station_ids))
    return exploration.monthly_means(daily_totals, selected_stations)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate NO2, temperature, altitude and coordinates over all hourly rows."""
    columns = ["no2_level", "temp_c", "altitude_m", "longitude", "latitude"]
    return statistics.compute_correlation_matrix(
        _build_clean_table(spark, data_dir), columns
    )


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate linear regressions of NO2 on temperature and on latitude."""
    pairs = [("temp_c", "no2_level"), ("latitude", "no2_level")]
    regressions = statistics.compute_pairwise_regression(
        _build_clean_table(spark, data_dir), pairs
    )
    return regressions.select(
        F.col("x_name").alias("predictor"), "pair_count", "slope", "intercept"
    )
