"""NO2 trend analysis: weather effects, daily seasonality and long-term levels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.functions.clock import local_hour
from airtide.operators import layers, statistics, trends
from airtide.operators.special_days import FIXED_HOLIDAYS, compare_special_days
from airtide.plans.warehouse import (
    staged_readings,
    staged_stations,
    station_daily,
    station_hourly,
)
from airtide.schemas import WEATHER_VARIABLES
from airtide.sources.tables import read_table


def _load_observation_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = staged_readings(spark, data_dir)
    stations = staged_stations(spark, data_dir)
    return layers.build_observation_facts(readings, stations)


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each station's NO2 on each weather variable for the same hour.

    Wind direction is excluded because linear regression is not meaningful for a circular variable.
    """
    pairs = [
        (name, "no2_ug_m3")
        for name in WEATHER_VARIABLES
        if name != "wind_direction_10m"
    ]
    return statistics.compute_pairwise_regression(
        station_hourly(spark, data_dir), pairs, by=["station_id"]
    ).select(
        "station_id",
        F.col("x_name").alias("variable_name"),
        "pair_count",
        "slope",
        "correlation",
    )


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each station's hourly series into trend, daily seasonality and remainder."""
    return trends.decompose(read_table(spark, data_dir, "no2_readings"))


def adjusted_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the network's daily NO2 level, adjusted for station openings and closures."""
    return trends.estimate_adjusted_levels(station_daily(spark, data_dir))


def approx_hourly_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate NO2 quartiles by station type and local hour for box plots."""
    hour = local_hour("observed_at").alias("local_hour")
    return statistics.compute_box_plot_statistics(
        _load_observation_facts(spark, data_dir), ["station_type", hour]
    )


def special_day_contrast(
    spark: SparkSession, data_dir: str, special: Sequence[str] = FIXED_HOLIDAYS
) -> DataFrame:
    """Compare each station's NO2 on special days with the same weekday in surrounding weeks."""
    return compare_special_days(_load_observation_facts(spark, data_dir), special)
