"""Explore NO2 by time and station, using the analysis table or ``analysis.hourly_levels``.

Each query first aggregates the hourly rows by time or by station. Labels, joins and rankings
then operate on those totals instead of on every hour of every station.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.functions import calendar
from airtide.functions.numbers import round_float_noise
from airtide.operators.analysis import aggregate_imputed_levels
from airtide.operators.ranking import top_k_by_category


def _means_from_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    sums = (
        totals.filter(F.col("row_count") > 0)
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("sum_no2").alias("sum_no2"),
            F.max("max_no2").alias("max_no2"),
        )
    )
    return sums.withColumn("mean_no2", F.col("sum_no2") / F.col("row_count"))


def _period_labels() -> dict[str, Column]:
    time = F.col("measured_at")
    return {
        "hour": F.format_string("%02d", F.hour(time)),
        "date": time.cast("date").cast("string"),
        "weekday": calendar.day_name(time),
        "month": F.format_string("%02d", F.month(time)),
    }


def temporal_profiles(levels: DataFrame) -> DataFrame:
    """Compute mean NO2 by hour of day, by date, by weekday and by month."""
    labels = _period_labels()
    periods = aggregate_imputed_levels(levels, "measured_at").withColumns(labels)
    metric_cols = ["row_count", "sum_no2", "max_no2"]
    unpivoted = periods.unpivot(metric_cols, list(labels), "profile", "period_label")
    return _means_from_totals(unpivoted, "profile", "period_label").drop(
        "sum_no2", "max_no2"
    )


def top_periods(levels: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return the top periods by mean NO2 per profile in ``limits``; ties go to the lower label."""
    hourly_totals = aggregate_imputed_levels(levels, "measured_at")
    labels = _period_labels()
    order_by = [round_float_noise("mean_no2").desc(), F.col("period_label")]
    ranking_specs = {}
    for profile, limit in limits.items():
        means = _means_from_totals(hourly_totals, labels[profile].alias("period_label"))
        ranking_specs[profile] = (
            means.select("period_label", "mean_no2"),
            order_by,
            limit,
        )
    return top_k_by_category(ranking_specs, "profile", "top_rank")


def compare_traffic_periods(levels: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate NO2 by station type, weekday vs. weekend, and rush hour vs. off-peak."""
    traffic_period = calendar.traffic_period(F.col("measured_at")).alias("traffic_time")
    day_type = calendar.day_type(F.col("local_date")).alias("day_type")
    daily_totals = aggregate_imputed_levels(levels, "station_id", traffic_period)
    periods = _means_from_totals(daily_totals, "station_id", day_type, "traffic_time")
    enriched = periods.join(
        stations.select("station_id", "station_type"), "station_id", "left"
    )
    keys = ["station_type", "day_type", "traffic_time"]
    return _means_from_totals(enriched, *keys).select(
        *keys, "row_count", "mean_no2", "max_no2"
    )


def station_daily_totals(levels: DataFrame) -> DataFrame:
    """Compute totals per station and date, the input to the station-level queries."""
    return aggregate_imputed_levels(levels, "station_id")


def station_means(daily_totals: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each listed station's location and mean NO2, from ``station_daily_totals``."""
    return (
        _means_from_totals(daily_totals, "station_id")
        .join(stations, "station_id")
        .select(
            "station_id",
            "station_name",
            "latitude",
            "longitude",
            "altitude_m",
            "mean_no2",
        )
    )


def rank_extreme_stations(means: DataFrame, limit: int = 2) -> DataFrame:
    """Rank the least and most polluted of ``station_means``; rank 1 is the most extreme of each."""
    candidates = means.select("station_id", "station_name", "mean_no2")
    order_by = [round_float_noise("mean_no2"), F.col("station_id")]
    ranking_specs = {
        "lowest": (candidates, order_by, limit),
        "highest": (candidates, [column.desc() for column in order_by], limit),
    }
    return top_k_by_category(ranking_specs, "extreme", "extreme_rank")


def monthly_means(daily_totals: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up ``station_daily_totals`` to mean NO2 per month of year for the given stations."""
    monthly = _means_from_totals(
        daily_totals, "station_id", F.month("local_date").alias("month_of_year")
    )
    joined = monthly.join(
        stations.select("station_id", "station_name").distinct(), "station_id"
    )
    return joined.select(
        "station_id", "station_name", "month_of_year", "row_count", "mean_no2"
    )
