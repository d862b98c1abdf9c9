"""Monitoring queries that evaluate the accuracy of published forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.operators import hindsight, monitoring
from airtide.operators.monitoring import ACTUAL
from airtide.operators.profiling import summarize_data
from airtide.operators.scoring import (
    PREDICTION_COLUMN,
    get_median_station,
    rank_stations,
)
from airtide.schemas import ORIGIN_COLUMN
from airtide.sources.store import TableStore
from airtide.sources.tables import read_table


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    forecasts = read_table(spark, data_dir, "issued_forecasts")
    return forecasts, read_table(spark, data_dir, "no2_readings")


def _rank_stations_by_error(
    forecasts: DataFrame, readings: DataFrame, horizon: int
) -> DataFrame:
    matured_forecasts = monitoring.get_matured_forecasts(forecasts, readings, horizon)
    return rank_stations(monitoring.compute_station_mae(matured_forecasts))


def matured_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and per-station error metrics for forecasts with an observed target."""
    return monitoring.compute_matured_metrics(*_read_inputs(spark, data_dir))


def mae_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast MAE with the best seasonal-naive baseline for each horizon."""
    return monitoring.compare_with_baselines(*_read_inputs(spark, data_dir))


def station_error(spark: SparkSession, data_dir: str, horizon: int = 24) -> DataFrame:
    """Rank the stations by forecast MAE for one horizon."""
    return _rank_stations_by_error(*_read_inputs(spark, data_dir), horizon).drop(
        "ranked_rows"
    )


def median_error_station(
    spark: SparkSession, data_dir: str, horizon: int = 24
) -> DataFrame:
    """Return forecasts, actuals and the daily baseline for the station with the median MAE."""
    forecasts, readings = _read_inputs(spark, data_dir)
    ranked_stations = _rank_stations_by_error(forecasts, readings, horizon)
    is_median = F.col("station_id") == F.lit(get_median_station(ranked_stations))
    matured_forecasts = monitoring.get_matured_forecasts(
        forecasts.filter(is_median),
        readings.filter(is_median),
        horizon,
        {24: "baseline_24h"},
    )
    return matured_forecasts.select(
        "station_id",
        ORIGIN_COLUMN,
        "target_at",
        "model_version",
        PREDICTION_COLUMN,
        ACTUAL,
        "baseline_24h",
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild history features as of each run, and count late-arriving and revised hours."""
    return hindsight.build_point_in_time_features(*_read_inputs(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 95% conformal prediction interval from past errors, and flag coverage of the actual."""
    return hindsight.with_conformal_intervals(*_read_inputs(spark, data_dir))


def data_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write a single-row JSON summary of the report's input data, and return it."""
    forecasts, readings = _read_inputs(spark, data_dir)
    summary = summarize_data(readings, read_table(spark, data_dir, "stations"))
    forecast_station_count = forecasts.agg(F.count_distinct("station_id")).scalar()
    report = TableStore(spark, store_dir).report("data_extent", "json")
    report.replace(summary.withColumn("forecast_stations", forecast_station_count))
    return report.read()
