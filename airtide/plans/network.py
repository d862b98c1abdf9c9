"""Queries and simple forecasting models for the network-wide mean NO2 time series."""

from collections.abc import Mapping

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.models.arima import ArimaSpec, forecast_with_exogenous
from airtide.models.boosting import BoostingSpec
from airtide.models.comparison import CANDIDATE_MODELS, compare_models
from airtide.models.inputs import OneHot
from airtide.operators import analysis, network
from airtide.sources.scratch import materialize
from airtide.sources.tables import read_table


def _load_network_series(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "wide_records")
    return network.build_network_series(analysis.hourly_levels(records))


def network_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average all stations into one hourly series, with temperature and calendar columns."""
    temperatures = read_table(spark, data_dir, "hourly_temperatures")
    return analysis.with_temperature(
        _load_network_series(spark, data_dir), temperatures
    ).select(
        "measured_at", "no2_level", "temp_c", "hour_of_day", "day_name", "month_name"
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the timestamps chronologically into 70% training, 20% validation and 10% test."""
    levels = analysis.hourly_levels(read_table(spark, data_dir, "wide_records"))
    return network.with_chronological_split(levels.select("measured_at").distinct())


def weekday_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each validation hour using the training mean for its weekday."""
    split_series = network.with_chronological_split(
        _load_network_series(spark, data_dir)
    )
    validation = network.select_split(split_series, "validation")
    training = network.select_split(split_series, "train")
    return network.with_weekday_mean(validation, training, "predicted_no2").select(
        "measured_at",
        "day_name",
        F.col("no2_level").alias("actual_no2"),
        "predicted_no2",
    )


def weekday_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the weekday in the network series, dropping the first category."""
    series = materialize(network_mean(spark, data_dir).drop("month_name"))
    encoder = OneHot.learn(series, ["day_name"], drop_first=True)
    categories = [row.category for row in encoder.table.orderBy("code").collect()]
    indicator_values = (
        vector_to_array(F.col("indicators")).cast("array<int>").cast("array<string>")
    )
    return encoder.encode(series).select(
        *series.columns,
        F.lit(",".join(categories)).alias("indicator_names"),
        F.array_join(indicator_values, ",").alias("indicators"),
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    candidates: Mapping[str, BoostingSpec] = CANDIDATE_MODELS,
) -> DataFrame:
    """Compare boosted models trained on temperature, hour and weekday with the weekday baseline."""
    return compare_models(
        network.with_chronological_split(network_mean(spark, data_dir)), candidates
    )


def network_arima(
    spark: SparkSession, data_dir: str, hours: int = 72, spec: ArimaSpec = ArimaSpec()
) -> DataFrame:
    """Fit a seasonal ARIMA to the training period, and forecast the hours that follow it.

    Temperature and hour of day are exogenous regressors. Each forecast row includes its 95%
    prediction interval and the actual NO2 level.
    """
    split_series = network.with_chronological_split(network_mean(spark, data_dir))
    actuals = split_series.select("measured_at", F.col("no2_level").alias("actual_no2"))
    forecast = forecast_with_exogenous(
        network.select_split(split_series, "train"), hours, spec
    )
    return forecast.join(actuals, "measured_at", "left")
