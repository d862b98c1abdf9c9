"""Accuracy monitoring for matured forecasts, i.e. those whose target hour has been observed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.functions.clock import hour_number, epoch_hour_to_timestamp, add_hours
from airtide.functions.numbers import error_metric_columns
from airtide.operators import series
from airtide.operators.dedup import deduplicate_by_time
from airtide.operators.features import FeatureSpec
from airtide.operators.reshape import aggregate_by_station_and_overall
from airtide.operators.scoring import PREDICTION_COLUMN, with_improvement
from airtide.schemas import ORIGIN_COLUMN

FORECAST_KEY = ["station_id", ORIGIN_COLUMN, "horizon_hours", "model_version"]
ACTUAL = "actual_no2_ug_m3"


def latest_issues(forecasts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate forecasts, keeping the latest run for each forecast key.

    ``within`` lists columns derived from the forecast key that already partition the rows.
    """
    return deduplicate_by_time(forecasts, [*FORECAST_KEY, *within], "generated_at")


def _with_readings(
    forecasts: DataFrame, readings: DataFrame, lookup_times: Mapping[str, Column]
) -> DataFrame:
    """Deduplicate forecasts and add the station's mean reading (or null) at each lookup time."""
    # Forecasts span far less time than readings, so filter to their range to prune the scan.
    hours = F.array(*map(hour_number, lookup_times.values()))
    span = forecasts.agg(
        F.min(F.array_min(hours)), F.max(F.array_max(hours)) + 1
    ).first()
    readings_in_span = readings.filter(
        F.col("observed_at").between(*(epoch_hour_to_timestamp(F.lit(h)) for h in span))
    )
    means = series.compute_hourly_means(readings_in_span)
    latest_forecasts = latest_issues(forecasts)
    for name, time in lookup_times.items():
        joined = latest_forecasts.withColumn("hour", hour_number(time)).join(
            means.withColumnRenamed("no2_ug_m3", name), ["station_id", "hour"], "left"
        )
        latest_forecasts = joined.drop("hour")
    return latest_forecasts


def with_actuals(
    forecasts: DataFrame,
    readings: DataFrame,
    baselines: Mapping[int, str] | None = None,
) -> DataFrame:
    """Deduplicate forecasts and add the actual reading at the target time (null until observed).

    ``baselines`` maps periods to output column names for their seasonal-naive forecasts.
    """
    lookup_times = {ACTUAL: F.col("target_at")}
    for period, name in (baselines or {}).items():
        lookup_times[name] = add_hours(
            ORIGIN_COLUMN, -F.pmod(-F.col("horizon_hours"), F.lit(period))
        )
    return _with_readings(forecasts, readings, lookup_times)


def _mean_absolute_error(prediction_column: str) -> Column:
    return F.avg(F.abs(F.col(ACTUAL) - F.col(prediction_column)))


def compute_matured_metrics(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute matured forecast error metrics by version and horizon, overall and per station."""
    keys = ["model_version", "horizon_hours"]
    metrics = ["mae", "mse", "rmse", "smape"]
    scored = aggregate_by_station_and_overall(
        with_actuals(forecasts, readings),
        keys,
        F.count("*").alias("forecast_count"),
        F.count(ACTUAL).alias("matured_count"),
        *error_metric_columns(F.col(ACTUAL), F.col(PREDICTION_COLUMN), *metrics),
    )
    return scored.select(
        *keys, "scope", "station_id", "forecast_count", "matured_count", *metrics
    )


def compare_with_baselines(
    forecasts: DataFrame, readings: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Compare model and baseline MAE per horizon, evaluated on the same rows.

    Model versions are weighted equally.
    """
    mae_columns = {"mae_model": PREDICTION_COLUMN}
    mae_columns |= {
        f"mae_naive_{period}h": name for period, name in spec.baseline_columns.items()
    }
    forecasts_with_actuals = with_actuals(forecasts, readings, spec.baseline_columns)
    per_version = (
        forecasts_with_actuals.dropna(subset=[ACTUAL, *spec.baselines])
        .groupBy("horizon_hours", "model_version")
        .agg(
            *(
                _mean_absolute_error(prediction).alias(name)
                for name, prediction in mae_columns.items()
            )
        )
    )
    per_horizon = per_version.groupBy("horizon_hours").agg(
        *(F.avg(name).alias(name) for name in mae_columns)
    )
    model_mae, *baseline_maes = mae_columns
    return with_improvement(per_horizon, model_mae, baseline_maes)


def get_matured_forecasts(
    forecasts: DataFrame,
    readings: DataFrame,
    horizon: int,
    baselines: Mapping[int, str] | None = None,
) -> DataFrame:
    """Return the ``with_actuals`` rows for one horizon that have a non-null actual."""
    horizon_forecasts = forecasts.filter(F.col("horizon_hours") == horizon)
    return with_actuals(horizon_forecasts, readings, baselines).filter(
        F.col(ACTUAL).isNotNull()
    )


def compute_station_mae(matured_forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error per station, weighting model versions equally."""
    per_version = matured_forecasts.groupBy("station_id", "model_version").agg(
        _mean_absolute_error(PREDICTION_COLUMN).alias("mae")
    )
    return per_version.groupBy("station_id").agg(
        F.count("*").alias("version_count"), F.avg("mae").alias("mae")
    )
