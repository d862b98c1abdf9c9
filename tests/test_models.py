import math
import random
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtide.errors import InsufficientHistoryError
from airtide.models import arima
from airtide.models.comparison import CANDIDATE_MODELS, compare_models
from airtide.operators import network
from airtide.sources.tables import create_literal_table
from tests.builders import collect_dicts


def make_points_df(spark, rows):
    return create_literal_table(spark, rows, "id int, site string, x double, y double")


def make_linear_df(spark):
    rng = random.Random(3)
    inputs = [(row_id, rng.choice("ab"), rng.uniform(-1, 1)) for row_id in range(400)]
    return make_points_df(
        spark,
        [(row_id, site, x, 20 * (site == "b") + 8 * x) for row_id, site, x in inputs],
    )


def make_series_df(spark, values):
    start = datetime(2024, 1, 1, 0, 30)
    rows = [(start + timedelta(hours=hour), value) for hour, value in enumerate(values)]
    return create_literal_table(
        spark, rows, "measured_at timestamp_ntz, no2_level double"
    )


def test_tree_models_outperform_weekday_mean_on_daily_cycle_without_using_test_split(
    spark,
):
    values = [30.0 + 20 * (hour % 24 > 11) for hour in range(900)] + [1e6] * 100
    values[31 * 24 : 32 * 24] = [None] * 24
    series_df = network.build_network_series(make_series_df(spark, values))
    split_df = network.with_chronological_split(
        series_df.withColumn("temp_c", F.lit(None).cast("double"))
    )
    candidates = {
        name: replace(spec, tree_count=2) for name, spec in CANDIDATE_MODELS.items()
    }
    metrics = {
        row["model"]: row for row in collect_dicts(compare_models(split_df, candidates))
    }
    assert {row["row_count"] for row in metrics.values()} == {200 - 24}
    assert metrics["weekday_mean"]["mae"] == pytest.approx(10, abs=0.1)
    assert (
        max(metrics[name]["rmse"] + metrics[name]["train_mse"] for name in candidates)
        < 0.01
    )


def test_arima_recovers_parameters_of_simulated_series_with_gaps(spark):
    shocks = np.random.default_rng(5).normal(0, 2, 9000)
    diffs, values = [0.0], [100.0]
    for previous_shock, shock in zip(shocks, shocks[1:]):
        diffs.append(0.6 * diffs[-1] + shock + 0.3 * previous_shock)
        values.append(values[-1] + diffs[-1])
    values[4000:4030] = [None] * 30
    spec = arima.ArimaSpec(
        differences=(1,), value_lags=(1,), shock_lags=(1,), long_order=10
    )
    model = arima.fit_arima(make_series_df(spark, values), spec)
    fitted_params = (
        model.value_weights[1],
        model.shock_weights[1],
        model.shock_deviation,
    )
    assert fitted_params == pytest.approx((0.6, 0.3, 2), abs=0.05)

    (_, prediction, first_std_error), (_, _, second_std_error) = model.forecast(2)
    assert prediction == pytest.approx(
        values[-1] + 0.6 * diffs[-1] + 0.3 * shocks[-1], abs=0.2
    )
    assert (first_std_error, second_std_error) == pytest.approx(
        (2, 2 * math.hypot(1, 1.9)), rel=0.05
    )


def test_seasonal_arima_outperforms_seasonal_naive_baseline_on_held_out_hours(spark):
    hours = np.arange(3000 + 72)
    noise = np.random.default_rng(8).normal(0, 3, len(hours))
    values = 40 + 15 * np.sin(hours * math.tau / 24) + noise
    forecast = collect_dicts(
        arima.forecast_series(make_series_df(spark, values[:3000].tolist()), 72)
    )
    assert forecast[0]["measured_at"] == datetime(2024, 1, 1, 0, 30) + timedelta(
        hours=3000
    )
    actual = values[3000:]
    predicted = np.array([row["predicted_no2"] for row in forecast])
    seasonal_naive = np.tile(values[2976:3000], 3)
    assert (
        np.abs(actual - predicted).mean() < 0.9 * np.abs(actual - seasonal_naive).mean()
    )
    within_interval = [
        row["lower_95"] < value < row["upper_95"]
        for row, value in zip(forecast, actual)
    ]
    assert np.mean(within_interval) > 0.9


def test_arima_uses_exogenous_temperature_and_measures_horizon_from_last_row(spark):
    rng = np.random.default_rng(2)
    temperatures = rng.normal(10, 5, 1500)
    levels = [
        *(60 - 2 * temperatures + rng.normal(0, 0.5, 1500))[:-3].tolist(),
        *[None] * 3,
    ]
    start = datetime(2024, 1, 1, 0, 30)
    timestamps = (start + timedelta(hours=hour) for hour in range(1500))
    schema = "measured_at timestamp_ntz, no2_level double, temp_c double"
    training_df = create_literal_table(
        spark, zip(timestamps, levels, temperatures.tolist()), schema
    )
    (forecast_row,) = collect_dicts(arima.forecast_with_exogenous(training_df, 1))
    assert (forecast_row["measured_at"], forecast_row["hours_ahead"]) == (
        start + timedelta(hours=1500),
        1,
    )
    assert forecast_row["predicted_no2"] == pytest.approx(
        60 - 2 * temperatures[-168::24].mean(), abs=1
    )


def test_arima_raises_on_insufficient_history(spark):
    with pytest.raises(InsufficientHistoryError):
        arima.fit_arima(make_series_df(spark, [1.0] * 50))
