"""Seasonal ARIMA for the network's hourly series, fitted by two distributed regressions.

Maximum likelihood would scan the series sequentially in one task. The Hannan-Rissanen (1982)
method needs only lagged columns: a long autoregression estimates each hour's shock (innovation),
and a second regression on lagged values and shocks gives the coefficients. Hours next to a gap
are excluded from both, so the series needs no imputation.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.errors import InsufficientHistoryError
from airtide.functions.clock import hour_number, utc_to_timestamp
from airtide.operators import series
from airtide.sources.scratch import materialize
from airtide.sources.tables import create_literal_table

_Z_SCORE_95 = 1.959964
_DAILY_HARMONICS = 3
_TYPICAL_WEATHER_HOURS = 168


@dataclass(frozen=True)
class ArimaSpec:
    """Differencing, autoregressive (AR) and moving-average (MA) lags, in hours."""

    differences: tuple[int, ...] = (24,)
    value_lags: tuple[int, ...] = (1, 2)
    shock_lags: tuple[int, ...] = (1, 24, 25)
    long_order: int = 74

    @property
    def differencing(self) -> np.ndarray:
        """The coefficients of the differencing polynomial, starting at lag 0."""
        weights = np.ones(1)
        for lag in self.differences:
            weights = np.convolve(weights, _lag_polynomial({lag: -1.0}))
        return weights


def _lag_polynomial(weights: Mapping[int, float]) -> np.ndarray:
    """Return lag polynomial coefficients: 1 at lag 0, followed by the weight of each lag."""
    return np.array(
        [1.0, *(weights.get(lag + 1, 0.0) for lag in range(max(weights, default=0)))]
    )


@dataclass(frozen=True)
class ArimaModel:
    """Fitted coefficients, with the latest values and shocks used to initialize forecasts."""

    spec: ArimaSpec
    value_weights: dict[int, float]
    shock_weights: dict[int, float]
    shock_deviation: float
    recent: list[tuple[float | None, float | None]]

    def forecast(self, hours: int) -> list[tuple[int, float, float]]:
        """Return the step number, predicted level and standard error for each hour ahead."""
        ar_polynomial = _lag_polynomial(
            {lag: -weight for lag, weight in self.value_weights.items()}
        )
        ar_weights = -np.convolve(ar_polynomial, self.spec.differencing)[1:]
        ma_weights = _lag_polynomial(self.shock_weights)[1:]

        def simulate(
            steps: list[tuple[float | None, float | None]], initial_level: float
        ) -> np.ndarray:
            levels = [initial_level] * len(ar_weights)
            shocks = [0.0] * len(ma_weights)
            for observed, shock in steps:
                predicted = ar_weights @ levels[: len(ar_weights)]
                predicted += ma_weights @ shocks[: len(ma_weights)]
                levels.insert(
                    0, predicted + (shock or 0.0) if observed is None else observed
                )
                shocks.insert(0, shock or 0.0)
            return np.array(levels[:hours][::-1])

        future = [(None, None)] * hours
        mean_level = float(
            np.mean([level for level, _ in self.recent if level is not None])
        )
        predictions = simulate(self.recent + future, mean_level)
        impulse_response = simulate([(None, 1.0), *future[1:]], 0.0)
        std_errors = self.shock_deviation * np.sqrt(np.cumsum(impulse_response**2))
        return list(zip(range(1, hours + 1), predictions.tolist(), std_errors.tolist()))


def _lag_array(column: str, lags: Iterable[int]) -> Column:
    return F.array(*(series.lag_hours(column, lag) for lag in lags))


def _weighted_sum(values: Column | str, weights: list[float]) -> Column:
    terms = F.zip_with(values, F.lit(weights), lambda value, weight: value * weight)
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def _fit_least_squares(
    blocks: DataFrame, features_col: str
) -> tuple[list[float], float]:
    """Regress ``change`` on an array column and return the coefficients and RMSE."""
    is_complete = F.col("change").isNotNull() & ~F.exists(features_col, F.isnull)
    samples = blocks.filter(series.is_core_hour() & is_complete).select(
        F.col("change").alias("label"),
        array_to_vector(F.col(features_col)).alias("features"),
    )
    if samples.isEmpty():
        raise InsufficientHistoryError(
            "the series has no unbroken stretch long enough for these lags"
        )
    model = LinearRegression(fitIntercept=False, solver="normal").fit(samples)
    return model.coefficients.toArray().tolist(), model.summary.rootMeanSquaredError


def fit_arima(training: DataFrame, spec: ArimaSpec = ArimaSpec()) -> ArimaModel:
    """Fit on ``measured_at`` and ``no2_level``, treating wall-clock hours as consecutive."""
    readings = training.select(
        F.lit("network").alias("station_id"),
        utc_to_timestamp(F.col("measured_at")).alias("observed_at"),
        F.col("no2_level").alias("no2_ug_m3"),
    )
    lookback = sum(spec.differences) + max((*spec.value_lags, *spec.shock_lags))
    diff_lags = np.flatnonzero(spec.differencing).tolist()
    blocks = materialize(
        series.build_dense_blocks(readings, before=lookback + spec.long_order)
        .withColumn("levels", _lag_array("no2_ug_m3", diff_lags))
        .withColumn(
            "change", _weighted_sum("levels", spec.differencing[diff_lags].tolist())
        )
        .withColumn("past", _lag_array("change", range(1, spec.long_order + 1)))
    )
    long_ar_weights, _ = _fit_least_squares(blocks, "past")

    blocks = blocks.withColumn(
        "shock", F.col("change") - _weighted_sum("past", long_ar_weights)
    )
    terms = F.concat(
        _lag_array("change", spec.value_lags), _lag_array("shock", spec.shock_lags)
    )
    weights, rmse = _fit_least_squares(blocks.withColumn("terms", terms), "terms")

    latest = (
        blocks.filter(series.is_core_hour()).orderBy(F.desc("hour")).limit(2 * lookback)
    )
    return ArimaModel(
        spec,
        dict(zip(spec.value_lags, weights)),
        dict(zip(spec.shock_lags, weights[len(spec.value_lags) :])),
        rmse,
        [tuple(row) for row in reversed(latest.select("no2_ug_m3", "shock").collect())],
    )


def forecast_series(
    training: DataFrame, hours: int, spec: ArimaSpec = ArimaSpec()
) -> DataFrame:
    """Forecast the hours after the last training row, with 95% prediction intervals."""
    model = fit_arima(training, spec)
    hour = hour_number(utc_to_timestamp(F.col("measured_at")))
    last_observed_hour = F.max(F.when(F.col("no2_level").isNotNull(), hour))
    (trailing_gap,) = training.agg(F.max(hour) - last_observed_hour).first()
    predictions = model.forecast(trailing_gap + hours)[trailing_gap:]
    steps = [(step - trailing_gap, level, error) for step, level, error in predictions]
    last_time = training.agg(F.max("measured_at")).scalar()
    level = F.col("level")
    margin = _Z_SCORE_95 * F.col("error")
    forecast = create_literal_table(
        training.sparkSession, steps, "step int, level double, error double"
    )
    return forecast.select(
        (last_time + F.make_dt_interval(hours="step")).alias("measured_at"),
        F.col("step").alias("hours_ahead"),
        level.alias("predicted_no2"),
        (level - margin).alias("lower_95"),
        (level + margin).alias("upper_95"),
    )


def forecast_with_exogenous(
    training: DataFrame, hours: int, spec: ArimaSpec = ArimaSpec()
) -> DataFrame:
    """Like ``forecast_series``, but regress on ``temp_c`` and hour of day with ARIMA errors.

    Future temperatures are unknown, so they are estimated by the mean for each hour of day over
    the last training week. Missing temperatures are imputed with that hour's mean over all rows.
    """
    time = F.col("measured_at")
    recent_cutoff = training.agg(F.max(time)).scalar() - F.expr(
        f"INTERVAL {_TYPICAL_WEATHER_HOURS} HOURS"
    )
    hourly = training.withColumns(
        {"hour_of_day": F.hour(time), "is_recent": time > recent_cutoff}
    )
    hourly_means = hourly.groupBy("hour_of_day").agg(
        F.avg("temp_c").alias("usual"),
        F.avg(F.expr("if(is_recent, temp_c, NULL)")).alias("recent"),
    )
    hourly_means, overall_mean = materialize(hourly_means), F.lit(
        training.agg(F.avg("temp_c")).first()[0] or 0.0
    )
    angles = [F.hour(time) * (math.tau * (n + 1) / 24) for n in range(_DAILY_HARMONICS)]

    def with_features(df: DataFrame, temperature_col: str) -> DataFrame:
        enriched = df.withColumn("hour_of_day", F.hour(time))
        enriched = enriched.join(F.broadcast(hourly_means), "hour_of_day", "left")
        fourier_terms = [func(angle) for angle in angles for func in (F.sin, F.cos)]
        features = F.array(
            F.coalesce(temperature_col, "usual", overall_mean), *fourier_terms
        )
        return enriched.withColumn("features", array_to_vector(features))

    samples = with_features(training, "temp_c")
    labeled = samples.dropna(subset=["no2_level"])
    if labeled.isEmpty():
        raise InsufficientHistoryError("the series has no values")
    regression = LinearRegression(labelCol="no2_level", predictionCol="explained").fit(
        labeled
    )
    residuals = regression.transform(samples).withColumn(
        "no2_level", F.expr("no2_level - explained")
    )
    forecast = forecast_series(
        materialize(residuals.select(time, "no2_level")), hours, spec
    )
    level_cols = ("predicted_no2", "lower_95", "upper_95")
    scored = regression.transform(with_features(forecast, "recent"))
    combined = scored.withColumns(
        {name: F.col(name) + F.col("explained") for name in level_cols}
    )
    return combined.select(*forecast.columns)
