"""Leakage-safe features, targets and seasonal baselines for every forecast origin.

An origin is the hour a forecast is made from. Features only use readings before the origin.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtide.functions import clock
from airtide.functions.calendar import CALENDAR_FEATURES, cyclical_calendar_features
from airtide.operators import series
from airtide.operators.panel import (
    SITE_INPUTS,
    to_forecast_origins,
    with_site_attributes,
)
from airtide.operators.rolling import with_rolling_statistics
from airtide.schemas import ORIGIN_COLUMN
from airtide.sources.scratch import materialize

TARGET = "target_no2_ug_m3"
ROW_KEY = ["horizon_hours", "station_id", ORIGIN_COLUMN]

CATEGORY_INPUTS = ["station_id", "station_type"]

# Stations whose latest usable origin is more than two weeks behind the others get no forecast.
MAX_STALENESS_HOURS = 336


@dataclass(frozen=True)
class FeatureSpec:
    """Forecast horizons, lags, rolling windows and baseline periods, all in hours."""

    horizons: tuple[int, ...] = (1, 24, 72)
    lags: tuple[int, ...] = (1, 2, 3, 24, 48, 72, 168)
    windows: tuple[int, ...] = (3, 24, 168)
    periods: tuple[int, ...] = (24, 168)
    zone: str = clock.LOCAL_ZONE

    def __post_init__(self):
        for name, minimum in (
            ("horizons", 1),
            ("lags", 1),
            ("windows", 2),
            ("periods", 1),
        ):
            hours = getattr(self, name)
            if not hours or min(hours) < minimum or len(set(hours)) < len(hours):
                raise ValueError(
                    f"{name} must be distinct and at least {minimum}, not {hours}"
                )

    @property
    def lag_columns(self) -> dict[int, str]:
        """Lag column names, keyed by lag."""
        return {hours: f"no2_lag_{hours}h" for hours in self.lags}

    @property
    def mean_columns(self) -> dict[int, str]:
        """Rolling mean column names, keyed by window size."""
        return {hours: f"no2_roll_mean_{hours}h" for hours in self.windows}

    @property
    def deviation_columns(self) -> dict[int, str]:
        """Rolling sample standard deviation column names, keyed by window size."""
        return {hours: f"no2_roll_std_{hours}h" for hours in self.windows}

    @property
    def baseline_columns(self) -> dict[int, str]:
        """Seasonal-naive baseline column names, keyed by period."""
        return {hours: f"baseline_{hours}h" for hours in self.periods}

    @property
    def baselines(self) -> list[str]:
        """Names of all seasonal-naive baseline columns."""
        return list(self.baseline_columns.values())

    @property
    def history_inputs(self) -> list[str]:
        """Names of the history features: lags and rolling statistics."""
        groups = (self.lag_columns, self.mean_columns, self.deviation_columns)
        return [name for group in groups for name in group.values()]

    @property
    def numeric_inputs(self) -> list[str]:
        """Names of all non-categorical features."""
        return [*SITE_INPUTS, *CALENDAR_FEATURES, *self.history_inputs]

    @property
    def inputs(self) -> list[str]:
        """Names of all features. Excludes weather, as future weather is unknown at the origin."""
        return [*CATEGORY_INPUTS, *self.numeric_inputs]

    @property
    def lookback(self) -> int:
        """Maximum hours of history required by any feature or baseline."""
        return max(*self.lags, *self.windows, *self.periods)


def build_calendar_features(
    readings: DataFrame, zone: str = clock.LOCAL_ZONE
) -> DataFrame:
    """Build calendar features for every hour of each station's span, with or without a reading."""
    origins = series.build_hour_grid(readings).withColumn(
        ORIGIN_COLUMN, clock.epoch_hour_to_timestamp(F.col("hour"))
    )
    return origins.withColumns(cyclical_calendar_features(ORIGIN_COLUMN, zone))


def _has_history(spec: FeatureSpec) -> Column:
    """Check that all history features are available without computing them."""
    max_window = max(spec.windows)
    preceding_window = series.block_window().rowsBetween(Window.unboundedPreceding, -1)
    last_gap = F.max(F.when(F.col("no2_ug_m3").isNull(), F.col("hour"))).over(
        preceding_window
    )
    has_no_gaps = F.coalesce(last_gap < F.col("hour") - max_window, F.lit(True))
    required_lags = [max_window, *(hours for hours in spec.lags if hours > max_window)]
    lag_checks = (
        series.lag_hours("no2_ug_m3", hours).isNotNull() for hours in required_lags
    )
    return reduce(and_, lag_checks, has_no_gaps)


def history_aggregates(age: Column, value: Column, spec: FeatureSpec) -> list[Column]:
    """Return aggregate expressions for one origin's history features.

    ``age`` is the number of hours between a reading and the origin.
    """

    def value_in_age_range(min_age: int, max_age: int) -> Column:
        return F.when(age.between(min_age, max_age), value)

    lags = [
        F.max(value_in_age_range(lag, lag)).alias(name)
        for lag, name in spec.lag_columns.items()
    ]
    rolling = [
        F.when(
            F.count(value_in_age_range(1, size)) == size,
            agg_func(value_in_age_range(1, size)),
        ).alias(name)
        for agg_func, names in (
            (F.avg, spec.mean_columns),
            (F.stddev, spec.deviation_columns),
        )
        for size, name in names.items()
    ]
    return lags + rolling


def horizon_column_name(name: str, horizon: int) -> str:
    """Return the horizon-specific name of a target or baseline column."""
    return f"{name}_at_{horizon}h"


def build_window_features(
    readings: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    spans: DataFrame | None = None,
) -> DataFrame:
    """Build features, targets and baselines for every hour of each station's span.

    All horizons are computed in one pass. Each has its own target and baseline columns, which
    ``explode_horizons`` unpivots into rows. Catalyst prunes unused window expressions.
    """
    shifts = {name: hours for hours, name in spec.lag_columns.items()}
    for horizon in spec.horizons:
        shifts[horizon_column_name(TARGET, horizon)] = -horizon
        for period, name in spec.baseline_columns.items():
            # Step back from the target in whole periods to the latest hour at or before the origin.
            shifts[horizon_column_name(name, horizon)] = -horizon % period
    columns = {
        name: series.lag_hours("no2_ug_m3", hours) for name, hours in shifts.items()
    }
    blocks = series.build_dense_blocks(
        readings, spec.lookback, max(spec.horizons), spans
    )
    blocks = with_rolling_statistics(
        blocks, "no2_ug_m3", spec.mean_columns, spec.deviation_columns
    )
    blocks = blocks.withColumns({**columns, "has_history": _has_history(spec)})
    return to_forecast_origins(blocks).withColumns(
        cyclical_calendar_features(ORIGIN_COLUMN, spec.zone)
    )


def build_origin_features(
    readings: DataFrame, stations: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Run ``build_window_features`` and add each station's type, altitude and coordinates."""
    spans = materialize(series.compute_station_spans(readings))
    return with_site_attributes(
        build_window_features(readings, spec, spans), spans, stations
    )


def explode_horizons(
    origins: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Unpivot to one row per origin and horizon, with ``target_at``, the target and baselines."""
    horizon_columns = [
        [
            F.lit(horizon).alias("horizon_hours"),
            *(
                F.col(horizon_column_name(name, horizon)).alias(name)
                for name in (TARGET, *spec.baselines)
            ),
        ]
        for horizon in spec.horizons
    ]
    # Use a plain projection for a single horizon so that predicate pushdown still applies.
    exploded = F.inline(F.array(*(F.struct(*columns) for columns in horizon_columns)))
    new_columns = horizon_columns[0] if len(horizon_columns) == 1 else [exploded]
    df = origins.select("*", *new_columns).drop(*horizon_column_names(spec))
    return df.withColumn(
        "target_at", clock.add_hours(ORIGIN_COLUMN, F.col("horizon_hours"))
    )


def horizon_column_names(spec: FeatureSpec) -> list[str]:
    """Return the target and baseline column names for all horizons."""
    names = (TARGET, *spec.baselines)
    return [
        horizon_column_name(name, horizon)
        for horizon in spec.horizons
        for name in names
    ]


def all_not_null(names: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in names))


def build_complete_origins(
    readings: DataFrame,
    stations: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the origins with no missing features. No values are imputed.

    ``keep`` lists additional columns to retain from ``build_origin_features``.
    """
    origins = build_origin_features(readings, stations, spec)
    complete_origins = origins.filter(F.col("has_history") & all_not_null(SITE_INPUTS))
    return complete_origins.select(
        ORIGIN_COLUMN, *spec.inputs, *horizon_column_names(spec), *keep
    )


def build_feature_rows(
    complete_origins: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    with_target: bool = True,
) -> DataFrame:
    """Explode the output of ``build_complete_origins`` to one row per origin and horizon.

    Drops rows with a null baseline or, if ``with_target`` is set, a null target.
    """
    required_columns = [TARGET, *spec.baselines] if with_target else spec.baselines
    feature_columns = [
        name
        for name in spec.inputs
        if name in complete_origins.columns and name not in ROW_KEY
    ]
    df = explode_horizons(complete_origins, spec).filter(all_not_null(required_columns))
    return df.select(*ROW_KEY, *feature_columns, "target_at", *required_columns)


def get_latest_fresh_features(
    readings: DataFrame,
    stations: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    max_staleness_hours: int = MAX_STALENESS_HOURS,
) -> DataFrame:
    """Return the latest complete feature row per station and horizon, excluding stale rows.

    ``hours_behind`` is relative to the horizon's latest complete origin across all stations, not
    wall-clock time. That origin is almost always recent, so the last few weeks are scanned first.
    The full history is scanned only if a fresh row could predate that range.
    """
    if max_staleness_hours < 0:
        raise ValueError("max_staleness_hours must not be negative")
    (last_hour,) = series.select_non_null_readings(readings).agg(F.max("hour")).first()
    cutoff_hour = (last_hour or 0) - 2 * max_staleness_hours - spec.lookback
    recent = readings.filter(
        F.col("observed_at")
        >= clock.epoch_hour_to_timestamp(F.lit(cutoff_hour - spec.lookback))
    )
    latest, max_origins = _get_latest_features(recent, stations, spec)
    if (
        len(max_origins) < len(spec.horizons)
        or min(max_origins.values()) - max_staleness_hours < cutoff_hour
    ):
        latest, max_origins = _get_latest_features(readings, stations, spec)

    max_origin_exprs = (
        F.when(F.col("horizon_hours") == h, max_origins.get(h)) for h in spec.horizons
    )
    hours_behind = F.coalesce(*max_origin_exprs) - clock.hour_number(ORIGIN_COLUMN)
    return latest.filter(hours_behind <= max_staleness_hours).select(
        *ROW_KEY, hours_behind.alias("hours_behind"), *latest.columns[len(ROW_KEY) :]
    )


def _get_latest_features(
    readings: DataFrame, stations: DataFrame, spec: FeatureSpec
) -> tuple[DataFrame, dict[int, int]]:
    """Return the latest feature row per station and horizon, and each horizon's max origin hour."""
    features = build_feature_rows(
        build_complete_origins(readings, stations, spec), spec, with_target=False
    )
    newest_first = Window.partitionBy("station_id", "horizon_hours").orderBy(
        F.desc(ORIGIN_COLUMN)
    )
    # Spark applies the row-number limit map-side, before the shuffle.
    ranked = features.withColumn("_place", F.row_number().over(newest_first))
    latest = materialize(ranked.filter(F.col("_place") == 1).drop("_place"))
    max_origins = latest.groupBy("horizon_hours").agg(
        F.max(clock.hour_number(ORIGIN_COLUMN))
    )
    return latest, dict(max_origins.collect())
