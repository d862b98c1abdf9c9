"""Point-in-time features and conformal prediction intervals for published forecasts."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from airtide.functions.clock import hour_number, epoch_hour_to_timestamp
from airtide.operators import series
from airtide.operators.features import FeatureSpec, all_not_null
from airtide.operators.monitoring import ACTUAL, FORECAST_KEY, with_actuals
from airtide.operators.scoring import PREDICTION_COLUMN
from airtide.schemas import ORIGIN_COLUMN

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ERROR_HISTORY_HOURS = 6 * 168

_REVISION_TOLERANCE = 1e-6
_ROUNDING_TOLERANCE = 1e-9
_LOOKBACKS_PER_BLOCK = 4
_RUN_BATCH_SIZE = 2_048
_COUNT_COLUMNS = ["known_hours", "late_hours", "revised_hours"]


def build_point_in_time_features(
    forecasts: DataFrame, loads: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Rebuild history features per station, origin and run from the loads ingested by run time.

    Within the lookback, ``known_hours`` counts hours with a reading at run time, ``late_hours``
    those whose first reading arrived later, and ``revised_hours`` those that have since changed.
    Runs and loads are cogrouped into per-station blocks of a few weeks, and readings are looked up
    by binary search. Each run is therefore shuffled as a single row and never joined to the loads.
    """
    origin = hour_number(ORIGIN_COLUMN)
    block_hours = _LOOKBACKS_PER_BLOCK * spec.lookback
    runs = forecasts.select("station_id", ORIGIN_COLUMN, "generated_at").distinct()
    keyed_runs = runs.withColumns(
        {
            "block": series.block_index(origin, block_hours),
            "hour": F.coalesce(origin, F.lit(0)),
            "time": _to_epoch_micros("generated_at"),
        }
    )
    span = forecasts.agg(F.min(origin) - spec.lookback, F.max(origin)).first()
    loads_in_span = loads.where(
        F.col("observed_at").between(*(epoch_hour_to_timestamp(F.lit(h)) for h in span))
    )
    history = _build_reading_history(loads_in_span, spec.lookback, block_hours)

    key_columns = runs.columns
    ages = np.arange(1, spec.lookback + 1)
    feature_groups = spec.lag_columns, spec.mean_columns, spec.deviation_columns
    dtypes = dict.fromkeys(spec.history_inputs, "double") | dict.fromkeys(
        _COUNT_COLUMNS, "long"
    )
    schema = runs.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in dtypes.items()}
    ).schema

    def compute_block_features(
        block_runs: pa.Table, block_history: pa.Table
    ) -> pa.Table:
        sorted_history = block_history.sort_by(
            [("hour", "ascending"), ("time", "ascending")]
        )
        results = []
        for start in range(0, max(len(block_runs), 1), _RUN_BATCH_SIZE):
            batch = block_runs.slice(start, _RUN_BATCH_SIZE)
            features = _compute_history_features(
                *_as_of_and_final_readings(batch, sorted_history, ages), *feature_groups
            )
            results.append(
                pa.table({name: batch[name] for name in key_columns} | features)
            )
        return pa.concat_tables(results).cast(to_arrow_schema(schema))

    blocks = keyed_runs.groupBy(*series.BLOCK_KEY).cogroup(
        history.groupBy(*series.BLOCK_KEY)
    )
    return blocks.applyInArrow(compute_block_features, schema).select(
        *key_columns,
        *spec.history_inputs,
        all_not_null(spec.history_inputs).alias("is_complete"),
        *_COUNT_COLUMNS,
    )


def _to_epoch_micros(timestamp_column: str) -> Column:
    """Convert a timestamp to epoch microseconds, mapping null to a sentinel that sorts first."""
    return F.coalesce(F.unix_micros(timestamp_column), F.lit(-sys.maxsize))


def _build_reading_history(
    loads: DataFrame, lookback: int, block_hours: int
) -> DataFrame:
    """Compute each station-hour's mean ``reading`` as of each load ``time``, per block."""
    hour = hour_number("observed_at")
    value = F.col("no2_ug_m3")
    hourly_loads = loads.where(
        value.isNotNull() & (epoch_hour_to_timestamp(hour) == F.col("observed_at"))
    ).select(
        "station_id",
        hour.alias("hour"),
        _to_epoch_micros("ingested_at").alias("time"),
        value,
    )
    cumulative_window = Window.partitionBy(*series.BLOCK_KEY, "hour").orderBy("time")
    blocks = series.assign_to_blocks(
        hourly_loads, lookback, 0, block_hours
    ).repartition(*series.BLOCK_KEY)
    return blocks.select(
        *series.BLOCK_KEY,
        "hour",
        "time",
        F.avg(value).over(cumulative_window).alias("reading"),
    )


def _as_of_and_final_readings(
    runs: pa.Table, history: pa.Table, ages: np.ndarray
) -> list[np.ndarray]:
    """Return (run, age) arrays of the readings as of each run and the final ones; NaN if missing."""
    lookup_hours = runs["hour"].to_numpy()[:, None] - ages
    if not len(history):
        return [np.full(lookup_hours.shape, np.nan)] * 2
    hours, times, readings = (
        history[name].to_numpy() for name in ("hour", "time", "reading")
    )
    # Rank load times against run times to encode (hour, time) as a single integer sort key.
    run_times, ranks = np.unique(runs["time"].to_numpy(), return_inverse=True)
    stride = len(run_times) + 1
    sort_keys = hours * stride + np.searchsorted(run_times, times)

    def lookup_as_of(rank: np.ndarray | int) -> np.ndarray:
        indices = (
            np.searchsorted(sort_keys, lookup_hours * stride + rank, side="right") - 1
        )
        return np.where(
            (indices >= 0) & (hours[indices] == lookup_hours), readings[indices], np.nan
        )

    return [lookup_as_of(ranks[:, None]), lookup_as_of(stride - 1)]


def _compute_history_features(
    as_of: np.ndarray,
    final: np.ndarray,
    lag_columns: dict,
    mean_columns: dict,
    deviation_columns: dict,
) -> dict[str, pa.Array]:
    """Compute each run's history features and its known, late and revised hour counts."""
    features = {name: as_of[:, lag - 1] for lag, name in lag_columns.items()}
    features |= {
        name: as_of[:, :size].mean(axis=1) for size, name in mean_columns.items()
    }
    # Subtract the latest reading so that constant readings have a standard deviation of exactly 0.
    deltas = as_of - as_of[:, :1]
    features |= {
        name: deltas[:, :size].std(axis=1, ddof=1)
        for size, name in deviation_columns.items()
    }
    is_known = ~np.isnan(as_of)
    masks = (
        is_known,
        ~is_known & ~np.isnan(final),
        np.abs(final - as_of) > _REVISION_TOLERANCE,
    )
    features |= {name: mask.sum(axis=1) for name, mask in zip(_COUNT_COLUMNS, masks)}
    return {
        name: pa.array(values, from_pandas=True) for name, values in features.items()
    }


def with_conformal_intervals(
    forecasts: DataFrame,
    readings: DataFrame,
    coverage_pct: int = 95,
    history_hours: int = ERROR_HISTORY_HOURS,
) -> DataFrame:
    """Add a conformal prediction interval and a coverage flag to each forecast's latest issue.

    Calibration uses the ``error_count`` absolute errors for the same station and horizon in the
    ``history_hours`` before the origin. The margin is the error at rank
    ``ceil(coverage_pct / 100 * (error_count + 1))``. With too few errors, the interval is null.
    """
    error = F.abs(F.col(ACTUAL) - F.col(PREDICTION_COLUMN))
    forecast = F.struct(*FORECAST_KEY, "target_at", PREDICTION_COLUMN, ACTUAL)

    def build_event(time_column: str, forecast: Column, error: Column) -> Column:
        hour = hour_number(time_column).alias("hour")
        return F.struct(hour, forecast.alias("forecast"), error.alias("error"))

    # Emit two events per forecast: a lookup at its origin and its own error at its target time.
    event_pair = F.array(
        build_event(ORIGIN_COLUMN, forecast, F.lit(None)),
        build_event("target_at", F.lit(None), error),
    )
    events = with_actuals(forecasts, readings).select(
        "station_id", "horizon_hours", F.inline(event_pair)
    )
    window = Window.partitionBy(*series.BLOCK_KEY, "horizon_hours").orderBy("hour")
    errors = F.collect_list("error").over(window.rangeBetween(-history_hours, -1))
    blocks = series.assign_to_blocks(events, before=history_hours, after=0).withColumn(
        "errors", errors
    )
    origin_events = blocks.where(series.is_core_hour() & F.col("forecast").isNotNull())

    rank = F.expr(f"({coverage_pct} * (size(errors) + 1) + 99) div 100").cast("int")
    margins = origin_events.select(
        "forecast.*",
        F.size("errors").cast("long").alias("error_count"),
        F.try_element_at(F.sort_array("errors"), rank).alias("margin"),
    )
    margin = F.col("margin")
    bounds = {
        f"lower_{coverage_pct}": F.col(PREDICTION_COLUMN) - margin,
        f"upper_{coverage_pct}": F.col(PREDICTION_COLUMN) + margin,
        "covered": error - margin < _ROUNDING_TOLERANCE,
    }
    return margins.withColumns(bounds).drop("margin")
