"""Forecast errors computed from the streams of published forecasts and readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtide.functions.clock import epoch_hour_to_timestamp
from airtide.operators import series
from airtide.operators.monitoring import ACTUAL, FORECAST_KEY, latest_issues
from airtide.operators.scoring import PREDICTION_COLUMN
from airtide.schemas import FORECASTS
from airtide.sources.store import TableStore
from airtide.sources.stored import KeyedTable
from airtide.streaming import runner

_TARGET_KEY = ["station_id", "target_at"]
_ERROR_KEY = [*FORECAST_KEY, "target_at"]


def forecast_errors_table(store: TableStore) -> KeyedTable:
    """Return the table of forecasts matched to their actual values, with absolute errors."""
    return store.keyed("streams/forecast_errors/errors", _ERROR_KEY, "target_at")


def start_forecast_errors_stream(
    store: TableStore,
    forecasts: DataFrame,
    loads: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``forecast_errors_table``, whichever input arrives first.

    A stream-stream join is append-only, but a forecast rerun or a late reading must update an
    existing error. Both inputs are therefore stored by target hour, and each batch recomputes
    errors for the partitions affected by either one.
    """
    forecasts_table = store.keyed(
        "streams/forecast_errors/issued", _ERROR_KEY, "target_at", FORECASTS
    )
    actuals_table = store.keyed(
        "streams/forecast_errors/observed", _TARGET_KEY, "target_at"
    )

    def merge_target_totals(totals: DataFrame, within: Sequence[str]) -> DataFrame:
        return series.merge_totals(totals, [*_TARGET_KEY, *within])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_forecasts = batch_df.filter(F.col("model_version").isNotNull()).select(
            *FORECASTS.names
        )
        totals = series.to_partial_totals(batch_df).withColumn(
            "target_at", epoch_hour_to_timestamp(F.col("hour"))
        )
        partition_counts = forecasts_table.merge(new_forecasts, latest_issues)
        partition_counts |= actuals_table.merge(
            totals.drop("hour"), merge_target_totals, batch_id=batch_id
        )

        affected = partition_counts.keys() & forecasts_table.folders().keys()
        actual = F.col("total") / F.col("count")
        matched_df = forecasts_table.partitions(affected).join(
            actuals_table.partitions(affected), _TARGET_KEY
        )
        errors = matched_df.select(
            *_ERROR_KEY,
            PREDICTION_COLUMN,
            actual.alias(ACTUAL),
            F.abs(actual - F.col(PREDICTION_COLUMN)).alias("abs_error"),
        )
        forecast_errors_table(store).replace_partitions(affected, errors)

    readings = loads.select("station_id", "observed_at", "no2_ug_m3")
    combined_df = forecasts.unionByName(readings, allowMissingColumns=True)
    return runner.start(
        combined_df, process_batch, store, "forecast_errors", trigger_interval
    )
