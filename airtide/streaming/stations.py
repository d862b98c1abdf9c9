"""Streams that maintain each station's latest model features and uptime sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtide.functions.clock import hour_number, epoch_hour_to_timestamp
from airtide.operators import series
from airtide.operators.features import FeatureSpec, history_aggregates
from airtide.schemas import ORIGIN_COLUMN
from airtide.sources.scratch import cached
from airtide.sources.store import TableStore
from airtide.sources.stored import KeyedTable
from airtide.streaming import runner


def latest_features_table(store: TableStore) -> KeyedTable:
    """Return the table of lags and rolling statistics at each station's latest reported hour."""
    return store.keyed("streams/latest_features/features", ["station_id"])


def uptime_sessions_table(store: TableStore) -> KeyedTable:
    """Return the table of each station's maximal runs of consecutive reported hours."""
    return store.keyed("streams/uptime/sessions", ["station_id", "first_observed_at"])


def _pack_recent_totals(totals: DataFrame, lookback: int) -> DataFrame:
    """Collect an array of totals per station for its latest hour and ``lookback`` preceding hours.

    The latest hour never decreases, so older totals can safely be dropped.
    """
    latest_hours = totals.groupBy("station_id").agg(F.max("hour").alias("newest"))
    recent_totals = totals.join(latest_hours, "station_id").filter(
        F.col("hour") >= F.col("newest") - lookback
    )
    totals_array = F.collect_list(F.struct("hour", "total", "count"))
    return recent_totals.groupBy("station_id", "newest").agg(
        totals_array.alias("hours")
    )


def _unpack_totals(packed_df: DataFrame) -> DataFrame:
    return packed_df.select("station_id", "newest", F.inline("hours"))


def _compute_latest_features(packed_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    lag_hours = F.col("newest") - F.col("hour")
    hourly_mean = F.col("total") / F.col("count")
    by_origin = _unpack_totals(packed_df).groupBy(
        "station_id", epoch_hour_to_timestamp(F.col("newest")).alias(ORIGIN_COLUMN)
    )
    latest_value = F.max(F.when(lag_hours == 0, hourly_mean)).alias("no2_ug_m3")
    features = by_origin.agg(
        latest_value, *history_aggregates(lag_hours, hourly_mean, spec)
    )
    return features.withColumn(
        "is_complete", ~F.exists(F.array(*spec.history_inputs), F.isnull)
    )


def start_latest_features_stream(
    store: TableStore,
    loads: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``latest_features_table`` for the stations in each batch."""
    state_table = store.keyed("streams/latest_features/recent", ["station_id"])

    def merge_packed_totals(packed_df: DataFrame) -> DataFrame:
        return _pack_recent_totals(
            series.merge_totals(_unpack_totals(packed_df)), spec.lookback
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(series.compute_hourly_totals(batch_df)) as totals:
            state_table.upsert(
                _pack_recent_totals(totals, spec.lookback),
                combine=merge_packed_totals,
                batch_id=batch_id,
            )
            updated_df = state_table.matching(totals.select("station_id").distinct())
            latest_features_table(store).upsert(
                _compute_latest_features(updated_df, spec)
            )

    return runner.start(
        loads, process_batch, store, "latest_features", trigger_interval
    )


def start_uptime_stream(
    store: TableStore, loads: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``uptime_sessions_table``.

    Two sessions are merged when a late reading fills the gap between them.
    """
    sessions_table = uptime_sessions_table(store)
    first_hour = F.col("first_hour")
    last_hour = F.col("last_hour")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        station_ids = (
            series.select_non_null_readings(batch_df).select("station_id").distinct()
        )
        runs = series.find_reported_runs(batch_df)
        if sessions_table.exists():
            existing_runs = sessions_table.matching(station_ids).select(
                "station_id",
                hour_number("first_observed_at").alias("first_hour"),
                hour_number("last_observed_at").alias("last_hour"),
            )
            runs = runs.unionByName(existing_runs)
        merged_sessions = series.merge_runs(runs).select(
            "station_id",
            epoch_hour_to_timestamp(first_hour).alias("first_observed_at"),
            epoch_hour_to_timestamp(last_hour).alias("last_observed_at"),
            (last_hour - first_hour + 1).alias("reported_hours"),
        )
        sessions_table.replace_matching(station_ids, merged_sessions)

    return runner.start(loads, process_batch, store, "uptime", trigger_interval)
