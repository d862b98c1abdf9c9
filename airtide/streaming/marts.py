"""Incremental updates of the hourly and daily warehouse tables from the stream of loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtide.jobs.warehouse import refresh_days
from airtide.operators import layers
from airtide.schemas import READINGS, STATION_DAILY, STATION_HOUR_KEY
from airtide.sources.store import TableStore
from airtide.sources.stored import KeyedTable
from airtide.streaming import runner


def _latest_loads_table(store: TableStore, stream_name: str) -> KeyedTable:
    """Return the table of the latest load per station-hour.

    Retracted readings are kept as tombstones so that an older load cannot restore them.
    """
    return store.keyed(
        f"streams/{stream_name}/loads", STATION_HOUR_KEY, "observed_at", READINGS
    )


def station_hours_table(store: TableStore) -> KeyedTable:
    """Return the table of valid readings enriched with station attributes and hourly weather."""
    return store.keyed("streams/station_hourly/hours", STATION_HOUR_KEY, "observed_at")


def station_days_table(store: TableStore) -> KeyedTable:
    """Return the table of daily statistics per station."""
    name = "streams/station_daily/days"
    return store.keyed(name, layers.STATION_DAY_KEY, "observed_date", STATION_DAILY)


def start_station_hours_stream(
    store: TableStore,
    loads: DataFrame,
    stations: DataFrame,
    weather: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that applies inserts, updates and deletes to ``station_hours_table``.

    Loads may arrive in any order. Affected partitions must be rewritten anyway, so they are
    recomputed from the latest loads, which avoids reading or shuffling their existing wide rows.
    """
    latest_loads = _latest_loads_table(store, "station_hourly")
    # Weather has only one row per hour, so it is small enough to broadcast.
    stations, weather = layers.stage_stations(stations), F.broadcast(
        layers.stage_weather(weather)
    )
    if can_broadcast := layers.can_broadcast_stations(stations):
        stations = F.broadcast(stations)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        partition_counts = latest_loads.merge(batch_df, layers.current_readings)
        valid_df = layers.stage_readings(latest_loads.partitions(partition_counts))
        enriched_df = layers.enrich_hourly_readings(valid_df, stations, weather)
        station_hours_table(store).replace_partitions(
            partition_counts, enriched_df, gathered=can_broadcast
        )

    return runner.start(loads, process_batch, store, "station_hourly", trigger_interval)


def start_station_days_stream(
    store: TableStore,
    loads: DataFrame,
    stations: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that recomputes the ``station_days_table`` rows affected by new loads."""
    latest_loads = _latest_loads_table(store, "station_daily")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        refresh_days(latest_loads, station_days_table(store), batch_df, stations)

    return runner.start(loads, process_batch, store, "station_daily", trigger_interval)
