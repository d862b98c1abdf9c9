"""Streaming ingestion of landed delivery files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtide.operators import deliveries
from airtide.operators.dedup import deduplicate_by_order
from airtide.schemas import ACCEPTED, STATION_HOUR_KEY
from airtide.sources.archives import member_blocks
from airtide.sources.scratch import cached
from airtide.sources.store import TableStore
from airtide.sources.stored import KeyedTable
from airtide.streaming import runner

_COLUMNS = [
    *STATION_HOUR_KEY,
    "no2_ug_m3",
    "source_file",
    "source_year",
    "file_id",
    "landed_at",
]


def delivered_readings_table(store: TableStore) -> KeyedTable:
    """Return the table of readings per station-hour, with source file metadata."""
    return store.keyed("streams/deliveries/readings", STATION_HOUR_KEY, "observed_at")


def rejected_files_table(store: TableStore) -> KeyedTable:
    """Return the quarantine table of rejected files and their rejection reasons."""
    return store.keyed("quarantine/streamed_files", ["file_id"])


def start_deliveries_stream(
    store: TableStore, files: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts accepted readings into ``delivered_readings_table``.

    The most recently landed file takes precedence, regardless of processing order.
    """

    def deduplicate_readings(readings: DataFrame) -> DataFrame:
        return deduplicate_by_order(readings, STATION_HOUR_KEY, deliveries.FILE_ORDER)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        lines = deliveries.delivery_lines(member_blocks(batch_df))
        rejected_files = deliveries.judge_files(lines).filter(
            F.col("verdict") != ACCEPTED
        )
        with cached(lines), cached(rejected_files):
            rejected_files_table(store).upsert(rejected_files)
            readings = deliveries.accepted_readings(lines, rejected_files).select(
                _COLUMNS
            )
            delivered_readings_table(store).upsert(
                readings, combine=deduplicate_readings
            )

    return runner.start(files, process_batch, store, "deliveries", trigger_interval)
