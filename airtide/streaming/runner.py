"""Shared streaming helpers: a file source and a ``foreachBatch`` runner.

Loads are revised months later and late data must never be dropped, so no watermark could bound a
state store. The streams keep their state in partitioned tables instead, and each micro-batch
accesses only the affected partitions. Spark replays interrupted batches; every table update is
atomic and idempotent, so no data is lost or duplicated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airtide.sources.store import TableStore


def read_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a folder of Parquet files as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(folder))


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    store: TableStore,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, resuming from the checkpoint stored under ``name``.

    With a ``trigger_interval`` such as '5 minutes', the query runs until stopped. Without one, it
    processes all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{store.root}/streams/{name}/progress"
    ).start()
