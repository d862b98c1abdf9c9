"""Partition sizing by row count, to keep sorts and aggregations in memory as tables grow.

Spark sizes partitions by compressed bytes. A reading takes about 4 bytes on disk but 160 in a sort,
so a default-sized partition would spill all its rows to disk on every sort.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from airtide.session import tuned

ROWS_PER_TASK = 1_000_000

_PARTITION_COUNT_KEYS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.shuffle.partitions",
)
# AQE still coalesces small shuffle partitions, up to about ROWS_PER_TASK / 2 readings.
_ADVISORY_PARTITION_SIZE = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")


def _estimate_task_count(spark: SparkSession, row_count: int) -> int:
    return max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def repartition_by_row_count(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition stored rows by ``keys``, scaling the partition count with the row count."""
    row_count = rows.count()
    if row_count <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    return rows.repartition(_estimate_task_count(rows.sparkSession, row_count), *keys)


@contextmanager
def sized_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily increase scan and shuffle parallelism as needed for ``row_count`` rows.

    Scan parallelism is limited by the number of row groups in the input files.
    """
    with ExitStack() as stack:
        if row_count > ROWS_PER_TASK:
            for key in _PARTITION_COUNT_KEYS:
                task_count = max(
                    _estimate_task_count(spark, row_count),
                    int(spark.conf.get(key) or 0),
                )
                stack.enter_context(tuned(spark, key, str(task_count)))
            stack.enter_context(tuned(spark, *_ADVISORY_PARTITION_SIZE))
        yield
