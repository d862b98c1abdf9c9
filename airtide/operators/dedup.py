"""Deduplicate rows by key using an explicit ordering.

``dropDuplicates`` keeps an arbitrary row. These functions use aggregations instead, so each task
partially aggregates its rows before the shuffle, which makes them robust to key skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the last row for each key, sorted ascending by ``order_by``."""
    order_cols = [name for name in order_by if isinstance(name, str)]
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    deduplicated = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_last")
    )
    return deduplicated.select(
        *(name if name in keys else f"_last.{name}" for name in df.columns)
    )


def deduplicate_by_time(
    df: DataFrame, keys: Sequence[str], time_col: str, count_col: str | None = None
) -> DataFrame:
    """Keep the latest row for each key by ``time_col``. Tied rows must be exact duplicates.

    This assumption lets each column be aggregated independently, so unused columns are pruned
    before the scan and shuffle, and numeric ones need no sort. If ``count_col`` is given, it is
    added with each key's row count.
    """
    latest_values = [
        F.max_by(name, time_col).alias(name) for name in df.columns if name not in keys
    ]
    count_cols = [count_col] if count_col else []
    deduplicated = df.groupBy(*keys).agg(
        *latest_values, *(F.count("*").alias(name) for name in count_cols)
    )
    return deduplicated.select(*df.columns, *count_cols)
