"""Global ranking that avoids the single-task bottleneck of an unpartitioned window."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtide.operators.reshape import union_all
from airtide.sources.scratch import materialize
from airtide.sources.tables import create_literal_table


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: Column,
    running_column: str,
    total_column: str,
) -> DataFrame:
    """Add the running total and grand total of an integer ``weight``.

    ``order_by`` must define a total ordering. Range partitions are summed in parallel, and only
    their subtotals (one row per partition) are collected to compute each partition's offset.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned = materialize(partitioned)
    subtotals = dict(sorted(partitioned.groupBy("_range").agg(F.sum(weight)).collect()))
    *start_offsets, grand_total = accumulate(subtotals.values(), initial=0)
    offsets = create_literal_table(
        df.sparkSession, zip(subtotals, start_offsets), "_range int, _offset long"
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns,
        (F.col("_offset") + F.sum(weight).over(cumulative_window)).alias(
            running_column
        ),
        F.lit(grand_total).cast("long").alias(total_column),
    )


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_column: str
) -> DataFrame:
    """Add a 1-based row number over a total ordering, and the row count as ``ranked_rows``."""
    return with_running_total(df, order_by, F.lit(1), rank_column, "ranked_rows")


def get_median_row(ranked: DataFrame, rank_column: str) -> DataFrame:
    """Return the median row of ``with_global_rank`` output (the lower median for even counts)."""
    return ranked.filter(F.col(rank_column) == F.ceil(F.col("ranked_rows") / 2))


def top_k_by_category(
    categories: Mapping[str, tuple[DataFrame, Sequence[Column], int]],
    label_column: str,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows of each ``(df, order_by, k)`` category, labelled and ranked."""
    top_rows = union_all(
        df.orderBy(*order_by).limit(k).select(F.lit(name).alias(label_column), "*")
        for name, (df, order_by, k) in categories.items()
    )
    rank_exprs = [
        F.when(
            F.col(label_column) == name,
            F.row_number().over(Window.partitionBy(label_column).orderBy(*order_by)),
        )
        for name, (_, order_by, _) in categories.items()
    ]
    return top_rows.select(
        label_column, F.coalesce(*rank_exprs).alias(rank_column), *top_rows.columns[1:]
    )
