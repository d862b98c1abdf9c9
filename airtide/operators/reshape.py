"""DataFrame helpers for unions, subtotals and avoiding repeated expression evaluation."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate its expression only once per row.

    The optimizer inlines a projected expression into every filter and column that uses it. Wrapping
    it in a single-row generator prevents this, keeping both the plan and the per-row cost small.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def aggregate_by_station_and_overall(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate at 'station' and 'overall' ``scope`` in one pass; overall rows have a null station."""
    station_keys = [*keys, "station_id"]
    scope = F.when(F.grouping("station_id") == 1, "overall").otherwise("station")
    grouped = df.groupingSets([station_keys, list(keys)], *station_keys)
    return grouped.agg(scope.alias("scope"), *aggregates)
