"""Trailing rolling means and standard deviations over dense hourly blocks.

Spark recomputes a sliding frame for every row. Here each window is instead merged from smaller
subwindows (a week from seven days, a day from eight 3-hour windows) using the parallel variance
algorithm of Chan, Golub and LeVeque (1979). A missing hour propagates null to every window that
contains it, and there is no running sum to lose precision.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.operators.series import lag_hours


def with_rolling_statistics(
    blocks: DataFrame,
    value_col: str,
    mean_cols: Mapping[int, str],
    stddev_cols: Mapping[int, str],
) -> DataFrame:
    """Add the rolling mean and sample standard deviation of the hours preceding each row.

    ``mean_cols`` and ``stddev_cols`` map window sizes in hours to output column names. Both
    statistics are null unless ``value_col`` is non-null for every hour in the window.
    """
    stats_df, sizes = blocks, [1]
    for size in sorted({*mean_cols, *stddev_cols}):
        stats_df = _with_window_statistics(
            stats_df, value_col, size, _split_into_subwindows(size, sizes)
        )
        sizes.append(size)
    return stats_df.select(
        *blocks.columns,
        *(F.col(f"_mean_{size}").alias(name) for size, name in mean_cols.items()),
        *(
            F.sqrt(F.col(f"_squares_{n}") / (n - 1)).alias(name)
            for n, name in stddev_cols.items()
        ),
    )


def _split_into_subwindows(size: int, available_sizes: Sequence[int]) -> dict[int, int]:
    """Split ``size`` hours into the largest subwindows that fit, returning ``{offset: length}``."""
    lengths, offset = {}, 0
    while offset < size:
        lengths[offset] = max(
            length for length in available_sizes if length <= size - offset
        )
        offset += lengths[offset]
    return lengths


def _subwindow_statistics(
    value_col: str, length: int, offset: int
) -> dict[str, Column]:
    """Return the mean and sum of squared deviations of one subwindow."""
    if length == 1:
        mean = lag_hours(value_col, offset + 1)
        sum_squares = F.lit(0.0)
    else:
        mean, sum_squares = (
            lag_hours(f"_{stat}_{length}", offset) for stat in ("mean", "squares")
        )
    return {f"_tile_mean_{offset}": mean, f"_tile_squares_{offset}": sum_squares}


def _with_window_statistics(
    blocks: DataFrame, value_col: str, size: int, lengths: Mapping[int, int]
) -> DataFrame:
    subwindow_cols = {}
    for offset, length in lengths.items():
        subwindow_cols |= _subwindow_statistics(value_col, length, offset)
    # Subtract the first subwindow's mean so constant readings give a standard deviation of exactly 0.
    deltas = {
        lag: F.col(f"_tile_mean_{lag}") - F.col("_tile_mean_0") for lag in lengths
    }
    mean_delta = (
        reduce(add, (deltas[lag] * length for lag, length in lengths.items())) / size
    )
    deviations = {lag: delta - F.col("_centre") for lag, delta in deltas.items()}
    ss_within = (F.col(f"_tile_squares_{lag}") for lag in lengths)
    ss_between = (
        deviations[lag] * deviations[lag] * length for lag, length in lengths.items()
    )
    window_cols = {
        f"_mean_{size}": F.col("_tile_mean_0") + F.col("_centre"),
        f"_squares_{size}": reduce(add, (*ss_within, *ss_between)),
    }
    subwindows_df = blocks.withColumns(subwindow_cols).withColumn("_centre", mean_delta)
    return subwindows_df.withColumns(window_cols).drop("_centre", *subwindow_cols)
