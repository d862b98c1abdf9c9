"""Descriptive statistics, correlations and simple linear regression."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.operators.quantiles import SKETCH_ACCURACY, exact_quantiles

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def compute_pairwise_regression(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Correlate each ``(x_name, y_name)`` column pair and regress y on x, per group, in one scan.

    Each pair uses the rows where both columns are non-null. The slope and intercept are null if x
    is constant in those rows, and the correlation is null if either column is. Constant columns
    are detected by comparing min and max, because their computed variance may not be exactly 0.
    """
    if not by:
        # Append an all-null row so every pair appears in the result, even for empty input.
        df = df.unionByName(df.sparkSession.range(1).select(), allowMissingColumns=True)
    # A narrow aggregate over stacked pairs fits whole-stage codegen; a wide aggregate is too
    # large for it and several times slower. Either way, only partial aggregates are shuffled.
    pair_structs = [
        F.struct(F.lit(i), _beside(x, y), _beside(y, x))
        for i, (x, y) in enumerate(pairs)
    ]
    stacked_df = df.select(
        *by, F.inline(F.array(*pair_structs)).alias("pair", "x", "y")
    )
    moments = stacked_df.groupBy(*by, "pair").agg(
        F.count("x").alias("pair_count"),
        F.covar_pop("x", "y").alias("xy"),
        *((F.min(axis) < F.max(axis)).alias(f"{axis}_varies") for axis in "xy"),
        *(F.avg(axis).alias(f"{axis}_mean") for axis in "xy"),
        *(F.var_pop(axis).alias(f"{axis}_variance") for axis in "xy"),
    )
    x_varies = F.col("x_varies")
    y_varies = F.col("y_varies")
    slope = F.when(
        x_varies, F.when(y_varies, F.try_divide("xy", "x_variance")).otherwise(0.0)
    )
    stddev_product = F.sqrt(F.col("x_variance") * F.col("y_variance"))
    x_names, y_names = (F.get(F.lit(list(names)), "pair") for names in zip(*pairs))
    return moments.select(
        *by,
        x_names.alias("x_name"),
        y_names.alias("y_name"),
        "pair_count",
        slope.alias("slope"),
        (F.col("y_mean") - slope * F.col("x_mean")).alias("intercept"),
        F.when(x_varies & y_varies, F.try_divide("xy", stddev_product)).alias(
            "correlation"
        ),
    )


def _beside(value_col: str, paired_col: str) -> Column:
    return F.when(F.col(paired_col).isNotNull(), F.col(value_col).cast("double"))


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate every ordered pair of columns by computing the upper triangle and mirroring it."""
    upper_triangle = compute_pairwise_regression(
        df, list(combinations_with_replacement(columns, 2))
    )
    ordered_pairs = [
        F.struct(F.col(first).alias("column_a"), F.col(second).alias("column_b"))
        for first, second in (("x_name", "y_name"), ("y_name", "x_name"))
    ]
    return upper_triangle.select(
        F.inline(F.array_distinct(F.array(*ordered_pairs))), "pair_count", "correlation"
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles per column.

    The input is scanned four times, so it should be materialized.
    """
    quartiles = exact_quantiles(df, columns, list(QUARTILES.values()))
    summaries = [
        F.struct(
            F.lit(name).alias("variable_name"),
            F.count(name).alias("value_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.avg(name).alias("mean_value"),
            F.stddev_samp(name).alias("std_value"),
            F.min(name).cast("double").alias("min_value"),
            *(
                F.lit(value).cast("double").alias(q)
                for q, value in zip(QUARTILES, quartiles[name])
            ),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in columns
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def compute_box_plot_statistics(
    readings: DataFrame, by: Sequence[Column | str]
) -> DataFrame:
    """Compute the exact NO2 count, min and max per group, and quartiles within 0.1% rank error."""
    value = F.col("no2_ug_m3")
    stats_df = (
        readings.filter(value.isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("value_count"),
            F.min(value).alias("min_no2"),
            F.percentile_approx(value, list(QUARTILES.values()), SKETCH_ACCURACY).alias(
                "quartiles"
            ),
            F.max(value).alias("max_no2"),
        )
    )
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    group_keys = stats_df.columns[: len(by)]
    return stats_df.select(*group_keys, "value_count", "min_no2", *quartiles, "max_no2")
