"""Network-wide hourly time series and its train/validation/test split for simple models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.functions import calendar
from airtide.functions.numbers import round_half_even
from airtide.operators.analysis import aggregate_imputed_levels
from airtide.operators.ranking import with_global_rank

# Fractions of timestamps used for training, validation, and the two combined.
TRAIN_SHARE = 0.7
VALIDATION_SHARE = 0.2
FITTING_SHARE = 0.9


def build_network_series(levels: DataFrame) -> DataFrame:
    """Average the imputed ``analysis.hourly_levels`` per timestamp and add calendar columns."""
    time = F.col("measured_at")
    return aggregate_imputed_levels(levels, time).select(
        time,
        round_half_even(F.try_divide("sum_no2", "row_count"), 2).alias("no2_level"),
        F.hour(time).alias("hour_of_day"),
        calendar.day_name(time).alias("day_name"),
        calendar.month_name(time).alias("month_name"),
    )


def with_chronological_split(series: DataFrame) -> DataFrame:
    """Rank rows by timestamp and label them 'train', 'validation' or 'test', in that order.

    ``variant_split_name`` rounds down the validation set's size rather than its end boundary, which
    can shift that boundary by one row.
    """

    def split_size(fraction: float) -> Column:
        return F.floor(F.col("ranked_rows") * fraction)

    def assign_split(validation_end: Column) -> Column:
        rank = F.col("time_rank")
        train_case = F.when(rank <= split_size(TRAIN_SHARE), "train")
        return train_case.when(rank <= validation_end, "validation").otherwise("test")

    split_columns = {
        "split_name": assign_split(split_size(FITTING_SHARE)),
        "variant_split_name": assign_split(
            split_size(TRAIN_SHARE) + split_size(VALIDATION_SHARE)
        ),
    }
    return (
        with_global_rank(series, ["measured_at"], "time_rank")
        .withColumns(split_columns)
        .drop("ranked_rows")
    )


def select_split(df: DataFrame, split_name: str) -> DataFrame:
    """Filter the output of ``with_chronological_split`` to one split."""
    return df.filter(F.col("split_name") == split_name)


def with_weekday_mean(
    df: DataFrame, train_df: DataFrame, prediction_column: str
) -> DataFrame:
    """Add the weekday's training mean as the prediction; null if it has no training data."""
    means = train_df.groupBy("day_name").agg(
        F.avg("no2_level").alias(prediction_column)
    )
    return df.join(F.broadcast(means), "day_name", "left")
