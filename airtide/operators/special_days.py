"""Comparison of NO2 on holidays and other special days with nearby normal days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.functions.clock import LOCAL_ZONE, local_date
from airtide.functions.numbers import round_float_noise

# Public holidays that fall on the same date every year, in MM-dd format.
FIXED_HOLIDAYS = ("01-01", "05-01", "08-15", "11-01", "12-25")


def compare_special_days(
    observations: DataFrame,
    special_dates: Sequence[str] = FIXED_HOLIDAYS,
    weeks: int = 4,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Compare each station's mean NO2 on each special local date with a baseline of normal days.

    ``special_dates`` accepts recurring dates such as '12-25' and one-off dates such as
    '2025-03-07'. Normal days are non-special days on the same weekday, up to ``weeks`` weeks
    before or after.
    """

    def is_special(date: Column) -> Column:
        date_str = date.cast("string")
        return date_str.isin(*special_dates) | F.right(date_str, F.lit(5)).isin(
            *special_dates
        )

    date, level = F.col("local_date"), F.col("level")
    non_null_df = observations.filter(F.col("no2_ug_m3").isNotNull())
    daily_df = non_null_df.groupBy(
        "station_id", local_date("observed_at", zone).alias("local_date")
    ).agg(F.count("*").alias("values"), F.avg("no2_ug_m3").alias("level"))
    # Explode each day to the special dates it contributes to, avoiding a self-join.
    day_offsets = F.explode(F.sequence(F.lit(-7 * weeks), F.lit(7 * weeks), F.lit(7)))
    exploded_df = daily_df.withColumn("shift", day_offsets).withColumn(
        "served", F.date_add(date, "shift")
    )
    is_same_day = F.col("shift") == 0
    exploded_df = exploded_df.filter(
        is_special(F.col("served")) & (is_same_day | ~is_special(date))
    )
    comparison_df = exploded_df.groupBy(
        "station_id", F.col("served").alias("local_date")
    ).agg(
        F.max(F.when(is_same_day, F.col("values"))).alias("value_count"),
        F.max(F.when(is_same_day, level)).alias("mean_no2"),
        F.count_if(~is_same_day).alias("normal_days"),
        F.avg(F.when(~is_same_day, level)).alias("normal_mean_no2"),
    )
    baseline = F.col("normal_mean_no2")
    change_pct = F.when(
        round_float_noise(baseline) != 0,
        100 * (F.col("mean_no2") - baseline) / baseline,
    )
    return comparison_df.filter("value_count IS NOT NULL").withColumn(
        "change_pct", change_pct
    )
