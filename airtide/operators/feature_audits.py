"""Audit feature rows for history coverage and leakage of future data."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.operators.features import (
    CATEGORY_INPUTS,
    ROW_KEY,
    TARGET,
    FeatureSpec,
    all_not_null,
    horizon_column_name,
    explode_horizons,
    build_complete_origins,
)
from airtide.operators.panel import SITE_INPUTS
from airtide.operators.series import BLOCK_KEY
from airtide.schemas import ORIGIN_COLUMN
from airtide.session import tuned
from airtide.sources.scratch import materialize


def compute_feature_coverage(
    origins: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Count the ``build_origin_features`` rows usable for training, per station and horizon."""
    has_site = all_not_null(SITE_INPUTS)
    is_usable = (
        F.col("has_history") & has_site & all_not_null([TARGET, *spec.baselines])
    )
    counts = (
        explode_horizons(origins, spec)
        .groupBy("horizon_hours", "station_id")
        .agg(
            F.count("*").alias("panel_hours"),
            F.count("no2_ug_m3").alias("observed_hours"),
            F.bool_and(has_site).alias("has_attributes"),
            F.count_if(is_usable).alias("feature_rows"),
            F.min(F.when(is_usable, F.col(ORIGIN_COLUMN))).alias("first_origin"),
            F.max(F.when(is_usable, F.col(ORIGIN_COLUMN))).alias("last_origin"),
        )
    )
    return counts.withColumn(
        "usable_share", F.col("feature_rows") / F.col("panel_hours")
    )


def audit_leakage(
    readings: DataFrame,
    stations: DataFrame,
    cutoff: datetime,
    spec: FeatureSpec = FeatureSpec(),
    perturbation: float = 1_000.0,
    tolerance: float = 0.001,
) -> DataFrame:
    """Count the feature rows that change when all readings at or after ``cutoff`` are perturbed.

    Without leakage, no input changes for origins 'before' or 'at' the cutoff. Joining the two
    feature sets reuses the block partitioning and time ordering of their window functions, so it
    needs no extra shuffle or sort. The small result is materialized eagerly.
    """
    offset = F.when(F.col("observed_at") >= F.lit(cutoff), perturbation).otherwise(0.0)
    perturbed_readings = readings.withColumn("no2_ug_m3", F.col("no2_ug_m3") + offset)

    def any_changed(names: Sequence[str]) -> Column:
        pairs = [
            (F.col(f"plain.{name}"), F.col(f"disturbed.{name}"), name) for name in names
        ]
        return reduce(
            or_,
            (
                a != b if n in CATEGORY_INPUTS else F.abs(a - b) > tolerance
                for a, b, n in pairs
            ),
        )

    def compare_horizon(horizon: int) -> Column:
        target, *baselines = (
            horizon_column_name(name, horizon) for name in (TARGET, *spec.baselines)
        )
        return F.struct(
            F.lit(horizon).alias("horizon_hours"),
            all_not_null([f"plain.{name}" for name in (target, *baselines)]).alias(
                "is_feature_row"
            ),
            any_changed(baselines).alias("baselines"),
            any_changed([target]).alias("targets"),
        )

    origin = F.col(f"plain.{ORIGIN_COLUMN}")
    origin_side = F.when(origin < F.lit(cutoff), "before").when(
        origin > F.lit(cutoff), "after"
    )
    # Inputs are the same for all horizons, so compare them before exploding by horizon.
    original, perturbed = (
        build_complete_origins(df, stations, spec, keep=["block", "hour"])
        for df in (readings, perturbed_readings)
    )
    join_keys = [*BLOCK_KEY, "hour"]
    joined = (
        original.alias("plain")
        .hint("merge")
        .join(perturbed.alias("disturbed"), join_keys)
    )
    changes = joined.select(
        origin_side.otherwise("at").alias("origin_side"),
        any_changed([name for name in spec.inputs if name not in ROW_KEY]).alias(
            "inputs"
        ),
        F.inline(F.array(*map(compare_horizon, spec.horizons))),
    )
    counts = (
        changes.filter("is_feature_row")
        .groupBy("horizon_hours", "origin_side")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(name).alias(f"{name}_changed")
                for name in ("inputs", "baselines", "targets")
            ),
        )
    )
    # By default Spark shuffles both sides again unless they are partitioned by all join keys.
    with tuned(
        readings.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ):
        return materialize(counts)
