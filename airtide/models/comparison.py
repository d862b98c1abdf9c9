"""Compare boosted models with a weekday-mean baseline on the network's hourly series."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.functions.numbers import error_metric_aggregates, error_metric_columns
from airtide.models.boosting import BoostedModel, BoostingSpec, Task, side_by_side
from airtide.operators import network

NETWORK_TASK = Task(
    "no2_level", ["temp_c", "hour_of_day"], ["day_name"], ["measured_at"]
)

_BOOSTING_WITHOUT_SAMPLING = partial(
    BoostingSpec, row_share=1.0, column_share=1.0, encoding="one_hot"
)

# Common defaults: deep trees with a high learning rate, and shallower trees with larger leaves.
CANDIDATE_MODELS = {
    "gbt_a": _BOOSTING_WITHOUT_SAMPLING(
        tree_count=100, max_depth=6, learning_rate=0.3, min_leaf_rows=1
    ),
    "gbt_b": _BOOSTING_WITHOUT_SAMPLING(
        tree_count=100, max_depth=5, learning_rate=0.1, min_leaf_rows=20, l2_penalty=0.0
    ),
}


def compare_models(
    split_df: DataFrame, candidates: Mapping[str, BoostingSpec] = CANDIDATE_MODELS
) -> DataFrame:
    """Fit on the training split and score on the validation split; the test split is held out."""
    df = split_df.filter(
        F.col("no2_level").isNotNull() & (F.col("split_name") != "test")
    )
    training = network.select_split(df, "train")
    fit_jobs = [
        partial(BoostedModel.fit, training, NETWORK_TASK, spec)
        for spec in candidates.values()
    ]
    df = network.with_weekday_mean(df, training, "weekday_mean")
    for name, model in zip(candidates, side_by_side(split_df.sparkSession, fit_jobs)):
        df = model.predict(df, name)

    train_label = F.when(F.col("split_name") == "train", F.col("no2_level"))
    validation_label = F.when(F.col("split_name") == "validation", F.col("no2_level"))
    scores = [
        F.struct(
            F.lit(name).alias("model"),
            F.count(validation_label - F.col(name)).alias("row_count"),
            *error_metric_columns(validation_label, F.col(name), "mae", "mse", "rmse"),
            error_metric_aggregates(train_label, F.col(name))["mse"].alias("train_mse"),
        )
        for name in ("weekday_mean", *candidates)
    ]
    return df.agg(F.array(*scores).alias("scores")).select(F.inline("scores"))
