"""Feature engineering queries that build forecasting model inputs from readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.functions.calendar import CALENDAR_FEATURES
from airtide.models.inputs import OneHot, fill_missing, learn_medians
from airtide.operators import feature_audits, features
from airtide.operators.features import CATEGORY_INPUTS, ROW_KEY, TARGET, FeatureSpec
from airtide.operators.panel import SITE_INPUTS, build_panel, get_first_origins
from airtide.plans.defaults import TRAINING_CUTOFF
from airtide.schemas import ORIGIN_COLUMN
from airtide.sources.scratch import materialize
from airtide.sources.tables import read_table


def read_forecasting_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the NO2 readings and stations tables used for forecasting."""
    return read_table(spark, data_dir, "no2_readings"), read_table(
        spark, data_dir, "stations"
    )


def hourly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's readings to one row per hour, with nulls for missing hours."""
    return build_panel(*read_forecasting_inputs(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each forecast origin's local hour, weekday and day of year as cyclical features."""
    origins = features.build_calendar_features(
        read_table(spark, data_dir, "no2_readings")
    )
    return origins.select("station_id", ORIGIN_COLUMN, *CALENDAR_FEATURES)


def history_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Compute lags, rolling means and standard deviations from readings before each origin."""
    origins = features.build_window_features(
        read_table(spark, data_dir, "no2_readings"), spec
    )
    return origins.select("station_id", ORIGIN_COLUMN, *spec.history_inputs)


def targets_and_baselines(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Return the target and seasonal-naive baselines for each origin and horizon."""
    origins = features.build_window_features(
        read_table(spark, data_dir, "no2_readings"), spec
    )
    return features.explode_horizons(origins, spec).select(
        *ROW_KEY, "target_at", TARGET, *spec.baselines
    )


def feature_frame(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Build the training rows for all horizons, excluding rows with missing values."""
    complete_origins = features.build_complete_origins(
        *read_forecasting_inputs(spark, data_dir), spec
    )
    return features.build_feature_rows(complete_origins, spec)


def feature_coverage(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Report the fraction of each station's history that is usable for training."""
    origins = features.build_origin_features(
        *read_forecasting_inputs(spark, data_dir), spec
    )
    return feature_audits.compute_feature_coverage(origins, spec)


def latest_fresh_features(
    spark: SparkSession,
    data_dir: str,
    max_staleness_hours: int = features.MAX_STALENESS_HOURS,
) -> DataFrame:
    """Return each station's latest complete features for inference, excluding stale stations."""
    readings, stations = read_forecasting_inputs(spark, data_dir)
    return features.get_latest_fresh_features(
        readings, stations, max_staleness_hours=max_staleness_hours
    )


def median_impute(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Impute missing numeric features with exact medians from origins before ``cutoff``."""
    columns = [*SITE_INPUTS, *FeatureSpec().history_inputs]
    origins = features.build_origin_features(*read_forecasting_inputs(spark, data_dir))
    features_df = materialize(origins.select("station_id", ORIGIN_COLUMN, *columns))
    return fill_missing(
        features_df,
        learn_medians(
            features_df.filter(F.col(ORIGIN_COLUMN) < F.lit(cutoff)), columns
        ),
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return one-hot indices for station ID and type, fitted on origins before ``cutoff``."""
    readings, stations = read_forecasting_inputs(spark, data_dir)
    first_origins = get_first_origins(readings, stations)
    encoder = OneHot.learn(
        first_origins.filter(F.col(ORIGIN_COLUMN) < F.lit(cutoff)), CATEGORY_INPUTS
    )
    return encoder.encode(build_panel(readings, stations)).select(
        "station_id",
        ORIGIN_COLUMN,
        "station_type",
        "vector_size",
        F.col("station_id_code").alias("station_position"),
        F.col("station_type_code").alias("type_position"),
    )


def leakage_audit(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Check that readings at or after ``cutoff`` do not leak into features of earlier origins."""
    return feature_audits.audit_leakage(
        *read_forecasting_inputs(spark, data_dir), cutoff
    )
