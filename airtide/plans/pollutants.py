"""Queries on modelled pollutant and weather data across grid locations."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.jobs.ingestion import ingest_grid
from airtide.operators import statistics
from airtide.operators.weather import GRID_VARIABLES, merge_grid, parse_grid
from airtide.sources.scratch import materialize
from airtide.sources.store import TableStore
from airtide.sources.tables import read_table


def _load_merged_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_grid(parse_grid(read_table(spark, data_dir, "grid_responses")))


def pollutant_weather_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join the landed pollutant and weather responses, and return the stored table."""
    store = TableStore(spark, store_dir)
    ingest_grid(store, read_table(spark, data_dir, "grid_responses"))
    return store.pollutant_weather.read()


def describe_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for each variable across all locations."""
    return statistics.describe_columns(
        materialize(_load_merged_grid(spark, data_dir)), GRID_VARIABLES
    )


def pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the variables at each location."""
    pairs = list(combinations(sorted(GRID_VARIABLES), 2))
    return statistics.compute_pairwise_regression(
        _load_merged_grid(spark, data_dir), pairs, by=["location_id"]
    ).select(
        "location_id",
        F.col("x_name").alias("variable_a"),
        F.col("y_name").alias("variable_b"),
        "pair_count",
        "correlation",
    )
