"""Helpers for reading input tables and creating small parameter tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtide import schemas
from airtide.errors import MissingDataError
from airtide.sources.filesystem import Folder

INPUT_SCHEMAS = {
    "no2_readings": schemas.READINGS,
    "stations": schemas.STATIONS,
    "weather_hours": schemas.WEATHER,
    "wide_records": schemas.WIDE_RECORDS,
    "landed_files": schemas.LANDED_FILES,
    "catalogue_lines": schemas.CATALOGUE_LINES,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "grid_responses": schemas.GRID_RESPONSES,
    "hourly_temperatures": schemas.HOURLY_TEMPERATURES,
    "issued_forecasts": schemas.FORECASTS,
}


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<data_dir>/<name>.parquet`` without schema validation."""
    if not Folder(spark, data_dir).has(f"{name}.parquet"):
        raise MissingDataError(f"there is no table {name} in {data_dir}")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and enforce its declared schema, ignoring extra columns."""
    return schemas.enforce_schema(
        scan_table(spark, data_dir, name), INPUT_SCHEMAS[name], name
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small parameter table as a local relation, so the optimizer knows its exact size."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
