"""Readers that load raw files from a shared file system into the input table schemas."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtide import schemas
from airtide.errors import MissingDataError, SchemaError
from airtide.functions.text import to_iso_date
from airtide.sources.archives import member_blocks
from airtide.sources.delimited import bind_lines, decode_blocks, missing_names
from airtide.sources.layout import KEEP_EMPTY_STRING_OPTIONS

# CSV options for the networks' monthly files that preserve each field's exact text.
MONTHLY_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FILENAME_YEAR_PATTERN = r"(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])[^/]*$"
_FILENAME_DATE_RANGE_PATTERN = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$"
)


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def _value_or_raise(value: Column, error_message: str) -> Column:
    return F.coalesce(
        value, F.raise_error(F.concat(F.lit(f"{error_message}: "), "path"))
    )


def read_deliveries(
    spark: SparkSession, path: str, year: int | None = None
) -> DataFrame:
    """Read landed files recursively from ``path``; ``year`` defaults to each file name's year."""
    filename_year = F.regexp_extract("path", _FILENAME_YEAR_PATTERN, 1).try_cast("int")
    resource_year = (
        _value_or_raise(filename_year, "no year in the name")
        if year is None
        else F.lit(year)
    )
    return _read_binary_files(spark, path).select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_name"),
        resource_year.alias("resource_year"),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").alias("payload"),
    )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read catalogue lines, numbered in file order. Raises ``SchemaError`` on missing columns."""
    decoded = decode_blocks(member_blocks(read_deliveries(spark, path, year=0)))
    # The "Fecha alta" header has a space where the column name has an underscore.
    decoded = decoded.withColumn(
        "names", F.transform("names", lambda n: F.translate(n, " ", "_"))
    )
    fields = schemas.CATALOGUE_FIELDS
    missing = decoded.select(F.explode(missing_names(fields))).distinct().collect()
    if missing:
        raise SchemaError(
            f"missing columns in {path}: {', '.join(sorted(n for (n,) in missing))}"
        )
    lines = bind_lines(decoded, fields).filter("is_data")
    return lines.select(F.col("line_no").alias("line_id"), *fields)


def read_weather_responses(
    spark: SparkSession, path: str, latitude: float, longitude: float
) -> DataFrame:
    """Read saved weather archive responses for one location.

    File names must include the date range, e.g. ``weather_2025-01-01_2025-01-31.json``.
    """
    start, end = (
        _value_or_raise(
            to_iso_date(F.regexp_extract("path", _FILENAME_DATE_RANGE_PATTERN, group)),
            "no dates in the name",
        )
        for group in (1, 2)
    )
    return _read_binary_files(spark, path).select(
        F.xxhash64("path").alias("response_id"),
        start.alias("start_date"),
        end.alias("end_date"),
        F.lit(float(latitude)).alias("latitude"),
        F.lit(float(longitude)).alias("longitude"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").cast("string").alias("body_json"),
    )


def read_monthly_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    partitions: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Read uniform monthly files as wide records, with ``source_file`` and the partition columns.

    ``options``, such as ``encoding`` or ``multiLine``, are passed to Spark's CSV reader. A header
    that does not match the schema is an error; use ``read_deliveries`` for files that vary in
    layout or encoding.
    """
    columns = [*schemas.WIDE_FIELDS, *partitions]
    schema = StructType(
        [schemas.optional_field(name, schemas.TEXT) for name in columns]
    )
    records = _load_csv(_build_csv_reader(spark, options).schema(schema), paths)
    return records.withColumn("source_file", F.col("_metadata.file_path"))


def read_temperatures(
    spark: SparkSession, paths: str | Sequence[str], **options
) -> DataFrame:
    """Read CSV files with the columns ``local_date``, ``local_hour`` and ``temp_c``."""
    return _read_typed_csv(spark, paths, schemas.HOURLY_TEMPERATURES, options)


def read_stations(
    spark: SparkSession, paths: str | Sequence[str], **options
) -> DataFrame:
    """Read CSV files with each station's ID, name, type, altitude and coordinates."""
    columns = ("station_id", *schemas.STATION_ATTRIBUTES)
    return _read_typed_csv(
        spark, paths, StructType([schemas.STATIONS[name] for name in columns]), options
    )


def _read_typed_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType, options: dict
) -> DataFrame:
    """Read the columns in ``schema`` with their declared types, matching them by header name."""
    options = {"sep": ",", **options}
    raw_df = _load_csv(_build_csv_reader(spark, options), paths)
    schemas.require_columns(raw_df, schema.names, str(paths))
    fields = [
        schema[field.name] if field.name in schema.names else field
        for field in raw_df.schema
    ]
    typed_df = _load_csv(
        _build_csv_reader(spark, options).schema(StructType(fields)), paths
    )
    return typed_df.select(*schema.names)


def _build_csv_reader(spark: SparkSession, options: dict) -> DataFrameReader:
    return spark.read.options(
        **(MONTHLY_CSV_OPTIONS | KEEP_EMPTY_STRING_OPTIONS | options),
        enforceSchema=False,
    )


def _load_csv(reader: DataFrameReader, paths: str | Sequence[str]) -> DataFrame:
    try:
        return reader.csv(paths)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingDataError(f"there are no files at {paths}") from error
        raise
