"""Build the clean hourly analysis table from the analysts' text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airtide.operators.analysis import build_clean_table
from airtide.sources import files
from airtide.sources.store import TableStore

Paths = str | Sequence[str]


def build_from_files(
    store: TableStore,
    monthly_paths: Paths,
    station_paths: Paths,
    temperature_paths: Paths,
    **options
) -> DataFrame:
    """Overwrite the analysis table from the given files or directories and return the stored table.

    ``options`` are passed to Spark's CSV reader, for example ``encoding`` or ``multiLine``.
    """
    spark = store.spark
    store.analysis.replace(
        build_clean_table(
            files.read_monthly_files(
                spark, monthly_paths, recursiveFileLookup=True, **options
            ),
            files.read_temperatures(spark, temperature_paths, **options),
            files.read_stations(spark, station_paths, **options),
        )
    )
    return store.analysis.read()
