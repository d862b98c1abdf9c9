"""Partitioning and file layout of tables."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtide.errors import MissingDataError
from airtide.functions.clock import utc_date
from airtide.schemas import enforce_schema
from airtide.session import tuned
from airtide.sources.filesystem import Folder

PERIODS = ("day", "week", "month", "quarter", "year")

_MAX_OPEN_FILES = 32

_ISO_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Reader and writer options that make each format round-trip losslessly.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {**_ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
    "csv": {
        **_ISO_TIMESTAMP_OPTIONS,
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# Nulls are written as empty fields and empty strings as "". Spark's CSV reader only distinguishes
# them when nullValue is non-empty, so use a sentinel that never appears in the data.
KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\x00null\x00"}


def use_concurrent_writers(df: DataFrame) -> AbstractContextManager:
    """Temporarily enable concurrent output writers to avoid sorting by the partition column."""
    return tuned(
        df.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(_MAX_OPEN_FILES),
    )


@dataclass(frozen=True)
class Partitioning:
    """A partition column. Values must be non-null numbers, dates or path-safe strings.

    If ``many`` is set, rows are shuffled by partition value before writing, so that tasks do not
    each write a small file to every partition. The shuffle is not worth it for a few partitions.
    """

    name: str
    value: Column
    many: bool = True

    @classmethod
    def by_source_year(cls, name: str = "source_year") -> "Partitioning":
        """Partition by the year declared by the source."""
        return cls(name, F.col("source_year"), many=False)

    @classmethod
    def by_period(cls, time_col: str, period: str) -> "Partitioning":
        """Partition by UTC period, which must be one of ``PERIODS``."""
        day = utc_date(time_col)
        return cls(f"utc_{period}", day if period == "day" else F.trunc(day, period))

    @classmethod
    def by_bucket(cls, key: str, buckets: int) -> "Partitioning":
        """Partition by hash bucket of a key column."""
        return cls(
            f"bucket_of_{buckets}", F.pmod(F.xxhash64(key), F.lit(buckets)), buckets > 1
        )

    def within(self, outer: "Partitioning") -> "Partitioning":
        """Combine with ``outer`` into a single composite partition column."""
        value = F.concat_ws("_", outer.value, self.value)
        return Partitioning(f"{outer.name}_{self.name}", value)


@dataclass(frozen=True)
class FileTable:
    """A file-based table at ``path``. Concurrent writes are not supported.

    ``schema`` defaults to that of the DataFrame written. Each file is sorted by ``order``.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partitioning: Partitioning | None = None
    order: Sequence[str] = ()
    file_format: str = "parquet"

    def _conformed(self, df: DataFrame) -> DataFrame:
        return (
            enforce_schema(df, self.schema, f"rows for {self.path}")
            if self.schema
            else df
        )

    def _write_files(
        self,
        df: DataFrame,
        folder: str,
        required: Iterable[object] = (),
        gathered: bool = False,
    ) -> None:
        """Write to a new folder; raise if a partition value in ``required`` has no rows.

        Set ``gathered`` to skip rebalancing when each task already holds only a few partitions.
        """
        partition_by = []
        if self.partitioning:
            partition_by = [self.partitioning.name]
            df = df.withColumn(self.partitioning.name, self.partitioning.value)
            if self.partitioning.many and not gathered:
                # Rebalancing coalesces a small partition into one file and splits a large one.
                df = df.hint("rebalance", self.partitioning.name)
        if self.order:
            df = df.sortWithinPartitions(*partition_by, *self.order)
        writer = df.write.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        with (
            use_concurrent_writers(df)
            if partition_by and not self.order
            else nullcontext()
        ):
            writer.partitionBy(*partition_by).save(folder)
        missing = [
            str(value)
            for value in required
            if str(value) not in self._partitions(folder)
        ]
        if missing:
            raise MissingDataError(
                f"no rows for {self.partitioning.name} {', '.join(missing)}"
            )

    def _partitions(self, folder: str) -> dict[str, str]:
        """Map partition values under ``folder`` to paths; the key is ``all`` if unpartitioned."""
        if self.partitioning is None:
            return {"all": folder}
        prefix = f"{self.partitioning.name}="
        names = [
            name
            for name in Folder(self.spark, folder).names()
            if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): f"{folder}/{name}" for name in names}

    def _read_files(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols).limit(0)
        reader = self.spark.read.format(self.file_format).schema(schema)
        reader = reader.options(
            **FORMAT_OPTIONS[self.file_format], **KEEP_EMPTY_STRING_OPTIONS
        )
        if folders != [self.path]:
            reader = reader.option("basePath", self.path)
        return reader.load(folders).select(*schema.names)
