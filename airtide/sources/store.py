"""Storage locations of the jobs' tables, quarantined inputs, reports and models."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtide import schemas
from airtide.sources.filesystem import CommitLog
from airtide.sources.layout import PERIODS, Partitioning
from airtide.sources.plain import PlainTable
from airtide.sources.scratch import create_scratch_folder
from airtide.sources.stored import KeyedTable

# A few years of data from a few hundred stations, giving a few megabytes per bucket per month.
READINGS_PER_BUCKET = 10_000_000

_TIME_SORT_COLUMNS = ("observed_at", "station_id")


class TableStore:
    """The tables under one root folder, which defaults to a new scratch folder.

    Keyed tables are partitioned by ``period`` and into ``buckets`` hash buckets of stations; a late
    load rewrites whole partitions. A new store defaults to monthly partitions and derives its
    bucket count from ``expected_readings``. Both settings are persisted on the first keyed write,
    after which conflicting values are rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        period: str | None = None,
        buckets: int | None = None,
        expected_readings: int = 0,
    ):
        if period and period not in PERIODS:
            raise ValueError(
                f"period must be one of {', '.join(PERIODS)}, not {period!r}"
            )
        if buckets is not None and buckets < 1:
            raise ValueError(f"a store has at least one bucket, not {buckets}")
        self.spark = spark
        self.root = str(root) if root else create_scratch_folder(spark)
        self._settings = CommitLog(spark, f"{self.root}/_settings")
        _, saved_layout = self._settings.newest()
        default_buckets = (
            1
            if saved_layout
            else max(math.ceil(expected_readings / READINGS_PER_BUCKET), 1)
        )
        self.period = period or saved_layout.get("period", "month")
        self.buckets = buckets or saved_layout.get("buckets", default_buckets)
        self._refuse_other_layout(saved_layout)

    def _refuse_other_layout(self, saved_layout: dict) -> None:
        for name, value in saved_layout.items():
            if getattr(self, name) != value:
                raise ValueError(
                    f"{self.root} has {name} {value}, not {getattr(self, name)}"
                )

    def _remember_layout(self) -> None:
        version, saved_layout = self._settings.newest()
        self._refuse_other_layout(saved_layout)
        if not saved_layout:
            self._settings.append(
                {"period": self.period, "buckets": self.buckets}, after=version
            )

    def table(
        self, name: str, schema: StructType | None = None, **layout
    ) -> PlainTable:
        """Return the table at ``<root>/<name>``."""
        return PlainTable(self.spark, f"{self.root}/{name}", schema, **layout)

    def keyed(
        self,
        name: str,
        keys: Sequence[str],
        time_col: str | None = None,
        schema: StructType | None = None,
    ) -> KeyedTable:
        """Return a keyed table partitioned by its first key's bucket and ``time_col``'s period."""
        partitioning = Partitioning.by_bucket(keys[0], self.buckets)
        if time_col:
            by_period = Partitioning.by_period(time_col, self.period)
            partitioning = (
                partitioning.within(by_period) if self.buckets > 1 else by_period
            )
        path = f"{self.root}/{name}"
        return KeyedTable(
            self.spark,
            path,
            schema,
            partitioning,
            keys=keys,
            before_commit=self._remember_layout,
        )

    def report(
        self,
        name: str,
        file_format: str,
        schema: StructType | None = None,
        order: Sequence[str] = (),
    ) -> PlainTable:
        """Return an export table for users and other tools, at ``reports/<name>.<file_format>``."""
        path = f"reports/{name}.{file_format}"
        return self.table(path, schema, file_format=file_format, order=order)

    def quarantine(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Overwrite a quarantine table with this run's rejected rows and read them back."""
        self.table(f"quarantine/{name}").replace(rejected_df)
        return self.quarantined(name)

    def quarantined(self, name: str) -> DataFrame:
        """Read the rows quarantined by the last run."""
        return self.table(f"quarantine/{name}").read()

    @property
    def readings_by_year(self) -> PlainTable:
        """Normalised readings, partitioned by source year."""
        by_year = Partitioning.by_source_year("year")
        return self.table(
            "air_quality",
            schemas.READINGS,
            partitioning=by_year,
            order=_TIME_SORT_COLUMNS,
        )

    @property
    def catalogue(self) -> PlainTable:
        """The latest station catalogue, normalised."""
        return self.table("stations.parquet", schemas.STATIONS, order=["station_id"])

    @property
    def weather_by_range(self) -> PlainTable:
        """Flattened weather responses, partitioned by requested date range."""
        by_range = Partitioning(
            "date_range", F.concat_ws("_", "start_date", "end_date")
        )
        return self.table("weather", partitioning=by_range, order=["observed_at"])

    @property
    def pollutant_weather(self) -> PlainTable:
        """Modelled pollutants and weather per location and local hour."""
        return self.table("pollutant_weather.parquet")

    @property
    def analysis(self) -> PlainTable:
        """Cleaned hourly data for analysis."""
        return self.table("analysis.parquet")

    @property
    def readings(self) -> KeyedTable:
        """The latest record for every station-hour ever loaded."""
        return self.keyed(
            "raw/air_quality", schemas.STATION_HOUR_KEY, "observed_at", schemas.READINGS
        )

    @property
    def stations(self) -> KeyedTable:
        """The latest record for every station ever listed."""
        return self.keyed("raw/stations", ["station_id"], schema=schemas.STATIONS)

    @property
    def weather(self) -> KeyedTable:
        """The latest weather record for every hour ever loaded. Grows by only one row per hour."""
        path = f"{self.root}/raw/weather"
        return KeyedTable(self.spark, path, schemas.WEATHER, keys=["observed_at"])

    @property
    def observations(self) -> PlainTable:
        """The fact table of hourly observations."""
        by_year = Partitioning.by_source_year()
        return self.table("marts/fct_no2_observations", partitioning=by_year)

    @property
    def station_daily(self) -> KeyedTable:
        """Daily statistics per station."""
        keys = ["station_id", "observed_date"]
        return self.keyed(
            "marts/mart_station_daily", keys, "observed_date", schemas.STATION_DAILY
        )
