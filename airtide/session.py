"""Spark session creation and configuration."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Data may be heavily skewed towards one station. When the station table is too large to
    # broadcast, split the skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no column statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Applications are single-user, so streams and threads can safely share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Maps (session, config key) to the original value followed by the active ``tuned`` overrides.
_ACTIVE_CONF_OVERRIDES: dict[tuple[SparkSession, str], list[str | None]] = {}
_CONF_OVERRIDE_LOCK = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("airtide").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting that affects execution but not results.

    Contexts may overlap across threads, and only the last to exit restores the original value. A
    write planned with the override would fail if it were reverted before the write starts.
    """
    with _CONF_OVERRIDE_LOCK:
        values = _ACTIVE_CONF_OVERRIDES.get((spark, key)) or [spark.conf.get(key, None)]
        spark.conf.set(key, value)
        _ACTIVE_CONF_OVERRIDES[spark, key] = [*values, value]
    try:
        yield
    finally:
        with _CONF_OVERRIDE_LOCK:
            original_value, *overrides = _ACTIVE_CONF_OVERRIDES.pop((spark, key))
            overrides.remove(value)
            if overrides:
                _ACTIVE_CONF_OVERRIDES[spark, key] = [original_value, *overrides]
                spark.conf.set(key, overrides[-1])
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)
