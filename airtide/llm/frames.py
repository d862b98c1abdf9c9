"""Skew-tolerant DataFrame helpers for data where a hot key holds a large share of the rows."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.sources.scratch import checkpoint

NUM_SALTS = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = Lock()


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files.

    A multi-phase operator then only needs disk space for its largest phase, not for all of them.
    """
    conf = df.sparkSession.conf
    with _CONF_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            # A DataFrame captures this setting when it is created.
            cleanup_df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return checkpoint(cleanup_df)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    spread_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one partition.

    Groups are partially aggregated before the shuffle, then joined back using a salt derived from
    the ``spread_by`` columns. A group's aggregates are replicated only for the salts it uses.
    Rows with a null key are dropped, as are groups whose aggregates do not satisfy ``having``.
    """
    salted_df = df.withColumn("_salt", _salt(spread_by))
    agg_df = salted_df.groupBy(*keys).agg(*agg_exprs, _salt_bitmask())
    if having is not None:
        agg_df = agg_df.filter(having)
    return salted_df.join(_explode_salts(agg_df), [*keys, "_salt"]).drop("_salt")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left join to a lookup table of any size with one row per key, salting to handle key skew."""
    salted_df = df.withColumn("_salt", _salt(spread_by))
    matched_lookup_df = lookup_df.join(
        salted_df.groupBy(*keys).agg(_salt_bitmask()), list(keys)
    )
    return salted_df.join(
        _explode_salts(matched_lookup_df), [*keys, "_salt"], "left"
    ).drop("_salt")


def _salt(columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALTS)).cast("int")


def _salt_bitmask() -> Column:
    return F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts")


def _explode_salts(df: DataFrame) -> DataFrame:
    exploded_df = df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return exploded_df.filter(F.getbit("_salts", "_salt") == 1).drop("_salts")


def assign_block(group_col: str, member_col: str, num_blocks: Column) -> Column:
    """Hash a group member to one of ``num_blocks`` blocks, consistently across task retries."""
    return F.pmod(F.xxhash64(group_col, member_col), num_blocks).cast("int")


def explode_block_pairs(block: Column, num_blocks: Column) -> Column:
    """Explode into one row per pairing of ``block`` with a block id below ``num_blocks``.

    Each pair (a *cell*) is a struct of ``low`` and ``high`` blocks, small enough for one task.
    """

    def make_pair(other: Column) -> Column:
        return F.struct(
            F.least(block, other).alias("low"), F.greatest(block, other).alias("high")
        )

    return F.explode(
        F.transform(F.sequence(F.lit(0), num_blocks.cast("int") - 1), make_pair)
    )


def bounded_sample(
    df: DataFrame, max_rows: int, total_rows: int | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` of ``total_rows`` by row hash, independent of partitioning."""
    total_rows = df.count() if total_rows is None else total_rows
    hash_fraction = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 53)) / (1 << 53)
    oversampled_df = df.filter(hash_fraction < (2 * max_rows + 16) / max(total_rows, 1))
    return oversampled_df.orderBy(hash_fraction).limit(max_rows)


def cache_per_worker(spark: SparkSession, factory: Callable[[], Callable]) -> Callable:
    """Return a function that each Python worker builds once and reuses across tasks.

    It is cached in the worker's copy of a broadcast variable, so it is released when the job ends.
    """
    cache = spark.sparkContext.broadcast([])

    def wrapper(*args):
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0](*args)

    return wrapper
