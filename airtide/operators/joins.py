"""Dimension joins that handle skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 << 20
NUM_SALTS = 64


def is_broadcastable(dimension: DataFrame) -> bool:
    """Check whether a stored table is small enough to broadcast, based on its size as JSON."""
    size_bytes = (
        dimension.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return size_bytes <= MAX_BROADCAST_BYTES


def join_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a stored dimension table that is unique on ``key``, mitigating key skew.

    The dimension is measured and broadcast if it is small. Otherwise the join is salted: dimension
    rows are replicated for every salt and each input row is assigned one, which spreads a hot key
    over up to ``NUM_SALTS`` tasks. Adaptive query execution splits any remaining skewed partitions.
    """
    if is_broadcastable(dimension):
        return rows.join(F.broadcast(dimension), key, how)
    # The partition ID spreads duplicate rows. Unlike a random salt, it is stable on task retry.
    salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), F.lit(NUM_SALTS))
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.lit(list(range(NUM_SALTS))))
    ).hint("merge")
    return (
        rows.withColumn("_salt", salt)
        .join(salted_dimension, [key, "_salt"], how)
        .drop("_salt")
    )
