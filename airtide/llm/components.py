"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both steps preserve
connectivity and never increase the edge count. The number of iterations is roughly logarithmic in
the longest path. At convergence, every component is a star centred on its minimum node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.llm.frames import checkpoint_and_cleanup, with_group_aggregates


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` for each node that is connected to a smaller node.

    ``pairs_df`` has two columns holding the endpoints of each edge, in either order. Duplicate
    edges, self-loops and edges with a null endpoint are ignored. Any node missing from the result
    is the minimum of its component.
    """
    src, dst = (pairs_df[name] for name in pairs_df.columns)
    oriented_df = pairs_df.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    )
    edges_df = checkpoint_and_cleanup(oriented_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint_and_cleanup(
            _small_star(checkpoint_and_cleanup(_large_star(edges_df)))
        )
    return edges_df.withColumnRenamed("neighbour", "component_id")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges_df.select(
        F.inline(F.array(F.struct("node", "neighbour"), reversed_edge))
    )


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_node = F.min(F.least("node", "neighbour")).alias("smallest")
    return with_group_aggregates(
        edges_df, ["node"], [min_node], spread_by=["neighbour"]
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    larger_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        F.col("neighbour") > F.col("node")
    )
    return larger_df.select(
        F.col("neighbour").alias("node"), F.col("smallest").alias("neighbour")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    is_min_neighbour = F.col("neighbour") == F.col("smallest")
    src = F.when(is_min_neighbour, F.col("node")).otherwise(F.col("neighbour"))
    new_edges_df = _with_min_neighbour(edges_df).select(src, "smallest")
    return new_edges_df.toDF("node", "neighbour").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    neighbour_bounds_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("neighbour").alias("low"), F.max("neighbour").alias("high"))
    )
    return neighbour_bounds_df.filter("low < node AND low < high").count() == 0
