"""Find near-duplicate vectors using learned binary codes, Hamming tables and exact reranking.

1. Identical vectors are deduplicated into a single node with a copy count.
2. Each node gets a binary code (see ``itq``) and is assigned to one bucket per table. The vector
   itself is not shuffled at this stage.
3. Bucket members with a neighbor within the Hamming radius form a candidate group, keyed by its
   smallest node id, the *leader*. Vectors are shuffled once per leader rather than once per table.
4. Each group is reranked by exact cosine similarity, in pairs of bounded-size blocks. A vector pair
   is counted only under its smallest common leader. Tasks emit per-vector counts and just enough
   edges to preserve connectivity, never the full list of pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.llm.components import connected_components
from airtide.llm.frames import (
    assign_block,
    bounded_sample,
    explode_block_pairs,
    salted_left_join,
    checkpoint_and_cleanup,
    with_group_aggregates,
)
from airtide.llm.itq import FILTER_BITS, BinaryCodeIndex, fit_index
from airtide.llm.texts import to_list_array
from airtide.operators.joins import join_dimension

_VECTOR_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class EmbeddingSpec:
    """Settings for near-duplicate vector search.

    Vectors are linked only if their cosine similarity is at least ``threshold``. The index is
    fitted on at most ``training_vectors`` distinct vectors and tuned to reach ``recall`` on pairs
    exactly at the threshold. Every vector is indexed. A task compares at most two blocks of about
    ``block_vectors`` vectors; larger buckets are split across more tasks.
    """

    threshold: float = 0.9
    recall: float = 0.98
    training_vectors: int = 4_096
    block_vectors: int = 128
    seed: int = 1

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")


def find_near_duplicate_vectors(
    vectors_df: DataFrame, spec: EmbeddingSpec = EmbeddingSpec()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``embedding``.

    ``n_links`` is the number of other vectors linked directly. ``component_id`` is the smallest id
    in the connected component. Only that vector is marked ``kept``, which also breaks ties between
    exact duplicates. Cosine similarity is computed in double precision.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, are never
    linked, and neither are vectors of different lengths. Rows are deduplicated by id, keeping the
    greatest valid vector; rows with a null id are dropped. Other columns are ignored.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    grouped_by_id = vectors_df.filter(F.col("vec_id").isNotNull()).groupBy(
        F.col("vec_id").cast("long")
    )
    deduped_df = checkpoint_and_cleanup(
        grouped_by_id.agg(F.max(F.when(is_valid, vector))).toDF("vec_id", "vector")
    )
    hash_key = F.struct(
        F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")
    )
    valid_df = deduped_df.filter("vector IS NOT NULL").withColumn("key", hash_key)
    node_aggs = [F.min("vec_id").alias("node"), F.count("*").alias("copies")]
    nodes_df = checkpoint_and_cleanup(
        valid_df.groupBy("key")
        .agg(*node_aggs, F.min("vector").alias("vector"))
        .drop("key")
    )

    result_df = deduped_df.filter("vector IS NULL").select(
        "vec_id",
        F.lit(0).cast("long").alias("n_links"),
        F.col("vec_id").alias("component_id"),
    )
    num_nodes, dimensions = nodes_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    if num_nodes:
        sample = bounded_sample(
            nodes_df.select("vector"), spec.training_vectors, num_nodes
        ).toArrow()
        unit_vectors = _normalize_vectors(sample["vector"].combine_chunks(), dimensions)
        index = fit_index(
            unit_vectors, num_nodes, spec.threshold, spec.recall, spec.seed
        )
        links_df = checkpoint_and_cleanup(
            _rerank_candidates(
                checkpoint_and_cleanup(_find_candidates(nodes_df, index, spec)),
                nodes_df,
                spec,
            )
        )
        link_counts_df = links_df.groupBy("node").agg(
            F.sum("partners").alias("partners")
        )
        node_stats_df = link_counts_df.join(
            connected_components(links_df.select("node", "root")), "node", "left"
        )
        members_df = with_group_aggregates(
            valid_df.drop("vector"), ["key"], node_aggs, ["vec_id"]
        )
        valid_result_df = salted_left_join(
            checkpoint_and_cleanup(members_df), node_stats_df, ["node"], ["vec_id"]
        ).select(
            "vec_id",
            F.col("copies") - 1 + F.coalesce("partners", F.lit(0)),
            F.coalesce("component_id", "node"),
        )
        result_df = result_df.union(valid_result_df)
    return result_df.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _find_candidates(
    nodes_df: DataFrame, index: BinaryCodeIndex, spec: EmbeddingSpec
) -> DataFrame:
    """Return each node that has a candidate neighbor, with the ``leaders`` of all its groups."""

    def encode(vectors: pa.Array) -> pa.Array:
        encoded_batches = []
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
            batch = vectors[start : start + _VECTOR_BATCH_SIZE]
            codes = index.codes(_normalize_vectors(batch, len(index.centre)))
            low, high = np.packbits(codes[:, :FILTER_BITS], axis=1).view(np.int64).T
            buckets = to_list_array(
                index.tables * np.arange(len(batch) + 1), index.buckets(codes).ravel()
            )
            columns = [pa.array(low), pa.array(high), buckets]
            encoded_batches.append(
                pa.StructArray.from_arrays(columns, ["low", "high", "buckets"])
            )
        return pa.concat_arrays(encoded_batches)

    def has_neighbor(member: Column) -> Column:
        def is_neighbor(other: Column) -> Column:
            bit_diffs = (
                F.bit_count(member[half].bitwiseXOR(other[half]))
                for half in ("low", "high")
            )
            return (member.node != other.node) & (sum(bit_diffs) <= index.radius)

        return F.exists("members", is_neighbor)

    code = F.arrow_udf(encode, "struct<low: long, high: long, buckets: array<long>>")(
        "vector"
    )
    entries_df = checkpoint_and_cleanup(nodes_df.select("node", code.alias("code")))
    entries_df = entries_df.select(
        "node", "code.low", "code.high", F.explode("code.buckets")
    )
    entries_df = entries_df.toDF("node", "low", "high", "bucket")
    # Buckets too large for one task skip the Hamming filter and are reranked in full. They are
    # rare, so a lookup join identifies them and only the other entries are shuffled, just once.
    bucket_sizes_df = entries_df.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    large_buckets_df = checkpoint_and_cleanup(
        bucket_sizes_df.filter(F.col("size") > spec.block_vectors).drop("size")
    )
    entries_df = join_dimension(entries_df, large_buckets_df, "bucket")
    small_buckets = entries_df.filter("leader IS NULL").groupBy("bucket")
    small_buckets = small_buckets.agg(
        F.collect_list(F.struct("node", "low", "high")).alias("members")
    )
    neighbors_df = small_buckets.select(
        F.filter("members", has_neighbor).node.alias("nodes")
    )
    neighbors_df = neighbors_df.select(
        F.array_min("nodes").alias("leader"), F.explode("nodes").alias("node")
    )
    candidates_df = neighbors_df.union(
        entries_df.filter("leader IS NOT NULL").select("leader", "node")
    )
    return candidates_df.groupBy("node").agg(F.collect_set("leader").alias("leaders"))


def _rerank_candidates(
    candidates_df: DataFrame, nodes_df: DataFrame, spec: EmbeddingSpec
) -> DataFrame:
    """Return each linked node's link count and smallest reachable node within each block pair."""

    def rerank(cell: pa.Table) -> pa.Table:
        return _link_cell(cell, spec.threshold)

    members_df = candidates_df.withColumn("leader", F.explode("leaders"))
    num_blocks = F.ceil(F.count("*") / spec.block_vectors).alias("blocks")
    members_df = with_group_aggregates(
        members_df, ["leader"], [num_blocks], ["node"]
    ).join(nodes_df, "node")
    members_df = members_df.withColumn(
        "block", assign_block("leader", "node", F.col("blocks"))
    )
    cells_df = members_df.withColumn(
        "cell", explode_block_pairs(F.col("block"), F.col("blocks"))
    )
    schema = "node long, partners long, root long"
    return cells_df.groupBy("leader", "cell").applyInArrow(rerank, schema)


def _link_cell(cell: pa.Table, threshold: float) -> pa.Table:
    nodes = cell["node"].to_numpy()
    blocks = cell["block"].to_numpy()
    vectors = cell["vector"].combine_chunks()
    leaders = cell["leaders"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    unit_vectors = _normalize_vectors(vectors, lengths.max())
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= threshold) & (lengths[:, None] == lengths), 1
    )
    low_block, high_block = cell["cell"][0].as_py().values()
    if low_block != high_block:
        adjacency &= blocks[:, None] != blocks

    is_smaller_leader = leaders.flatten().to_numpy() < cell["leader"][0].as_py()
    smaller_leaders, leader_indices = np.unique(
        leaders.flatten().to_numpy()[is_smaller_leader], return_inverse=True
    )
    membership = np.zeros((len(cell), len(smaller_leaders)), np.float32)
    membership[
        leaders.value_parent_indices().to_numpy()[is_smaller_leader], leader_indices
    ] = 1
    adjacency &= membership @ membership.T == 0

    adjacency |= adjacency.T
    link_counts = adjacency @ cell["copies"].to_numpy()
    roots, prev_roots = nodes, None
    while not np.array_equal(roots, prev_roots):
        roots, prev_roots = (
            np.minimum(np.where(adjacency, roots, roots.max()).min(axis=1), roots),
            roots,
        )
    return pa.table({"node": nodes, "partners": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _normalize_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalize the vectors and zero-pad them to ``dimensions``."""
    matrix = np.zeros((len(vectors), dimensions))
    has_value = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
