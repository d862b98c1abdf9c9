"""Near-duplicate document detection with MinHash, LSH banding and connected components.

1. Compute a MinHash signature over each document's word shingles with universal hash functions.
   Documents with identical shingle sets are deduplicated to a single representative.
2. Documents whose signatures match in a whole band share an LSH bucket. Buckets with the same
   minimum document id, their *leader*, are merged into one candidate group, so a shingle set is
   shuffled once per leader instead of once per band.
3. Split each candidate group into blocks that all include its leader. A task verifies a block's
   pairs, first on signatures and then on full sets, and emits only spanning edges.
4. This connects a large group of near duplicates in linear time. Documents outside their group's
   largest component are then compared with every other block, so no candidate pair is missed.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtide.llm.components import connected_components
from airtide.llm.frames import (
    assign_block,
    explode_block_pairs,
    salted_left_join,
    checkpoint_and_cleanup,
    with_group_aggregates,
)
from airtide.llm.texts import (
    Words,
    flatten_bytes,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    to_binary_array,
    concat_ranges,
    mix64,
)

_SIGNATURE_MISS_RATE = 1e-7


@dataclass(frozen=True)
class MinHashSpec:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is
    at least ``threshold``. A pair with similarity ``s`` shares no band with probability
    ``(1 - s ** band_rows) ** bands``; by default that is 6e-5 at 0.8 and 3e-7 at 0.85.
    Block sizes are measured in shingles plus signature values and only affect performance.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    seed: int = 1
    block_size: int = 25_000
    paired_block_size: int = 200_000

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes must be positive"
            )

    @property
    def minima(self) -> int:
        """The number of hash values in a MinHash signature."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """A high-probability lower bound on matching signature values at the threshold."""
        n, p = self.minima, self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k for k, probability in enumerate(cdf) if probability > _SIGNATURE_MISS_RATE
        )


def find_near_duplicate_groups(
    docs: DataFrame, spec: MinHashSpec = MinHashSpec()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``text`` is split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    width forms a single shingle. Sets are compared by 64-bit hashes of their shingles.
    ``component_id`` is the minimum id in the connected component. That document is kept, which
    also breaks ties between exact duplicates.

    A null or blank text has no shingles and matches nothing. A row with a null id is excluded from
    matching: its component is null and it is kept. Duplicate rows produce duplicate results, and
    different texts with the same id may merge their components. Other columns are ignored. Empty
    input returns an empty result.
    """
    sketch_schema = "struct<n_shingles: long, set_key: binary, signature: binary>"
    sketch = map_texts(
        lambda texts: _compute_sketches(texts, spec), "text", sketch_schema
    )
    sketches = checkpoint_and_cleanup(
        docs.select("doc_id", sketch.alias("summary")).select("doc_id", "summary.*")
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)

    candidates = checkpoint_and_cleanup(
        _find_candidate_groups(sketches.filter(is_eligible), spec)
    )
    components = _find_components(
        candidates,
        checkpoint_and_cleanup(_build_candidate_profiles(docs, candidates, spec)),
        spec,
    )

    set_keys = sketches.filter(is_eligible).drop("signature")
    doc_nodes = with_group_aggregates(
        set_keys, ["set_key"], [F.min("doc_id").alias("node")], ["doc_id"]
    )
    grouped = salted_left_join(
        checkpoint_and_cleanup(doc_nodes), components, ["node"], ["doc_id"]
    ).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "node").alias("component_id")
    )
    ineligible = sketches.filter(~is_eligible).select("doc_id", "n_shingles", "doc_id")
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return grouped.union(ineligible).withColumn("kept", is_kept)


def drop_near_duplicates(
    docs: DataFrame, spec: MinHashSpec = MinHashSpec()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    duplicate_ids = checkpoint_and_cleanup(
        find_near_duplicate_groups(docs, spec).filter(~F.col("kept")).select("doc_id")
    )
    dedup_window = Window.partitionBy("doc_id", F.xxhash64("row.text")).orderBy(
        "doc_id"
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return (
        rows.withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
        .select("row.*")
    )


def _find_candidate_groups(sketches: DataFrame, spec: MinHashSpec) -> DataFrame:
    """Return ``leader``, ``doc_id`` and ``size`` for distinct shingle sets that share a bucket."""
    representative = F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first")
    distinct_sets = sketches.groupBy("set_key").agg(representative).select("first.*")
    banded = distinct_sets.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(spec.bands - 1)))
    )
    band_bytes = 2 * spec.band_rows
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    size = F.col("n_shingles") + spec.minima
    buckets = banded.select(bucket.alias("bucket"), "doc_id", size.alias("size"))
    aggregates = [F.min("doc_id").alias("leader"), F.count("*").alias("members")]
    collisions = with_group_aggregates(
        buckets, ["bucket"], aggregates, ["doc_id"], F.col("members") > 1
    )
    return collisions.select("leader", "doc_id", "size").distinct()


def _build_candidate_profiles(
    docs: DataFrame, candidates: DataFrame, spec: MinHashSpec
) -> DataFrame:
    """Return the signature and full shingle set of each candidate document."""

    def compute_profiles(texts: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(texts, spec.shingle_words)
        columns = [
            compute_signatures(shingles, offsets, spec),
            to_list_array(offsets, shingles.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(columns, ["signature", "shingles"])

    candidate_docs = (
        docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi").distinct()
    )
    profile = map_texts(
        compute_profiles, "text", "struct<signature: binary, shingles: array<long>>"
    )
    return candidate_docs.select("doc_id", profile.alias("profile")).select(
        "doc_id", "profile.*"
    )


def _find_components(
    candidates: DataFrame, profiles: DataFrame, spec: MinHashSpec
) -> DataFrame:
    n_blocks = F.ceil(F.sum("size") / spec.block_size).alias("blocks")
    candidates = checkpoint_and_cleanup(
        with_group_aggregates(candidates, ["leader"], [n_blocks], ["doc_id"])
    )
    block = assign_block("leader", "doc_id", F.col("blocks"))
    with_leader = candidates.select(
        F.struct("leader", block.alias("block")).alias("cell"),
        F.explode(F.array("leader", "doc_id")).alias("doc_id"),
    )
    cells = with_leader.distinct().withColumns(
        {"node": F.col("doc_id"), "side": F.lit(0)}
    )
    components = connected_components(_verify_candidate_pairs(cells, profiles, spec))

    cells = checkpoint_and_cleanup(
        _remaining_block_pairs(candidates.filter("blocks > 1"), components, spec)
    )
    if cells.count() == 0:
        return components
    return connected_components(
        components.union(_verify_candidate_pairs(cells, profiles, spec))
    )


def _remaining_block_pairs(
    candidates: DataFrame, components: DataFrame, spec: MinHashSpec
) -> DataFrame:
    """Pair each block of non-core documents with every block in its candidate group.

    The core is the group's largest connected component. Pairs of core blocks are skipped because
    their documents are already connected.
    """
    candidates = candidates.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    candidates = checkpoint_and_cleanup(
        candidates.withColumn("node", F.coalesce("component_id", "doc_id"))
    )
    component_sizes = candidates.groupBy("leader", "node").agg(
        F.sum("size").alias("size")
    )
    group_sizes = component_sizes.groupBy("leader").agg(
        F.max(F.struct("size", "node")).alias("core"), F.sum("size").alias("total")
    )
    block_counts = group_sizes.filter("total > core.size").select(
        "leader",
        F.col("core.node").alias("core_node"),
        F.ceil(F.expr("total - core.size") / spec.paired_block_size).alias(
            "stray_blocks"
        ),
        F.ceil(F.col("core.size") / spec.paired_block_size).alias("core_blocks"),
    )
    candidates = salted_left_join(
        candidates, block_counts, ["leader"], ["doc_id"]
    ).filter("core_node IS NOT NULL")
    is_non_core = F.col("node") != F.col("core_node")
    non_core_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    block = F.when(is_non_core, assign_block("leader", "doc_id", non_core_blocks))
    block = block.otherwise(
        non_core_blocks + assign_block("leader", "doc_id", core_blocks)
    ).cast("int")
    pairs = explode_block_pairs(
        F.col("block"),
        F.when(is_non_core, non_core_blocks + core_blocks).otherwise(non_core_blocks),
    )
    paired = candidates.withColumn("block", block).withColumn("pair", pairs)
    return paired.select(
        F.struct("leader", "pair.low", "pair.high").alias("cell"),
        "doc_id",
        "node",
        F.sign(F.expr("2 * block - pair.low - pair.high")).cast("int").alias("side"),
    )


def _verify_candidate_pairs(
    cells: DataFrame, profiles: DataFrame, spec: MinHashSpec
) -> DataFrame:
    min_matches = spec.least_agreement
    threshold = Fraction(spec.threshold).limit_denominator(10**6)

    def build_edges(cell: pa.Table) -> pa.Table:
        return _build_spanning_edges(cell, min_matches, threshold)

    node_type = cells.schema["node"].dataType.simpleString()
    rows = cells.join(profiles, "doc_id")
    return rows.groupBy("cell").applyInArrow(
        build_edges, f"node {node_type}, root {node_type}"
    )


def _build_spanning_edges(
    cell: pa.Table, min_matches: int, threshold: Fraction
) -> pa.Table:
    """Return edges from each node in a cell to the minimum node reachable through verified pairs.

    A cell is one block or a pair of blocks. In a pair, the blocks have ``side`` -1 and 1, and only
    cross-block pairs are compared.
    """
    nodes = cell["node"].to_numpy()
    sides = cell["side"].to_numpy()
    signatures = (
        flatten_bytes(cell["signature"].combine_chunks())[0]
        .view("<u2")
        .reshape(len(cell), -1)
    )
    shingle_sets = cell["shingles"].combine_chunks()
    encoded = shingle_sets.flatten().dictionary_encode()
    shingles = encoded.indices.to_numpy()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    shingle_mask = np.zeros(len(encoded.dictionary), bool)

    def meets_threshold(row: int, other_rows: np.ndarray) -> np.ndarray:
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        shingle_mask[row_shingles] = True
        is_shared = shingle_mask[
            shingles[concat_ranges(offsets[other_rows], sizes[other_rows])]
        ]
        shingle_mask[row_shingles] = False
        intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[other_rows])[:-1], dtype=np.int64
        )
        union = sizes[row] + sizes[other_rows] - intersection
        return threshold.denominator * intersection >= threshold.numerator * union

    roots = nodes.copy()
    for row in range(1, len(cell)):
        other_rows = np.flatnonzero(
            (roots[:row] != roots[row]) & (sides[:row] * sides[row] <= 0)
        )
        match_counts = np.count_nonzero(
            signatures[other_rows] == signatures[row], axis=1
        )
        ranked_rows = other_rows[
            np.argsort(-match_counts)[: np.count_nonzero(match_counts >= min_matches)]
        ]
        # Verify the best candidate first: merging with it usually lets us skip the rest.
        for batch in (ranked_rows[:1], ranked_rows[1:]):
            if len(batch := batch[roots[batch] != roots[row]]):
                merged_roots = np.append(
                    roots[batch[meets_threshold(row, batch)]], roots[row]
                )
                roots[np.isin(roots, merged_roots, kind="sort")] = merged_roots.min()
    edges = pa.table({"node": nodes, "root": roots}).filter(roots != nodes)
    return edges.group_by(["node", "root"], use_threads=False).aggregate([])


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    data, text_offsets = flatten_bytes(texts)
    words = Words.of(
        to_binary_array(np.frombuffer(data.tobytes().lower(), np.uint8), text_offsets)
    )
    ngram_hashes = words.gram_hashes(width)
    word_offsets = words.offsets.tolist()
    shingle_sets = []
    for start, end in zip(word_offsets, word_offsets[1:]):
        if end - start < width:
            short_text = Words(words.hashes[start:end], np.array([0, end - start]))
            shingle_sets.append(
                mix64(short_text.gram_hashes(end - start) + np.uint64(end - start))
            )
        else:
            sorted_hashes = np.sort(ngram_hashes[start : end - width + 1])
            shingle_sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, spec: MinHashSpec
) -> pa.Array:
    """Return each set's MinHash signature, with 16 bits per hash ``(a * x + b) mod 2 ** 32``."""
    rng = np.random.default_rng(spec.seed)
    multipliers, increments = rng.integers(0, 1 << 32, (2, spec.minima), np.uint32)
    values = shingles.astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    hashed = np.empty_like(values)
    min_hashes = np.zeros((spec.minima, len(offsets) - 1), np.uint64)
    for row, multiplier, increment in zip(min_hashes, multipliers | 1, increments):
        np.add(np.multiply(values, multiplier, out=hashed), increment, out=hashed)
        row[non_empty] = np.minimum.reduceat(hashed, starts)
    packed = mix64(min_hashes).T.astype("<u2", order="C").reshape(-1).view(np.uint8)
    return to_binary_array(packed, 2 * spec.minima * np.arange(len(offsets))).cast(
        pa.binary()
    )


def _compute_sketches(texts: pa.Array, spec: MinHashSpec) -> pa.Array:
    shingles, offsets = compute_shingle_sets(texts, spec.shingle_words)
    set_keys = [
        blake2b(shingle_set, digest_size=16).digest()
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    columns = [
        pa.array(np.diff(offsets)),
        pa.array(set_keys),
        compute_signatures(shingles, offsets, spec),
    ]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "set_key", "signature"])
