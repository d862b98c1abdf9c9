"""Binary vector codes from iterative quantization (ITQ), split into multi-index Hamming tables.

See Gong and Lazebnik, "Iterative Quantization" (2011), and Norouzi, Punjani and Fleet, "Fast
Search in Hamming Space with Multi-Index Hashing" (2012). The index is fitted on a bounded sample.
"""

import math
from dataclasses import dataclass

import numpy as np

FILTER_BITS = 128

_NUM_ITERATIONS = 20
_NUM_PROBES = 2_000
_MAX_CENTRE_NORM = 0.5


@dataclass(frozen=True)
class BinaryCodeIndex:
    """Multi-index hashing over the sign bits of ``(vector - centre) @ projection``.

    Each of the ``tables`` hash tables is keyed by a disjoint substring of ``substring_bits`` bits.
    Two vectors are candidates if they match on a whole substring and differ in at most ``radius``
    of the first ``FILTER_BITS`` bits. ``recall`` is the measured fraction of pairs exactly at the
    threshold that become candidates; recall is higher for more similar pairs.
    """

    centre: np.ndarray
    projection: np.ndarray
    substring_bits: int = 0
    tables: int = 1
    radius: int = FILTER_BITS
    recall: float = 1.0

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of bits."""
        return (unit_vectors - self.centre) @ self.projection > 0

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return a bucket id for each code and table, packing the table id and the substring."""
        substrings = _split_codes(codes, self.substring_bits, self.tables)
        values = substrings @ (
            np.uint64(1) << np.arange(self.substring_bits, dtype=np.uint64)
        )
        table_prefixes = np.arange(self.tables, dtype=np.uint64) << np.uint64(
            self.substring_bits
        )
        return (table_prefixes | values).view(np.int64)


def fit_index(
    sample: np.ndarray,
    num_vectors: int,
    threshold: float,
    target_recall: float,
    seed: int,
) -> BinaryCodeIndex:
    """Fit an index for ``num_vectors`` vectors from a unit-normalized ``sample`` of them.

    The substring length is chosen to leave a few vectors per bucket, and tables are added until
    pairs at the cosine ``threshold`` reach ``target_recall``. Recall is measured on held-out
    vectors. If the available tables cannot reach the target, the substrings are shortened.
    """
    rng = np.random.default_rng(seed)
    max_bits = max(math.ceil(math.log2(num_vectors)) - 2, 8)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** max_bits
    num_tables = math.ceil(
        1.25 * math.log1p(-target_recall) / math.log1p(-min(collision_prob, 0.5))
    )
    training = sample[::2]
    held_out = sample[1::2] if len(sample) > 1 else sample
    # Centering balances the bits, but would separate close pairs in a narrow cone, so cap the norm.
    centre = training.mean(axis=0)
    centre *= _MAX_CENTRE_NORM / max(np.linalg.norm(centre), _MAX_CENTRE_NORM)
    projection = _fit_rotations(
        training - centre, max(max_bits * num_tables, FILTER_BITS), rng
    )

    unfiltered_index = BinaryCodeIndex(centre, projection)
    anchors, neighbors = _sample_pairs_at_cosine(threshold, held_out, rng)
    bit_diffs = unfiltered_index.codes(anchors) != unfiltered_index.codes(neighbors)
    distances = bit_diffs[:, :FILTER_BITS].sum(axis=1)
    radius = int(np.quantile(distances, 1 - (1 - target_recall) / 10, method="higher"))
    for substring_bits in range(max_bits, 0, -1):
        substring_matches = ~_split_codes(
            bit_diffs, substring_bits, bit_diffs.shape[1] // substring_bits
        ).any(axis=2)
        is_candidate = (
            np.logical_or.accumulate(substring_matches, axis=1)
            & (distances <= radius)[:, None]
        )
        recalls = is_candidate.mean(axis=0)
        if recalls[-1] >= target_recall:
            last_table = int(np.argmax(recalls >= target_recall))
            return BinaryCodeIndex(
                centre,
                projection,
                substring_bits,
                last_table + 1,
                radius,
                float(recalls[last_table]),
            )
    return unfiltered_index


def fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation that moves centered points close to the vertices of the binary hypercube.

    Alternates between assigning the nearest vertices and solving the orthogonal Procrustes problem.
    """
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(_NUM_ITERATIONS):
        vertices = np.where(points @ rotation > 0, 1.0, -1.0)
        u, _, vh = np.linalg.svd(points.T @ vertices)
        rotation = u @ vh
    return rotation


def _fit_rotations(
    points: np.ndarray, num_bits: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit enough rotations to cover ``num_bits``; each yields one bit per principal component."""
    dimensions = points.shape[1]
    # The rotation is underdetermined with fewer points than dimensions, so pad with random vectors.
    padding = rng.standard_normal((max(4 * dimensions - len(points), 0), dimensions))
    points = np.concatenate([points, padding / math.sqrt(dimensions)])
    components = np.linalg.eigh(points.T @ points)[1][:, -num_bits:]
    projected = points @ components
    num_rotations = math.ceil(num_bits / components.shape[1])
    return np.hstack(
        [components @ fit_rotation(projected, rng) for _ in range(num_rotations)]
    )


def _sample_pairs_at_cosine(
    cosine: float, unit_vectors: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with synthetic neighbors at ``cosine``, each toward another sample."""
    anchors, directions = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, _NUM_PROBES))
    ]
    directions = directions + 1e-3 * rng.standard_normal(directions.shape)
    orthogonal = (
        directions - (directions * anchors).sum(axis=1, keepdims=True) * anchors
    )
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-300)
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _split_codes(codes: np.ndarray, substring_bits: int, num_tables: int) -> np.ndarray:
    return codes[:, : substring_bits * num_tables].reshape(
        len(codes), num_tables, substring_bits
    )
