"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtide.llm import queries
from airtide.llm.embeddings import EmbeddingSpec, find_near_duplicate_vectors
from airtide.llm.itq import fit_index, fit_rotation
from airtide.sources.tables import create_literal_table
from tests.llm import plain


def make_embeddings_df(spark, rows):
    return create_literal_table(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_duplicate_groups(vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = plain.find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return plain.sort_rows(
        (i, int(adjacency[i].sum()), root, root == i) for i, root in roots.items()
    )


def test_sample_vectors_match_brute_force(spark, small_tables):
    rows = sorted(plain.read_rows(small_tables, "embeddings", "vec_id", "embedding"))
    vectors = np.array([vector for _, vector in rows])
    assert plain.result(
        queries.embedding_duplicates(spark, small_tables)
    ) == brute_force_duplicate_groups(vectors)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    anchors = l2_normalize(rng.standard_normal((2_000, 64)))
    orthogonal = rng.standard_normal((2_000, 64))
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    )
    cosines = np.repeat([0.901, 0.899], 1_000)[:, None]
    vectors = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    actual_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    duplicates = plain.result(
        actual_df.filter("NOT kept").select("vec_id", "component_id", "n_links")
    )
    assert set(duplicates) <= {(i + 2_000, i, 1) for i in range(1_000)}
    assert len(duplicates) >= 950


def test_blockwise_link_counts_are_exact_for_large_cluster(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((150, 32))
    neighbours = centres[[0] * 120 + [1] * 9 + [2] * 2] + 0.08 * rng.standard_normal(
        (131, 32)
    )
    vectors = rng.permutation(
        np.vstack([centres, neighbours, neighbours[[0] * 40], 3 * centres[5:8]])
    )
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    actual_df = find_near_duplicate_vectors(
        df, EmbeddingSpec(block_vectors=16, training_vectors=200)
    )
    assert plain.result(actual_df) == brute_force_duplicate_groups(vectors)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[(20, [1.0, 0.0])] * 2,
        (20, None),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (21, [1e300, 1e299]),
        (22, [1e-300, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [-1.0, 0.0]),
    ]
    df = make_embeddings_df(spark, rows).withColumns(
        {"vector": F.lit(1), "kept": F.lit(2)}
    )
    expected = [(i, 0, i, True) for i in [*range(12), 23, 24]]
    expected += [(i, 2, 20, i == 20) for i in (20, 21, 22)]
    assert plain.result(find_near_duplicate_vectors(df)) == plain.sort_rows(expected)
    assert find_near_duplicate_vectors(df.limit(0)).count() == 0


def test_fitted_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(3)
    vectors = l2_normalize(rng.standard_normal((2_000, 16)) * np.geomspace(4, 0.5, 16))
    rotation = fit_rotation(vectors, rng)
    baseline_rotation = np.linalg.qr(vectors[:16])[0]
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert (
        np.abs(vectors @ rotation).sum()
        > 1.02 * np.abs(vectors @ baseline_rotation).sum()
    )
    assert (vectors @ rotation > 0).mean(axis=0) == pytest.approx(0.5, abs=0.05)


def test_index_maintains_recall_as_table_grows():
    sample = l2_normalize(np.random.default_rng(4).standard_normal((1_000, 64)) + 0.3)
    small_index, large_index = (
        fit_index(sample, n_rows, 0.9, 0.95, seed=1) for n_rows in (10**3, 10**6)
    )
    assert small_index.substring_bits < large_index.substring_bits
    assert min(small_index.recall, large_index.recall) >= 0.95
