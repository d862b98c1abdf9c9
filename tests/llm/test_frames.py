"""Test the utilities shared by all corpus operators."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airtide.llm.components import connected_components
from airtide.llm.frames import bounded_sample, salted_left_join, with_group_aggregates
from airtide.llm.texts import WordCache, Words, folded_words, slice_by_size
from airtide.sources.tables import create_literal_table
from tests.llm import plain


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \t\n\x00\x1cé", max_size=40), min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = Words.of(pa.array([b"skipped", *map(str.encode, texts)])[1:])
    expected = [word for text in texts for word in plain.words(text)]
    assert np.diff(actual.offsets).tolist() == [
        len(plain.words(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


def test_normalization_ignores_case_punctuation_and_whitespace():
    texts = pa.array([text.encode() for text in ("  Él,\tDIJO!! 2x", "", "?!", "Жук")])
    normalized = folded_words(texts).cast(pa.list_(pa.string())).to_pylist()
    assert normalized == [["él ", "dijo ", "2x "], [], [], ["жук "]]


def test_slices_respect_size_limit_without_splitting_oversized_items():
    assert list(slice_by_size(np.array([2, 2, 9, 0, 1, 3, 1]), 4)) == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_cache_reuses_recent_keys_and_evicts_old_keys():
    cache_misses = []
    cache = WordCache(
        lambda keys: cache_misses.extend(keys.to_pylist()) or pc.utf8_upper(keys),
        capacity=3,
    )
    for batch in ("abab", "bcd", "dcb", "a"):
        assert "".join(cache(pa.array(list(batch))).to_pylist()) == batch.upper()
    assert cache_misses == list("abcda")


def test_group_aggregates_spread_skewed_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(9_000).withColumn("key", F.expr("if(id < 6000, 0, id)"))
    aggregated_df = with_group_aggregates(
        skewed_df, ["key"], [F.count("*").alias("n")], ["id"], F.col("n") > 1
    )
    partition_counts = (
        aggregated_df.groupBy(F.spark_partition_id(), "n").count().collect()
    )
    assert (
        {row.n for row in partition_counts}
        == {sum(row["count"] for row in partition_counts)}
        == {6_000}
    )
    assert max(row["count"] for row in partition_counts) < 1_500


def test_salted_join_matches_left_join(spark):
    left_df = create_literal_table(
        spark, [(i, [1, 1, 2, None][i % 4]) for i in range(200)], "id int, k int"
    )
    lookup_df = create_literal_table(
        spark, [(1, "one"), (3, "three")], "k int, name string"
    )
    expected = plain.result(left_df.join(lookup_df, "k", "left"))
    assert plain.result(salted_left_join(left_df, lookup_df, ["k"], ["id"])) == expected


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        plain.result(bounded_sample(spark.range(0, 5_000, 1, n), 40)) for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_components_match_union_find(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    rng = random.Random(3)
    path = rng.sample(range(100, 112), 12)
    edges = [*zip(path, path[1:]), *((-5, leaf) for leaf in range(-30, 0))]
    edges += [(rng.randrange(60), rng.randrange(60)) for _ in range(30)]
    edges_df = create_literal_table(
        spark, [*edges, edges[0], (7, None)], "a long, b long"
    )
    roots = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = plain.sort_rows(pair for pair in roots.items() if pair[0] != pair[1])
    assert plain.result(connected_components(edges_df)) == expected
