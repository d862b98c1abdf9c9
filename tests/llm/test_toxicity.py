"""Tests for compression-distance toxicity scoring, including accuracy on held-out documents."""

import random

import pytest
from pyspark.sql import functions as F

from airtide.llm import queries
from airtide.llm.toxicity import ToxicitySpec, drop_toxic, fit_toxicity, score_toxicity
from airtide.sources.tables import create_literal_table
from tests.llm import plain

# Nonsense words used as placeholders for abusive language.
TOXIC_WORDS = ["grobnark", "zlumpish", "vorquat", "snarfle"]
VOCABULARY = plain.generate_words(1, 400)


def generate_text(seed, clean_word_count, toxic_word_count):
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=clean_word_count) + rng.choices(
        TOXIC_WORDS, k=toxic_word_count
    )
    return " ".join(rng.sample(words, len(words)))


def labels(spark, rows):
    return create_literal_table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, generate_text(i, 100, 3 * (i % 4 == 0))) for i in range(300)]
    rows += [rows[0], (None, "no id"), (300, None), (301, "")]
    label_rows = [(i, int(i % 4 == 0)) for i in range(302)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    spec = ToxicitySpec(training_documents=150)
    return fit_toxicity(
        plain.make_documents_df(spark, rows), labels(spark, label_rows), spec
    )[0]


def test_held_out_recall_and_precision_exceed_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(plain.read_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    label_pairs = [
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    true_positives = label_pairs.count((1, 1))
    assert true_positives / (true_positives + label_pairs.count((1, 0))) > 0.8
    assert true_positives / (true_positives + label_pairs.count((0, 1))) > 0.9


def test_toxic_dictionary_contains_only_toxic_words(model):
    assert sorted(model.toxic.decode().split()) == sorted(TOXIC_WORDS)
    assert set(VOCABULARY) <= set(model.ordinary.decode().split())


def test_detects_toxic_passage_at_end_of_long_document(spark, model):
    long_text = generate_text(1_000, 400_000, 0)
    rows = [(1, long_text), (2, f"{long_text} {generate_text(1_001, 100, 8).upper()}!")]
    scored_df = score_toxicity(plain.make_documents_df(spark, rows), model)
    assert plain.result(scored_df.select("doc_id", "predicted")) == [(1, 0), (2, 1)]


def test_edge_case_rows_are_scored_and_retained_unless_toxic(spark, model):
    clean_rows = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        (None, generate_text(1_002, 80, 0)),
        (3, "x"),
    ]
    docs_df = plain.make_documents_df(
        spark, [*clean_rows, (None, generate_text(1_003, 80, 3))]
    )
    docs_df = docs_df.withColumns({"score": F.lit("mine"), "row": F.lit(2)})
    assert (
        score_toxicity(docs_df, model).filter("score BETWEEN 0 AND 1").count()
        == len(clean_rows) + 1
    )
    retained_rows = plain.result(drop_toxic(docs_df, model))
    assert retained_rows == plain.sort_rows((*row, "mine", 2) for row in clean_rows)
    assert drop_toxic(docs_df.limit(0), model).count() == 0


def test_predicts_non_toxic_when_fitted_without_labels(spark):
    _, scored_df = fit_toxicity(
        plain.make_documents_df(spark, [(1, "some text")]), labels(spark, [])
    )
    assert plain.result(scored_df) == [(1, pytest.approx(0.01), 0)]
