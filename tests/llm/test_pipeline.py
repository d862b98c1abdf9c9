"""Test the five-stage pipeline end to end on the sample tables with injected test cases."""

import shutil
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airtide.sources.tables import create_literal_table
from tests.llm import plain

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline(spark, source_dir, work_dir, docs):
    for name in ("labels.parquet", "benchmark.parquet"):
        shutil.copyfile(f"{source_dir}/{name}", work_dir / name)
    docs.write.parquet(str(work_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(work_dir), str(work_dir / "out"))
    return [
        spark.read.parquet(str(work_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]


@pytest.fixture(scope="module")
def stages(spark, medium_tables, tmp_path_factory):
    def make_numeric_text(seed, count):
        return " ".join(plain.generate_words(seed, count, "0123456789"))

    benchmark_item = plain.read_rows(medium_tables, "benchmark", "text")[0][0]
    original = make_numeric_text(1, 300)
    passage = make_numeric_text(2, 60)
    # The insults are synthetic, built from words that the sample labels mark as toxic.
    injected_texts = {
        -1: f"{make_numeric_text(3, 60)} idiot, moron, worthless loser",
        -10: original,
        -9: original,
        -8: f"{original} 1 2",
        -21: f"{make_numeric_text(4, 90)} {passage}",
        -20: f"11\n22 {passage} {make_numeric_text(5, 90)}",
        -30: f"{make_numeric_text(6, 50)} {benchmark_item.upper()}",
        -40: None,
        -41: "",
        -42: make_numeric_text(7, 100_000),
        None: original,
    }
    rows = [
        (i, text, None, None, text and len(text) or None)
        for i, text in injected_texts.items()
    ]
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet")
    docs = docs.union(create_literal_table(spark, rows + rows[4:5], DOCUMENT_SCHEMA))
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("score", "row", "rest", "n_removed")}
    )
    return [
        docs,
        *run_pipeline(spark, medium_tables, tmp_path_factory.mktemp("corpus"), docs),
    ]


def test_each_stage_removes_expected_injected_rows(stages):
    ids = [
        [row.doc_id for row in s.filter("nvl(doc_id, -1) < 0").collect()]
        for s in stages
    ]
    removed = [set(before) - set(after) for before, after in pairwise(ids)]
    assert removed == [{-1}, {-9, -8}, set(), {-30}, set()]
    assert ids[1].count(-21) == 2 and ids[2].count(-21) == 1


def test_filters_preserve_schema_and_modify_only_repeated_passages(stages):
    assert all(stage.dtypes == stages[0].dtypes for stage in stages[1:-1])
    (changed,) = stages[-2].subtract(stages[0]).filter("doc_id < 0").collect()
    assert (changed.doc_id, changed.n_chars) == (-20, len(changed.text))
    assert changed.text.startswith("11\n22 ") and len(changed.text.split()) == 92
    assert stages[-1].count() == stages[-2].count() > 0.6 * stages[0].count()


def test_null_and_empty_texts_produce_no_tokens(stages):
    assert plain.result(stages[-1].filter("n_tokens = 0").select("doc_id")) == [
        (-40,),
        (-41,),
    ]


def test_empty_input_produces_empty_output(spark, medium_tables, tmp_path):
    outputs = run_pipeline(
        spark, medium_tables, tmp_path, create_literal_table(spark, [], DOCUMENT_SCHEMA)
    )
    assert [output.count() for output in outputs] == [0] * 5
