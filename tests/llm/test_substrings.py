"""Tests for substring deduplication (relative Lempel-Ziv) against a brute-force reference."""

import hashlib
import random

import pytest

from airtide.llm import queries
from airtide.llm.substrings import (
    SubstringDedupSpec,
    find_duplicate_spans,
    factorize,
    remove_duplicate_spans,
)
from airtide.sources.tables import create_literal_table
from tests.llm import plain


def test_repeated_passages_match_reference_on_sample_documents(spark, medium_tables):
    rows = plain.read_rows(medium_tables, "documents", "doc_id", "text")
    expected = plain.sort_rows(
        (doc_id, n_words, n_removed, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, n_words, n_removed in plain.remove_repeated_spans(rows, 50)
    )
    assert plain.result(queries.repeated_passages(spark, medium_tables)) == expected


@pytest.mark.parametrize(
    "spec", [SubstringDedupSpec(12, 4, 7), SubstringDedupSpec(9, 9, 64)]
)
def test_removes_duplicates_across_boundaries_with_two_word_vocabulary(spark, spec):
    rng = random.Random(spec.window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(60)]
    texts += ["a " * 200, "a " * 90, "a b " * 50, *plain.EDGE_CASE_TEXTS]
    rows = [(rng.randrange(-20, 60), text) for text in texts]
    rows += rows[:5]
    deduped_df = remove_duplicate_spans(
        plain.make_documents_df(spark, rows), spec, keep_spacing=False
    )
    assert plain.result(deduped_df) == plain.remove_repeated_spans(rows, spec.window)


def test_factorize_extends_match_in_both_directions_and_reports_boundary_windows():
    block = {
        "source_id": 1,
        "block_start": 0,
        "seeds": [[3, 2]],
        "words": b"a b c d e f",
    }
    factorization = factorize(
        b"x a b c d e y".split(), [block], SubstringDedupSpec(window=4, seed=1)
    )
    assert factorization[0] == (1, 6, 1, None)
    assert [row[:3] for row in factorization[1:]] == [(0, 4, None), (3, 7, None)]


def test_duplicate_spans_require_fifty_word_match_in_earlier_document(spark):
    shared_words = plain.generate_words(1, 50)
    long_text = plain.generate_text(2, 100_000)
    passage = " ".join(shared_words)
    short_passage = " ".join(shared_words[:49])
    rows = [
        (1, f"{passage} and {passage}"),
        (2, f"{short_passage} x"),
        (3, f"x y {passage} z"),
    ]
    rows += [(4, long_text), (5, f"x {long_text}"), (None, passage)]
    spans_df = find_duplicate_spans(plain.make_documents_df(spark, rows)).drop(
        "text_key"
    )
    assert plain.result(spans_df) == [(3, 2, 52, 1), (5, 1, 100_001, 4)]


def test_preserves_whitespace_nulls_and_extra_columns(spark):
    rows = [
        (1, " a b\nc "),
        (2, "x\n\ny a  b c\tz\nw"),
        (3, None),
        (None, "a b c"),
        (4, "a b c"),
    ]
    schema = "doc_id long, text string, spans int, row int, n_words string"
    docs_df = create_literal_table(
        spark, [(*row, 7, None, "old") for row in rows], schema
    )
    deduped_df = remove_duplicate_spans(docs_df, SubstringDedupSpec(3, 2))
    assert deduped_df.columns == [*docs_df.columns, "n_removed"]
    assert plain.result(deduped_df) == [
        (1, " a b\nc ", 7, None, 3, 0),
        (2, "x\n\ny z\nw", 7, None, 7, 3),
        (3, None, 7, None, 0, 0),
        (4, "", 7, None, 3, 3),
        (None, "a b c", 7, None, 3, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(plain.make_documents_df(spark, [])).count() == 0
