"""Test the q-gram filter against a brute-force alignment of every passage with every text."""

import random

import pytest
from pyspark.sql import functions as F

from airtide.llm import contamination, queries
from airtide.llm.contamination import (
    ContaminationSpec,
    drop_contaminated,
    mark_contamination,
)
from airtide.sources.tables import create_literal_table
from tests.llm import plain


def make_benchmark_df(spark, rows):
    return create_literal_table(spark, rows, "item_id long, text string")


def reference_alignments(text, items, spec):
    for item_id, item in items:
        starts = range(max(len(item) - spec.passage_chars, 0) + 1)
        passages = [item[start : start + spec.passage_chars] for start in starts]
        max_edits = len(passages[0]) * spec.edit_percent // 100
        edits = [
            distance
            for p in passages
            if (distance := plain.substring_edit_distance(p, f"{text} ")) <= max_edits
        ]
        if edits and len(item) >= spec.least_chars:
            yield {"item_id": item_id, "n_passages": len(edits), "edits": min(edits)}


@pytest.mark.parametrize("edit_percent", [10, 20])
def test_filter_finds_all_matches_within_max_edit_distance(
    spark, monkeypatch, edit_percent
):
    monkeypatch.setattr(contamination, "_HITS_AT_ONCE", 200)
    rng = random.Random(edit_percent)

    def random_text(length_limit):
        return "".join(rng.choices("abcя", k=rng.randrange(length_limit)))

    def apply_random_edits(text):
        for _ in range(rng.randrange(3 * edit_percent)):
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + random_text(2) + text[pos + rng.randrange(2) :]
        return text

    items = [(i, random_text(60) + "ab" * 3) for i in range(10)]
    rows = [
        (
            i,
            random_text(12)
            + apply_random_edits(rng.choice(items)[1])
            + random_text(12),
        )
        for i in range(70)
    ]
    spec = ContaminationSpec(30, edit_percent, least_chars=10, shard_bytes=300)
    actual_df = mark_contamination(
        plain.make_documents_df(spark, rows), make_benchmark_df(spark, items), spec
    )
    expected = [
        (i, text, list(reference_alignments(text, items, spec))) for i, text in rows
    ]
    assert plain.result(actual_df) == plain.sort_rows(expected)
    assert 10 < sum(bool(matches) for *_, matches in expected) < 70


def test_quote_detection_is_independent_of_offset(spark):
    item = "".join(plain.generate_words(1, 50))
    rows, expected = [], []
    # The quotes are synthetic, and some are deliberately corrupted with digits.
    for start in range(len(item) - 99):
        quote = item[start : start + 100]
        edited = "".join(
            "0" if pos % 10 == 5 else char for pos, char in enumerate(quote)
        )
        cases = {quote: [0], edited: [10], quote[:90]: [10], quote[:89]: []}
        cases[f"{edited[:50]}0{edited[51:]}"] = []
        for text, edits in cases.items():
            expected.append((len(rows), edits))
            rows.append((len(rows), f"12 {text} 34"))
    docs = plain.make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(spark, [(1, item)])
    actual_df = mark_contamination(docs, benchmark_df).select("doc_id", "matches.edits")
    assert plain.result(actual_df) == plain.sort_rows(expected)
    clean_df = drop_contaminated(docs, benchmark_df).select("doc_id")
    assert plain.result(clean_df) == plain.sort_rows(
        (i,) for i, edits in expected if not edits
    )


def test_flags_sample_documents_with_verbatim_benchmark_items(spark, medium_tables):
    items = [
        text.lower() for (text,) in plain.read_rows(medium_tables, "benchmark", "text")
    ]
    rows = plain.read_rows(medium_tables, "documents", "doc_id", "text")
    verbatim_ids = {
        i for i, text in rows if any(item in text.lower() for item in items)
    }
    actual = queries.benchmark_overlap(spark, medium_tables).collect()
    flagged_ids = {row.doc_id for row in actual if row.contaminated}
    assert len(actual) == len(rows)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = plain.generate_text(1, 40)
    benchmark_df = make_benchmark_df(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "x")]
    )
    clean = [*enumerate(plain.EDGE_CASE_TEXTS), (20, item[:70]), (21, item[70:140])]
    contaminated = [(30, item.upper().replace(" ", ",\n ")), (None, item[40:200])]
    contaminated += [(31, f"{plain.generate_text(2, 200_000)} {item}")] * 2
    docs = plain.make_documents_df(spark, clean + contaminated).withColumns(
        {"matches": F.lit(1), "row": F.lit(2)}
    )
    actual_df = mark_contamination(docs, benchmark_df).select(
        "doc_id", "matches.item_id"
    )
    expected = [(i, []) for i, _ in clean] + [(i, [None, 1]) for i, _ in contaminated]
    assert plain.result(actual_df) == plain.sort_rows(expected)
    retained_rows = plain.result(drop_contaminated(docs, benchmark_df))
    assert retained_rows == plain.sort_rows((*row, 1, 2) for row in clean)
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == len(expected)
    assert drop_contaminated(docs.limit(0), benchmark_df).count() == 0
