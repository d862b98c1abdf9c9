"""Test license detection by diagonal voting against a brute-force phrase scan."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from airtide.llm import queries
from airtide.llm.licenses import (
    BASE_PHRASES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
    scan_licenses,
)
from tests.llm import plain

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def reference_license_scan(rows):
    for doc_id, text in rows:
        lower = (text or "").translate(plain.ASCII_LOWER)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        matches = [
            (start, label)
            for label, phrase in [
                (base.label, base.text.split()) for base in BASE_PHRASES
            ]
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = sorted(start for start, _ in matches) or [None]
        labels = ",".join(sorted({label for _, label in matches}))
        yield doc_id, len(words), len(matches), starts[0], starts[-1], labels


def test_sample_documents_are_scanned_without_python_udfs(spark, medium_tables):
    actual_df = queries.license_notices(spark, medium_tables)
    rows = plain.read_rows(medium_tables, "documents", "doc_id", "text")
    assert plain.result(actual_df.select(BASE_COLUMNS)) == plain.sort_rows(
        reference_license_scan(rows)
    )
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    assert plan.count("FileScan") == 1


def test_handles_edge_case_rows_and_adjacent_phrases(spark):
    texts = [
        *plain.EDGE_CASE_TEXTS,
        "CC-BY-NC cc by nc_cc by nc",
        "under the mit x the mit license",
    ]
    texts += [
        "cc by ncé",
        "under the MİT license",
        "(Apache License,\nVersion 2.0) cc by",
    ]
    texts += [f"{plain.generate_text(1, 100_000)} under the MIT license"]
    rows = [*enumerate(texts), (None, "cc by nc"), (10, "cc by nc")]
    docs = plain.make_documents_df(spark, [*rows, rows[10]])
    docs = docs.withColumns(
        {name: F.lit(1) for name in ("words", "labels", "gram", "position")}
    )
    assert plain.result(scan_licenses(docs).select(BASE_COLUMNS)) == plain.sort_rows(
        reference_license_scan(rows)
    )
    assert scan_licenses(docs.limit(0)).count() == 0


def test_detects_edited_notice_across_adjacent_diagonals(spark):
    words = next(notice.words for notice in NOTICE_TEMPLATES if notice.label == "bsd")
    edited = [*words[:6], "or", "other", *words[6:12], *words[13:]]
    reordered = [*words[10:], *words[:10]]
    texts = [["before", *edited, "after"], reordered, words[:12], [*words, *words]]
    actual_df = scan_licenses(
        plain.make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    rows = {row.doc_id: row for row in actual_df.collect()}
    assert [rows[i].labels for i in range(4)] == ["bsd", "", "", "bsd"]
    assert [rows[i].score for i in range(4)] == [1 - 3 / len(words), 0, 0, 1]
    assert [span[:2] for span in rows[0].spans] == [(1, 1 + len(edited))]
    assert [span.first_word for span in rows[3].spans] == [0, len(words)]


def test_tolerates_gap_up_to_max_edits_anywhere_in_notice(spark):
    notices = [notice for notice in NOTICE_TEMPLATES if not notice.exact]
    rows, expected = [], []
    for notice in notices:
        words = notice.words
        max_edits = len(notice.words) // 5
        # Synthetic cases: a partial prefix match before a notice, and notices with one gap each.
        texts = [[*words[:3], *["x"] * (max_edits - 3), *words[:-1]]]
        for gap, pos in product((max_edits, max_edits + 1), range(len(words))):
            texts.append([*words[:pos], *["x"] * gap, *words[pos:]])
            texts.append(["before", *words[:pos], *words[pos + gap :], "after"])
        for text in texts:
            edits = plain.substring_edit_distance(words, text)
            label_and_score = (
                (notice.label, 1 - edits / len(words))
                if edits <= max_edits
                else ("", 0.0)
            )
            expected.append((len(rows), *label_and_score))
            rows.append((len(rows), " ".join(text)))
    actual_df = scan_licenses(
        plain.make_documents_df(spark, rows), base=[], notices=notices
    )
    assert plain.result(
        actual_df.select("doc_id", "labels", "score")
    ) == plain.sort_rows(expected)


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="3 to"):
        scan_licenses(
            plain.make_documents_df(spark, []),
            notices=[LicenseTemplate("x", "two words")],
        )
