"""Detect license notices in documents using diagonal voting. All processing runs in the JVM.

Document word trigrams are hashed and joined to their positions in the templates. Each hit votes
for its *diagonal*, the document position minus the template position, which is the same for all
hits in a verbatim copy. Inserted or deleted words shift the rest of a copy by at most the edit
budget, so votes are summed across diagonals within that distance of each other. Diagonals with
enough votes are then verified by word-level edit distance, and the best match becomes the span.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtide.sources.tables import create_literal_table

NGRAM_WORDS = 3
MAX_TEMPLATE_WORDS = 500
MAX_TOTAL_WORDS = 200_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_FIRST_SYMBOL_CODE_POINT = 0x4E00


@dataclass(frozen=True)
class LicenseTemplate:
    """Notice text that identifies a license. An ``exact`` template must match word for word."""

    label: str
    text: str
    exact: bool = False

    @property
    def words(self) -> list[str]:
        """The template's words, tokenized the same way as documents in ``scan_licenses``."""
        lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        return re.findall(_WORD_PATTERN, self.text.translate(lowercase_table))


# Phrases that explicitly name a license.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the mit license", exact=True),
    LicenseTemplate("apache-2", "apache license version 2", exact=True),
    LicenseTemplate("cc-by-nc", "cc by nc", exact=True),
)

# Standard notices and opening sentences of common public licenses.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("gpl", "GNU General Public License", exact=True),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", exact=True),
    LicenseTemplate("agpl", "GNU Affero General Public License", exact=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True
    ),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", exact=True),
    LicenseTemplate("cc0", "CC0 1.0 Universal", exact=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", exact=True),
)


def scan_licenses(
    docs_df: DataFrame,
    base: Sequence[LicenseTemplate] = BASE_PHRASES,
    notices: Sequence[LicenseTemplate] = NOTICE_TEMPLATES,
    edit_percent: int = 20,
) -> DataFrame:
    """Summarize the license notices found anywhere in each document's ``text``.

    ASCII letters are lowercased, and non-alphanumeric ASCII characters separate words.
    A non-exact template allows word edits up to ``edit_percent`` of its length. A span's similarity
    is ``1 - edits / template word count``. The result has one row per document, with:

    - ``doc_id`` and ``n_words``;
    - ``n_base``, the number of spans matching ``base`` templates, plus ``first_word`` and
      ``last_word``, their minimum and maximum zero-based start positions (null if there are none);
    - ``base_labels`` for those spans and ``labels`` for all, each distinct, sorted and comma-joined;
    - ``score``, the highest similarity or 0, and all ``spans`` in document order.

    Overlapping spans are all counted. Null or empty text has no words and no labels. Rows are
    deduplicated by id and text, and a null id is treated like any other id. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    templates_df = _build_template_table(
        docs_df.sparkSession, base, notices, edit_percent
    )
    spans_df = _verify_matches(
        _merge_adjacent_diagonals(
            _count_diagonal_votes(_find_ngram_hits(docs_df, templates_df))
        ),
        templates_df,
    )
    is_match = F.col("edits") <= F.col("budget")
    is_base_match = is_match & F.col("is_base")

    def collect_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ","
        )

    similarity = 1 - F.col("edits") / F.size("wording")
    span = F.struct("first_word", "end_word", "label", similarity.alias("similarity"))
    summary_df = spans_df.groupBy("doc_id", "text_key", "n_words").agg(
        F.count_if(is_base_match).alias("n_base"),
        F.min(F.when(is_base_match, F.col("first_word")))
        .cast("long")
        .alias("first_word"),
        F.max(F.when(is_base_match, F.col("first_word")))
        .cast("long")
        .alias("last_word"),
        collect_labels(is_base_match).alias("base_labels"),
        collect_labels(is_match).alias("labels"),
        F.max(F.when(is_match, similarity).otherwise(0.0)).alias("score"),
        F.sort_array(F.collect_list(F.when(is_match, span))).alias("spans"),
    )
    return summary_df.drop("text_key")


def _build_template_table(
    spark: SparkSession,
    base: Sequence[LicenseTemplate],
    notices: Sequence[LicenseTemplate],
    edit_percent: int,
) -> DataFrame:
    """Build the template DataFrame, enforcing size limits so that it can be broadcast."""
    rows = []
    for template_id, template in enumerate([*base, *notices]):
        words = template.words
        if not NGRAM_WORDS <= len(words) <= MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"a template has {NGRAM_WORDS} to {MAX_TEMPLATE_WORDS} words"
            )
        edit_budget = 0 if template.exact else len(words) * edit_percent // 100
        rows.append(
            (words, template_id, template.label, edit_budget, template_id < len(base))
        )
    if sum(len(words) for words, *_ in rows) > MAX_TOTAL_WORDS:
        raise ValueError(f"scan for at most {MAX_TOTAL_WORDS} template words at a time")
    schema = (
        "wording array<string>, template int, label string, budget int, is_base boolean"
    )
    return create_literal_table(spark, rows, schema)


def _ngram_hash(words_col: str, position_col: str) -> Column:
    return F.xxhash64(
        *(
            F.get(words_col, F.col(position_col) + offset)
            for offset in range(NGRAM_WORDS)
        )
    )


def _find_ngram_hits(docs_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return template n-gram hits, plus a row for each document's start so none is dropped.

    Each hit includes only the context words its template could cover, to avoid shuffling full text.
    """
    template_positions_df = templates_df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.size("wording") - NGRAM_WORDS))
    )
    template_ngrams_df = template_positions_df.select(
        _ngram_hash("wording", "place").alias("gram"),
        "template",
        "place",
        F.col("budget").alias("tolerance"),
        (F.size("wording") + F.col("budget") - F.col("place")).alias("reach"),
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lowercase_text = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    tokenized_df = docs_df.select(
        "doc_id",
        F.xxhash64(text).alias("text_key"),
        F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    exploded_df = tokenized_df.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    hits_df = exploded_df.withColumn("gram", _ngram_hash("words", "position"))
    hits_df = hits_df.join(F.broadcast(template_ngrams_df), "gram", "left")
    num_preceding = F.least("position", F.col("place") + F.col("tolerance"))
    return hits_df.filter("template IS NOT NULL OR coalesce(position, 0) = 0").select(
        "doc_id",
        "text_key",
        F.size("words").cast("long").alias("n_words"),
        "template",
        "tolerance",
        "position",
        (F.col("position") - F.col("place")).alias("diagonal"),
        F.slice("words", F.col("position") - num_preceding + 1, num_preceding).alias(
            "preceding"
        ),
        F.slice("words", F.col("position") + 1, F.col("reach")).alias("following"),
    )


def _count_diagonal_votes(hits_df: DataFrame) -> DataFrame:
    """Return the vote count and first hit for each diagonal."""
    keys = ["doc_id", "text_key", "n_words", "template", "tolerance", "diagonal"]
    return hits_df.groupBy(*keys).agg(
        F.count("*").alias("votes"),
        F.min(F.struct("position", "preceding", "following")).alias("opening"),
    )


def _merge_adjacent_diagonals(diagonals_df: DataFrame) -> DataFrame:
    """Assign nearby diagonals the same ``run`` id and set ``votes`` to the run's total."""
    diagonal_window = Window.partitionBy("doc_id", "text_key", "template").orderBy(
        "diagonal"
    )
    is_new_run = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "tolerance"
    )
    # Repartition by document so these windows and both downstream aggregations share one shuffle.
    flagged_df = diagonals_df.repartition("doc_id", "text_key").withColumn(
        "is_apart", is_new_run
    )
    runs_df = flagged_df.withColumn("run", F.count_if("is_apart").over(diagonal_window))
    run_window = Window.partitionBy("doc_id", "text_key", "template", "run")
    return runs_df.withColumn("votes", F.sum("votes").over(run_window))


def _verify_matches(diagonals_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return each run's span with the fewest word ``edits``; null if the run has too few votes.

    A span is extended in both directions from a diagonal's first hit, since words next to an edit
    may have no hit. Each word is encoded as one character based on its first position in the
    template, so the Levenshtein distance between the strings equals the word-level edit distance.
    """

    def encode_words(words: Column) -> Column:
        word_ids = F.transform(words, lambda word: F.array_position("wording", word))
        hex_codes = F.transform(
            word_ids, lambda word_id: F.hex(word_id + _FIRST_SYMBOL_CODE_POINT)
        )
        return F.decode(F.unhex(F.array_join(hex_codes, "")), "UTF-16BE")

    def find_best_prefix(words: Column, template_words: Column) -> Column:
        def score_prefix(size: Column) -> Column:
            edits = F.levenshtein(
                encode_words(F.slice(words, 1, size)), encode_words(template_words)
            )
            return F.struct(edits.alias("edits"), size.alias("size"))

        min_size = F.least(
            F.greatest(F.size(template_words) - F.col("budget"), F.lit(0)),
            F.size(words),
        )
        return F.array_min(
            F.transform(F.sequence(min_size, F.size(words)), score_prefix)
        )

    doc_position = F.col("opening.position")
    template_position = doc_position - F.col("diagonal")
    head = F.slice("wording", 1, template_position)
    tail = F.slice("wording", template_position + 1, F.size("wording"))
    left_extension = find_best_prefix(F.reverse("opening.preceding"), F.reverse(head))
    right_extension = find_best_prefix(F.col("opening.following"), tail)
    # Each edit removes at most the votes of the n-grams that contain it.
    has_enough_votes = F.col("votes") >= F.size("wording") + 1 - NGRAM_WORDS * (
        F.col("budget") + 1
    )
    extended_df = diagonals_df.join(
        F.broadcast(templates_df), "template", "left"
    ).withColumns(
        {
            "before": F.when(has_enough_votes, left_extension),
            "after": F.when(has_enough_votes, right_extension),
        }
    )
    span = F.struct(
        (F.col("before.edits") + F.col("after.edits")).alias("edits"),
        (doc_position - F.col("before.size")).alias("first_word"),
        (doc_position + F.col("after.size")).alias("end_word"),
    )
    keys = ["doc_id", "text_key", "n_words", "run", *templates_df.columns]
    return (
        extended_df.groupBy(*keys)
        .agg(F.min(span).alias("span"))
        .select(*keys, "span.*")
    )
