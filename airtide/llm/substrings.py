"""Exact substring deduplication across documents with relative Lempel-Ziv parsing.

Each document is factorized against the documents with smaller ids, which are split into
overlapping reference blocks. Every block is indexed, so a document is joined only with the blocks
that can yield a long factor:

1. **Index.** Winnowing selects an n-gram, the *seed*, from every window. Identical windows always
   select the same seed. Each seed maps to the block that contains its earliest occurrence.
2. **Parse.** From left to right, each seed not yet covered by a factor is extended against its
   block, word by word in both directions. Factors at least one window long are duplicate spans.
3. **Boundaries.** A window that crosses a factor boundary does not match at its seed's earliest
   occurrence, but may match at a later one. Only these windows are compared with each other,
   using a 128-bit digest of their words.

There are no false negatives. Two identical windows have the same seed, so either both match at its
earliest occurrence and the later one lies in a factor, or neither does and both reach step 3.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from itertools import compress, count
from operator import ne

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from airtide.llm.frames import (
    salted_left_join,
    checkpoint_and_cleanup,
    with_group_aggregates,
)
from airtide.llm.texts import (
    SLICE_BYTES,
    Words,
    to_list_array,
    map_texts,
    slice_by_size,
    to_utf8_bytes,
    find_word_bounds,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DOCUMENT_KEY = ["doc_id", "text_key"]
_BLOCK_KEY = ["source_id", "source_key", "block_start"]
_POSITION_MASK = np.uint64((1 << 32) - 1)
_PARSE_TYPE = pa.list_(
    pa.struct(
        {
            "first_word": pa.int32(),
            "end_word": pa.int32(),
            "source_id": pa.int64(),
            "digest": pa.binary(),
        }
    )
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
)


@dataclass(frozen=True)
class SubstringDedupSpec:
    """Substring deduplication parameters. A duplicate span has at least ``window`` words.

    ``seed`` and ``block`` are the seed and reference block lengths in words. They only affect
    performance.
    """

    window: int = 50
    seed: int = 20
    block: int = 256

    def __post_init__(self):
        if not 0 < self.seed <= self.window or self.block < 1:
            raise ValueError(
                "all sizes must be positive, and a seed must fit in a window"
            )

    @property
    def reach(self) -> int:
        """The maximum offset of a seed within a window, in words."""
        return self.window - self.seed


def find_duplicate_spans(
    docs: DataFrame, spec: SubstringDedupSpec = SubstringDedupSpec()
) -> DataFrame:
    """Return the maximal word spans covered by windows that also occur under a smaller ``doc_id``.

    ``text`` is split on ASCII whitespace and words are compared exactly. A span is the zero-based,
    half-open range from ``first_word`` to ``end_word``. ``source_id`` is an earlier document that
    shares a window with it. ``text_key`` distinguishes different texts with the same id.

    Duplicates within a document, or between rows with the same id, are ignored. Rows with a null
    id or fewer words than a window are excluded from matching. Other columns are ignored.
    """
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("text_key"), "text"
    )
    parsed = checkpoint_and_cleanup(
        _factorize_documents(
            texts, checkpoint_and_cleanup(_find_repeated_seeds(texts, spec)), spec
        )
    )
    boundary_windows = parsed.where("digest IS NOT NULL").drop("source_id")
    aggregates = [
        F.min("doc_id").cast("long").alias("source_id"),
        F.max("doc_id").alias("last_id"),
    ]
    shared_windows = with_group_aggregates(
        boundary_windows,
        ["digest"],
        aggregates,
        ["doc_id"],
        F.col("source_id") < F.col("last_id"),
    )
    duplicate_windows = shared_windows.where("source_id < doc_id").select(
        *parsed.columns
    )
    return checkpoint_and_cleanup(
        _merge_overlaps(parsed.where("digest IS NULL").union(duplicate_windows))
    )


def remove_duplicate_spans(
    docs: DataFrame,
    spec: SubstringDedupSpec = SubstringDedupSpec(),
    keep_spacing: bool = True,
) -> DataFrame:
    """Remove ``find_duplicate_spans`` matches from ``text`` and add ``n_words`` and ``n_removed``.

    Both counts refer to the input text. With ``keep_spacing``, texts without duplicate spans,
    including nulls, are unchanged, and the others preserve the whitespace between their remaining
    words. Without it, the remaining words of every text are joined with single spaces.

    No rows are dropped, and duplicate rows get the same result. Other columns pass through, but
    the two counts overwrite columns with the same names. Empty input returns an empty result.
    """

    def remove_from_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for rows in _iter_slices(batches):
            results = [
                _remove_spans(text, spans or [], keep_spacing) for text, spans in rows
            ]
            yield pa.array(results, _REMOVAL_RESULT_TYPE)

    sorted_spans = F.sort_array(
        F.collect_list(F.array("first_word", "end_word"))
    ).alias("spans")
    spans = find_duplicate_spans(docs, spec).groupBy(*_DOCUMENT_KEY).agg(sorted_spans)
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row")
    )
    remove_spans_udf = F.arrow_udf(
        remove_from_batches, from_arrow_type(_REMOVAL_RESULT_TYPE)
    ).asNondeterministic()
    rows = rows.join(spans, _DOCUMENT_KEY, "left").select(
        "row", remove_spans_udf(to_utf8_bytes("row.text"), "spans").alias("left")
    )
    row = F.col("row").withField(
        "text", F.coalesce(F.col("left.text").cast("string"), "row.text")
    )
    for name in ("n_words", "n_removed"):
        row = row.withField(name, F.col(f"left.{name}"))
    return rows.select(row.alias("row")).select("row.*")


def _find_repeated_seeds(texts: DataFrame, spec: SubstringDedupSpec) -> DataFrame:
    """Collect each repeated seed's position and earliest position, by document and source block."""
    winnowed = map_texts(
        lambda batch: winnow(batch, spec),
        "text",
        "struct<seed: array<long>, position: array<int>>",
    )
    seeds = checkpoint_and_cleanup(
        texts.select(*_DOCUMENT_KEY, winnowed.alias("seeds")).select(
            *_DOCUMENT_KEY, "seeds.*"
        )
    )
    seeds = seeds.select(*_DOCUMENT_KEY, F.inline(F.arrays_zip("seed", "position")))
    occurrence = F.struct(*_DOCUMENT_KEY, "position")
    aggregates = [
        F.min(occurrence).alias("earliest"),
        F.count("*").alias("occurrences"),
    ]
    repeated_seeds = with_group_aggregates(
        seeds, ["seed"], aggregates, ["doc_id", "position"], F.col("occurrences") > 1
    )
    repeated_seeds = repeated_seeds.where(occurrence != F.col("earliest")).select(
        *_DOCUMENT_KEY,
        F.col("earliest.doc_id").alias("source_id"),
        F.col("earliest.text_key").alias("source_key"),
        F.expr(f"earliest.position - earliest.position % {spec.block}").alias(
            "block_start"
        ),
        F.array("position", "earliest.position").alias("seed"),
    )
    return repeated_seeds.groupBy(*_DOCUMENT_KEY, *_BLOCK_KEY).agg(
        F.collect_set("seed").alias("seeds")
    )


def _build_reference_blocks(
    texts: DataFrame, seeds: DataFrame, spec: SubstringDedupSpec
) -> DataFrame:
    """Return the words of each block a later document references, extended to fit whole windows."""

    def extract_block_words(block_start: Column) -> Column:
        slice_start = F.greatest(block_start - spec.reach, F.lit(0))
        words = F.slice(
            "words",
            slice_start + 1,
            block_start + spec.block + spec.window - 1 - slice_start,
        )
        return F.array_join(words, " ").cast("binary")

    # Use the same join keys as the parse step so that both reuse one shuffle of the texts.
    block_starts = (
        seeds.where("source_id < doc_id")
        .select(*_BLOCK_KEY)
        .toDF(*_DOCUMENT_KEY, "block_start")
    )
    block_starts = block_starts.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set("block_start").alias("starts")
    )
    sources = texts.join(block_starts, _DOCUMENT_KEY).dropDuplicates(_DOCUMENT_KEY)
    words = F.regexp_extract_all(F.make_valid_utf8("text"), F.lit(_WORD_PATTERN), 0)
    blocks = sources.withColumn("words", words).withColumn("start", F.explode("starts"))
    return blocks.select(
        *_DOCUMENT_KEY, "start", extract_block_words(F.col("start"))
    ).toDF(*_BLOCK_KEY, "words")


def _factorize_documents(
    texts: DataFrame, seeds: DataFrame, spec: SubstringDedupSpec
) -> DataFrame:
    """Return each document's long factors and the digests of its boundary windows."""

    def factorize_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for rows in _iter_slices(batches):
            yield pa.array(
                [factorize(text.split(), blocks, spec) for text, blocks in rows],
                _PARSE_TYPE,
            )

    seeds_with_blocks = salted_left_join(
        seeds, _build_reference_blocks(texts, seeds, spec), _BLOCK_KEY, ["doc_id"]
    )
    reference_words = F.when(
        F.col("source_id") < F.col("doc_id"), F.col("words")
    ).alias("words")
    block = F.struct("source_id", "block_start", "seeds", reference_words)
    references = seeds_with_blocks.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_list(block).alias("blocks")
    )
    factorize_udf = F.arrow_udf(
        factorize_batches, from_arrow_type(_PARSE_TYPE)
    ).asNondeterministic()
    targets = texts.join(references, _DOCUMENT_KEY)
    targets = targets.select(
        *_DOCUMENT_KEY, factorize_udf(to_utf8_bytes("text"), "blocks").alias("parse")
    )
    return targets.select(*_DOCUMENT_KEY, F.inline("parse"))


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    span_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = spans.withColumn("is_apart", F.col("first_word") > prev_max_end)
    runs = with_gap_flags.withColumn("run", F.count_if("is_apart").over(span_window))
    merged = runs.groupBy(*_DOCUMENT_KEY, "run").agg(
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
        F.min("source_id").alias("source_id"),
    )
    return merged.drop("run")


def winnow(texts: pa.Array, spec: SubstringDedupSpec) -> pa.Array:
    """Return each text's seeds: the leftmost n-gram with the minimum hash in each window."""
    words = Words.of(texts)
    hashes = words.gram_hashes(spec.seed)
    rolling_min = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width <= spec.reach:
        step = min(width, spec.reach + 1 - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    seed_indices = (rolling_min[words.gram_starts(spec.window)] & _POSITION_MASK).view(
        np.int64
    )
    seed_indices = seed_indices[np.diff(seed_indices, prepend=-1) > 0]
    offsets = np.searchsorted(seed_indices, words.offsets)
    positions = seed_indices - np.repeat(words.offsets[:-1], np.diff(offsets))
    columns = [hashes[seed_indices].view(np.int64), positions.astype(np.int32)]
    return pa.StructArray.from_arrays(
        [to_list_array(offsets, c) for c in columns], ["seed", "position"]
    )


def factorize(
    words: list[bytes], blocks: list[dict], spec: SubstringDedupSpec
) -> list[tuple]:
    """Greedily factorize words against reference blocks.

    Return ``(start, end, source_id, None)`` for each factor at least one window long, and
    ``(start, end, None, digest)`` for each window with a repeated seed that lies in no such factor.
    """
    references = [(block["words"] or b"").split() for block in blocks]
    seeds = sorted(
        (
            position,
            block_index,
            source_position - max(block["block_start"] - spec.reach, 0),
        )
        for block_index, block in enumerate(blocks)
        for position, source_position in block["seeds"]
    )
    is_seeded, is_factored = np.zeros((2, len(words) - spec.window + 1), bool)
    factors, last_diagonal, end = [], None, 0
    for position, block_index, ref_offset in seeds:
        window_starts = slice(max(position - spec.reach, 0), position + 1)
        is_seeded[window_starts] = True
        diagonal = (block_index, position - ref_offset)
        if (diagonal == last_diagonal and position < end) or is_factored[
            window_starts
        ].all():
            continue
        reference = references[block_index]
        last_diagonal = diagonal
        left_context = words[max(position - ref_offset, 0) : position]
        start = position - _common_prefix_length(
            left_context[::-1], reference[:ref_offset][::-1]
        )
        right_context = words[position : position + len(reference)]
        end = position + _common_prefix_length(right_context, reference[ref_offset:])
        if end - start >= spec.window:
            is_factored[start : end - spec.window + 1] = True
            factors.append((start, end, blocks[block_index]["source_id"], None))
    runs_by_digest = {}
    for start in np.flatnonzero(is_seeded & ~is_factored).tolist():
        window = b" ".join(words[start : start + spec.window])
        digest = blake2b(window, digest_size=16).digest()
        # Merge overlapping occurrences of a window (e.g. one repeated word): all match or none do.
        runs = runs_by_digest.setdefault(digest, [])
        run_start = runs.pop()[0] if runs and runs[-1][1] >= start else start
        runs.append((run_start, start + spec.window, None, digest))
    return factors + [run for runs in runs_by_digest.values() for run in runs]


def _common_prefix_length(left: Sequence, right: Sequence) -> int:
    return next(compress(count(), map(ne, left, right)), min(len(left), len(right)))


def _iter_slices(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[Iterator[tuple]]:
    for texts, metadata in batches:
        for start, end in slice_by_size(
            pc.binary_length(texts).to_numpy(), SLICE_BYTES
        ):
            yield zip(texts[start:end].to_pylist(), metadata[start:end].to_pylist())


def _remove_spans(text: bytes, spans: list[list[int]], keep_spacing: bool) -> tuple:
    """Return the text with spans removed (None if unchanged), ``n_words`` and ``n_removed``."""
    words = text.split()
    bounds = [0, *(bound for span in spans for bound in span), len(words)]
    kept_ranges = [
        (start, end) for start, end in zip(bounds[::2], bounds[1::2]) if start < end
    ]
    if not keep_spacing:
        remaining_text = b" ".join(
            b" ".join(words[start:end]) for start, end in kept_ranges
        )
    elif spans:
        word_starts, _ = find_word_bounds(np.frombuffer(text, np.uint8), np.array([0]))
        byte_offsets = [0, *word_starts[1:].tolist(), len(text)]
        remaining_text = b"".join(
            text[byte_offsets[start] : byte_offsets[end]] for start, end in kept_ranges
        ).rstrip()
    else:
        remaining_text = None
    return remaining_text, len(words), sum(end - start for start, end in spans)
