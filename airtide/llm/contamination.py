"""Detect benchmark passages in documents using q-gram filtering and banded alignment.

By the q-gram lemma, a passage of ``m`` characters that occurs with at most ``k`` edits shares at
least ``m + 1 - q * (k + 1)`` q-grams with its occurrence, and these lie on ``k + 1`` adjacent
diagonals. Shared q-grams are therefore counted in overlapping diagonal bands, using a
passage-length sliding window over the whole item. A passage can only occur where the count reaches
this bound, and each such candidate is verified by an alignment within its band.
See Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a
given length" (2006). The filter has no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.llm.frames import checkpoint_and_cleanup
from airtide.llm.texts import (
    uint64_windows,
    normalize_code_points,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    to_utf8_bytes,
)

_MAX_NGRAM_LENGTH = 8
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = (1 << 32) - 1
_HITS_AT_ONCE = 1 << 20
_BAND_BATCH_SIZE = 1 << 12
_SLICE_BYTES = 1 << 20
_MATCHES_SCHEMA = "array<struct<item_id: long, n_passages: int, edits: int>>"


@dataclass(frozen=True)
class ContaminationSpec:
    """Settings for matching benchmark items against documents.

    Matching ignores case, punctuation and whitespace. A passage is any ``passage_chars``
    consecutive characters of an item, at any offset; a shorter item is a single passage.
    A passage matches if at most ``edit_percent`` of its characters must be inserted, deleted or
    substituted. Items shorter than ``least_chars`` are ignored because they can match by chance.

    The benchmark is split into shards of about ``shard_bytes`` to bound the index size per task.
    Each shard takes one pass over the documents. Sharding affects performance, not the result.
    """

    passage_chars: int = 100
    edit_percent: int = 10
    least_chars: int = 20
    shard_bytes: int = 2 << 20

    def __post_init__(self):
        if not 0 < self.least_chars <= self.passage_chars < 10_000:
            raise ValueError("passages must have from least_chars to 9,999 characters")
        if not 0 <= self.edit_percent < 50:
            raise ValueError("the edit budget must be below 50 percent")


def mark_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    spec: ContaminationSpec = ContaminationSpec(),
) -> DataFrame:
    """Add a ``matches`` column listing the benchmark items found anywhere in each ``text``.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. Each match holds the ``item_id``,
    the number of item offsets whose passage matches, and the minimum ``edits`` among those
    passages. Matches are sorted by id, and items with identical text all match. Benchmark rows are
    deduplicated; an item without an id is reported with a null id.

    Null or empty text on either side, or an empty benchmark, produces no matches. All rows are
    retained regardless of id, and duplicate rows get the same matches. Other columns pass through,
    but an existing ``matches`` column is overwritten. Empty input returns an empty DataFrame.
    """
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).distinct()
    total_bytes = items_df.agg(F.sum(F.length("text") + 8)).first()[0] or 1
    num_shards = math.ceil(total_bytes / spec.shard_bytes)
    marked_df = docs_df.withColumn("matches", F.array().cast(_MATCHES_SCHEMA))
    for shard in range(num_shards):
        shard_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        matcher = _BenchmarkMatcher(
            docs_df.sparkSession.sparkContext.broadcast(shard_df.toArrow()), spec
        )
        shard_matches = map_texts(matcher, "text", _MATCHES_SCHEMA, _SLICE_BYTES)
        # Checkpoint between passes so that a task never holds several shards' indexes at once.
        marked_df = checkpoint_and_cleanup(marked_df) if shard else marked_df
        marked_df = marked_df.withColumn(
            "matches", F.sort_array(F.concat("matches", shard_matches))
        )
    return marked_df


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    spec: ContaminationSpec = ContaminationSpec(),
) -> DataFrame:
    """Return the rows for which ``mark_contamination`` finds no match, unchanged."""
    marked_df = mark_contamination(
        docs_df.select("text", F.struct("*").alias("row")), benchmark_df, spec
    )
    return marked_df.filter(F.size("matches") == 0).select("row.*")


class _BenchmarkMatcher:
    """Match arrays of texts against one broadcast shard. Each task builds its own index."""

    def __init__(self, items: Broadcast, spec: ContaminationSpec):
        self._items, self._spec = items, spec

    @cached_property
    def _indexes(self) -> list[tuple[np.ndarray, "GramIndex"]]:
        """Build one index per q-gram length, paired with the shard row numbers of its items.

        Each item uses the largest q for which any passage match must share at least one q-gram.
        """
        spec = self._spec
        chars, offsets = normalize_code_points(
            self._items.value["text"].combine_chunks()
        )
        sizes = np.diff(offsets) - 1
        item_rows = np.flatnonzero(sizes >= spec.least_chars)
        starts, sizes = offsets[item_rows], sizes[item_rows]
        lengths = np.minimum(sizes, spec.passage_chars)
        budgets = lengths * spec.edit_percent // 100
        qgram_lengths = np.minimum(lengths // (budgets + 1), _MAX_NGRAM_LENGTH)
        masks_by_q = {q: qgram_lengths == q for q in np.unique(qgram_lengths).tolist()}
        return [
            (
                item_rows[mask],
                GramIndex(
                    chars, starts[mask], sizes[mask], lengths[mask], budgets[mask], q
                ),
            )
            for q, mask in masks_by_q.items()
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        chars, offsets = normalize_code_points(texts)
        rows = sorted(
            (text_idx, item_rows[item_idx], n_passages, edits)
            for item_rows, index in self._indexes
            for text_idx, item_idx, n_passages, edits in index.matches(chars, offsets)
        )
        text_indices, item_rows, n_passages, edits = (
            np.array(rows, np.int32).reshape(-1, 4).T
        )
        item_ids = self._items.value["item_id"].take(item_rows).combine_chunks()
        columns = [item_ids, pa.array(n_passages), pa.array(edits)]
        matches = pa.StructArray.from_arrays(
            columns, ["item_id", "n_passages", "edits"]
        )
        return to_list_array(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), matches
        )


class GramIndex:
    """Inverted q-gram index over the items of ``chars`` delimited by ``starts`` and ``sizes``.

    Each item has its own passage length and edit budget. A passage is identified by its start
    position in ``chars``, and a diagonal is a text position minus a position in ``chars``.

    Q-grams are compared by hash. A collision can add a candidate band but never removes one.
    """

    def __init__(
        self,
        chars: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        passage_lengths: np.ndarray,
        edit_budgets: np.ndarray,
        q: int,
    ):
        self._chars = chars
        self._starts = starts
        self._lengths = passage_lengths
        self._budgets = edit_budgets
        self._last_starts = starts + sizes - passage_lengths
        self._q = q
        self._needed = passage_lengths + 1 - q * (edit_budgets + 1)
        # Bands are two strips wide and overlap by one, so any match's diagonals fit in one band.
        self._strip = int(edit_budgets.max()) + 1
        self._longest = int(passage_lengths.max())
        self._item_at = np.zeros(len(chars), np.int32)
        self._item_at[concat_ranges(starts, sizes)] = np.repeat(
            np.arange(len(starts)), sizes
        )
        item_positions = concat_ranges(starts, sizes - q + 1)
        self._slot_bits = min(len(item_positions).bit_length() + 4, 23)
        slots = self._slots(chars)[item_positions]
        self._places = item_positions.astype(np.int32)[np.argsort(slots)]
        counts = np.bincount(slots, minlength=1 << self._slot_bits)
        self._is_used = counts > 0
        self._entries = lengths_to_offsets(counts).astype(np.int32)

    def matches(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield ``(text index, item index, passage count, min edits)`` for each matching pair."""
        match_stats: dict[tuple[int, int], tuple[int, int]] = {}
        for text_indices, passages, edits in self.occurrences(chars, offsets):
            item_indices = self._item_at[passages]
            columns = (
                text_indices,
                item_indices,
                passages - self._starts[item_indices],
                edits,
            )
            for text_idx, item_idx, passage_offset, cost in zip(
                *(column.tolist() for column in columns)
            ):
                # Deduplicate with one bit per passage, since a passage can match in several bands.
                bitmask, min_edits = match_stats.get((text_idx, item_idx), (0, cost))
                match_stats[text_idx, item_idx] = bitmask | 1 << passage_offset, min(
                    min_edits, cost
                )
        return (
            (*key, bitmask.bit_count(), min_edits)
            for key, (bitmask, min_edits) in match_stats.items()
        )

    def occurrences(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of text index, passage and edits, one entry per within-budget band match."""
        for text_indices, group_starts, counts, diagonals in self._candidate_groups(
            chars, offsets
        ):
            item_indices = self._item_at[group_starts]
            lengths = self._lengths[item_indices]
            budgets = self._budgets[item_indices]
            bands = np.stack(
                [diagonals, offsets[text_indices], offsets[text_indices + 1]]
            )
            # The substring shared by all passages in a group gives a lower bound on their edits.
            lower_bounds = self._align(
                chars, group_starts + counts - 1, lengths - counts + 1, *bands
            )
            counts = np.where(lower_bounds <= budgets, counts, 0)
            groups = np.repeat(np.arange(len(counts)), counts)
            passages = concat_ranges(group_starts, counts)
            for group_batch, passage_batch in _iter_batches(groups, passages):
                edits = self._align(
                    chars, passage_batch, lengths[group_batch], *bands[:, group_batch]
                )
                is_match = edits <= budgets[group_batch]
                yield text_indices[group_batch[is_match]], passage_batch[
                    is_match
                ], edits[is_match]

    def candidate_bands(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield passage runs that meet the q-gram bound in a band: first, last, lowest diagonal."""
        slots = self._slots(chars)
        text_positions = np.flatnonzero(self._is_used.take(slots))
        slots = slots[text_positions]
        posting_starts = self._entries[slots]
        counts = self._entries[slots + 1] - posting_starts
        for start, end in slice_by_size(counts, _HITS_AT_ONCE):
            # Chunks overlap by a passage length so that all hits of a match fall in one chunk.
            end = np.searchsorted(
                text_positions, text_positions[end - 1] + self._longest + self._strip
            )
            item_positions = self._places[
                concat_ranges(posting_starts[start:end], counts[start:end])
            ]
            diagonals = (
                np.repeat(text_positions[start:end], counts[start:end]) - item_positions
            )
            origins = -len(self._chars), -len(self._chars) - self._strip
            yield np.hstack(
                [
                    self._dense_runs(item_positions, diagonals, origin)
                    for origin in origins
                ]
            )

    def _dense_runs(
        self, item_positions: np.ndarray, diagonals: np.ndarray, origin: int
    ) -> np.ndarray:
        """Return the ``candidate_bands`` runs for non-overlapping bands starting at ``origin``."""
        width = 2 * self._strip
        keys = np.sort((diagonals - origin) // width << 32 | item_positions)
        # Prefilter: most hits are too sparse even for the item with the lowest hit threshold.
        lead_keys = keys[self._needed.min() - 1 :]
        first_hits = np.flatnonzero(
            lead_keys - keys[: len(lead_keys)] <= self._longest - self._q
        )
        bands = keys[first_hits] >> 32 << 32
        item_positions = keys[first_hits] & _POSITION_MASK
        item_indices = self._item_at[item_positions]
        last_hits = first_hits + self._needed[item_indices] - 1
        # Passages from ``low`` to ``high`` contain every hit from ``first_hits`` to ``last_hits``.
        low = keys.take(last_hits, mode="clip") + self._q - self._lengths[item_indices]
        low = np.maximum(low, bands + self._starts[item_indices])
        high = bands + np.minimum(item_positions, self._last_starts[item_indices])
        is_dense = (last_hits < len(keys)) & (low <= high)
        low, high = low[is_dense], high[is_dense]
        is_boundary = np.ones(len(low) + 1, bool)
        is_boundary[1:-1] = low[1:] > high[:-1] + 1
        low = low[is_boundary[:-1]]
        high = high[is_boundary[1:]]
        return np.stack(
            [low & _POSITION_MASK, high & _POSITION_MASK, origin + (low >> 32) * width]
        )

    def _candidate_groups(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Split candidate runs into groups that share two thirds of a passage.

        Yields batches of text index, first passage, passage count and diagonal.
        """
        group_size = max(self._longest // 3, 1)
        for first_passages, last_passages, diagonals in self.candidate_bands(chars):
            n_groups = (last_passages - first_passages) // group_size + 1
            first_passages = np.repeat(
                first_passages, n_groups
            ) + group_size * concat_ranges(np.zeros_like(n_groups), n_groups)
            counts = np.minimum(
                np.repeat(last_passages, n_groups) - first_passages + 1, group_size
            )
            diagonals = np.repeat(diagonals, n_groups)
            # A band can cross text boundaries, so check it against every text it overlaps.
            band_ends = (
                first_passages + diagonals + counts + self._longest + 2 * self._strip
            )
            first_texts = np.searchsorted(
                offsets[1:], first_passages + diagonals, side="right"
            )
            n_texts = np.searchsorted(offsets[:-1], band_ends) - first_texts
            groups = np.repeat([first_passages, counts, diagonals], n_texts, axis=1)
            yield from _iter_batches(concat_ranges(first_texts, n_texts), *groups)

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        multiplier = _NGRAM_HASH_MULTIPLIER << np.uint64(64 - 8 * self._q)
        slots = uint64_windows(chars.astype(np.uint8)) * multiplier
        slots >>= np.uint64(64 - self._slot_bits)
        return slots.view(np.int64)

    def _align(
        self,
        chars: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
        text_starts: np.ndarray,
        text_ends: np.ndarray,
    ) -> np.ndarray:
        """Return the banded edit distance from each item substring to its closest text substring.

        For each diagonal ``d``, row ``i`` of a band holds the cost of aligning the first ``i``
        characters up to text position ``start + i + d``. The computation is vectorized over bands.
        """
        width = 2 * self._strip
        max_length = int(lengths.max())
        text_positions = starts + diagonals + np.arange(max_length + width)[:, None]
        # Pad outside the text with a sentinel that matches nothing, so it never lowers the cost.
        in_bounds = (text_positions >= text_starts) & (text_positions < text_ends)
        text_chars = np.where(in_bounds, chars.take(text_positions, mode="clip"), 0)
        costs = np.zeros((width, len(starts)), np.int16)
        steps = [1 << power for power in range((width - 1).bit_length())]
        distances = np.zeros(len(starts), np.int16)
        for row in range(max_length):
            item_chars = self._chars.take(starts + row, mode="clip")
            deletion_costs = costs[1:] + 1
            costs += text_chars[row : row + width] != item_chars
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            # Prefix scan: any number of insertions is a sum of these power-of-two steps.
            for step in steps:
                np.minimum(costs[step:], costs[:-step] + step, out=costs[step:])
            if (is_last_row := lengths == row + 1).any():
                distances[is_last_row] = costs[:, is_last_row].min(axis=0)
        return distances


def _iter_batches(*columns: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    for start in range(0, len(columns[0]), _BAND_BATCH_SIZE):
        yield tuple(column[start : start + _BAND_BATCH_SIZE] for column in columns)
