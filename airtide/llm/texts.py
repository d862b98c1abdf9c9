"""Vectorized text processing with NumPy and Arrow, applied to size-bounded slices within a task."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_utf8_bytes(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes. Nulls become empty and malformed sequences become U+FFFD."""
    text = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit(""))).cast("binary")


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF. It must return one value per UTF-8 text in its input."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in slice_by_size(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                yield kernel(texts[start:end])

    # Marked nondeterministic only so the optimizer won't re-evaluate it for a filter on its result.
    return F.arrow_udf(apply_kernel, result_type).asNondeterministic()(
        to_utf8_bytes(text)
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield slice bounds with a total size of at most ``limit``; oversized items get their own."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        end = int(
            np.searchsorted(
                cumulative_sizes,
                cumulative_sizes[start] - sizes[start] + limit,
                side="right",
            )
        )
        end = max(end, start + 1)
        yield start, end
        start = end


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes and the ``len(texts) + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return sliding 8-byte windows as little-endian uint64 values, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which every input bit affects every output bit."""
    values = values ^ (values >> 32)
    for _ in range(2):
        values *= _MIX_MULTIPLIER
        values ^= values >> 32
    return values


class Words(NamedTuple):
    """Word hashes for a batch of texts split on ASCII whitespace.

    ``hashes`` holds one 64-bit hash per word. The hashes for text ``i`` are
    ``hashes[offsets[i]:offsets[i + 1]]``.
    """

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts into words and hash each word."""
        data, text_offsets = flatten_bytes(texts)
        starts, ends = find_word_bounds(data, text_offsets)
        lengths = ends - starts
        windows = uint64_windows(data)
        hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * _MIX_MULTIPLIER
        # For words over 8 bytes, hash the remainder in 8-byte chunks, reading back from the end.
        long_indices = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_indices] - 1) >> 3
        chunk_positions = concat_ranges(np.ones_like(chunk_counts), chunk_counts)
        chunks = windows[
            np.repeat(ends[long_indices], chunk_counts) - 8 * chunk_positions
        ]
        prefix_sums = np.cumsum(mix64(mix64(chunks) + chunk_positions.view(np.uint64)))
        hashes[long_indices] += np.diff(
            prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0)
        )
        return cls(hashes, np.searchsorted(starts, text_offsets))

    def gram_hashes(self, width: int) -> np.ndarray:
        """Hash every n-gram of ``width`` words, including those that cross text boundaries."""
        hashes, current_width = self.hashes, 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = mix64(hashes[:-step] * _GOLDEN_RATIO + hashes[step:])
            current_width += step
        return hashes

    def gram_starts(self, width: int) -> np.ndarray:
        """Return the start index of each n-gram of ``width`` words that lies within one text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )


def find_word_bounds(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word. Words never cross text boundaries."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    return np.flatnonzero(in_word[1:] & ~continues_word), np.flatnonzero(
        in_word[:-1] & ~continues_word
    )


def normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize case and spacing, and return the concatenated code points and per-text offsets.

    Letters are lowercased. Each run of letters, marks and digits is followed by exactly one
    space, and all other characters are dropped.
    """
    texts = texts.cast(pa.large_binary())
    empty, space = (pa.scalar(value, texts.type) for value in (b"", b" "))
    terminated = pc.binary_join_element_wise(texts, empty, space)
    code_points = np.frombuffer(
        str(flatten_bytes(terminated)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    non_latin1 = np.unique(code_points[code_points >= 0x100]).tolist()
    lookup_table = np.zeros(max(non_latin1, default=0xFF) + 1, "<u4")
    for code_point in chain(range(0x100), non_latin1):
        is_word_char = unicodedata.category(chr(code_point))[0] in "LMN"
        lookup_table[code_point] = (
            ord(chr(code_point).lower()[0]) if is_word_char else 0x20
        )
    code_points = lookup_table.take(code_points)
    is_word_char = code_points != 0x20
    drop_indices = np.flatnonzero(~(is_word_char | np.roll(is_word_char, 1)))
    offsets = lengths_to_offsets(
        pc.utf8_length(terminated.view(pa.large_string())).to_numpy()
    )
    return np.delete(code_points, drop_indices), offsets - np.searchsorted(
        drop_indices, offsets
    )


def folded_words(texts: pa.Array) -> pa.Array:
    """Apply ``normalize_code_points`` and split each text into space-terminated UTF-8 words."""
    code_points, offsets = normalize_code_points(texts)
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    words = to_binary_array(data, np.append(0, np.flatnonzero(data == 0x20) + 1)).cast(
        pa.binary()
    )
    return to_list_array(
        np.searchsorted(np.flatnonzero(code_points == 0x20), offsets), words
    )


class WordCache:
    """LRU cache for an expensive vectorized function, evaluated once per distinct uncached word."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 600_000
    ):
        self._compute, self._capacity = compute, capacity
        self._keys = self._values = None

    def __call__(self, keys: pa.Array) -> pa.Array:
        encoded = keys.dictionary_encode()
        distinct_keys = encoded.dictionary
        if self._keys is None:
            self._keys, self._values = distinct_keys[:0], self._compute(
                distinct_keys[:0]
            )
        match_indices = pc.index_in(self._keys, distinct_keys)
        is_hit = match_indices.is_valid()
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_keys)), hit_indices)
        values = pa.concat_arrays(
            [
                self._values.filter(is_hit),
                self._compute(distinct_keys.take(miss_indices)),
            ]
        )
        values = values.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
        retained_indices = pc.indices_nonzero(pc.invert(is_hit))[
            : max(self._capacity - len(distinct_keys), 0)
        ]
        self._keys = pa.concat_arrays(
            [distinct_keys, self._keys.take(retained_indices)]
        )
        self._values = pa.concat_arrays([values, self._values.take(retained_indices)])
        return values.take(encoded.indices)
