"""Byte-pair encoding (BPE) and decoding, using a pair occurrence index for merges.

The distinct words in a partition are stored as a single linked list of symbols, and an index maps
each mergeable pair to all its positions. Merges are applied in ascending rank order, each at all
of its positions at once, and the two new pairs that a merge creates are added to the index. Cost
therefore scales with the number of merges applied, not the size of the merge table. To bound
memory, a partition is indexed in chunks of ``MAX_INDEXED_BYTES`` of text, and previously merged
words are not indexed again.

Normalization, pre-tokenization and any final decoder step are defined by the tokenizer file and
delegated to the ``tokenizers`` library, so Unicode handling matches that library exactly.
"""

import heapq
import json
import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtide.llm.frames import cache_per_worker
from airtide.llm.texts import to_list_array, map_texts, lengths_to_offsets
from airtide.llm.vocabulary import (
    WordwiseEncoder,
    pre_tokenize,
    supports_wordwise_encoding,
)

MAX_INDEXED_BYTES = 4 << 20

_SENTINEL = -1
_BPE_VARIANT_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
    "fuse_unk",
)


def encode(docs_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Tokenize ``text`` into ``token_ids``, without truncation or added BOS, EOS or padding tokens.

    Special token strings in the text are encoded as those tokens. Null or empty text yields no ids.
    All rows are preserved regardless of id, and duplicate rows are encoded identically. Other
    columns pass through, but an existing ``token_ids`` column is overwritten. Empty input returns
    an empty DataFrame.
    """
    codec = BpeCodec(tokenizer_json)
    encoder = cache_per_worker(docs_df.sparkSession, lambda: codec.encode)
    return docs_df.withColumn(
        "token_ids", map_texts(encoder, "text", "array<int>", MAX_INDEXED_BYTES)
    )


def decode(ids: Column | str, tokenizer_json: str) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
    """
    codec = BpeCodec(tokenizer_json)

    def decode_batch(batch: pa.Array) -> pa.Array:
        return codec.decode(batch)

    return F.arrow_udf(decode_batch, "string")(ids)


def encode_and_decode(docs_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``token_ids`` as in ``encode``, plus their ``decoded_text``, in a single pass."""
    codec = BpeCodec(tokenizer_json)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "text"])

    batch_fn = cache_per_worker(docs_df.sparkSession, lambda: round_trip)
    result_col = map_texts(
        batch_fn, "text", "struct<ids: array<int>, text: string>", MAX_INDEXED_BYTES
    )
    return docs_df.withColumn("token_ids", result_col).withColumns(
        {"token_ids": F.col("token_ids.ids"), "decoded_text": F.col("token_ids.text")}
    )


class MergeTable:
    """BPE merge rules, stored as ``(left, right, merged)`` token ids in rank order."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self.left, self.right, self.merged = np.array(merges, np.int32).reshape(-1, 3).T
        rank_by_pair = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        rank_by_pair[np.iinfo(np.int64).max] = _SENTINEL
        self._pairs = np.array(sorted(rank_by_pair))
        self._ranks = np.array(
            [rank_by_pair[pair] for pair in self._pairs.tolist()], np.int32
        )
        first_use = {}
        for rank, (left, right, _) in reversed(list(enumerate(merges))):
            first_use[left] = first_use[right] = rank
        # Merges whose output is an input to a lower-rank merge. Trained tables have none.
        self.out_of_order = {
            rank
            for rank, (*_, merged) in enumerate(merges)
            if first_use.get(merged, rank) < rank
        }

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _SENTINEL)


class PairIndex:
    """A doubly linked list of word symbols, with an index of each mergeable pair's positions.

    Every word is delimited on both sides by a sentinel symbol that never merges.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, table: MergeTable):
        self._table = table
        self._symbols = np.insert(symbols.astype(np.int32), offsets, _SENTINEL)
        self._boundaries = offsets + np.arange(len(offsets))
        positions = np.arange(len(self._symbols))
        self._next = positions + 1
        self._previous = positions - 1
        self._rank_at = np.full(len(positions), _SENTINEL, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._index(positions[:-1])

    def merge_all(self) -> pa.Array:
        """Apply all pending merges in ascending rank order and return each word's symbols."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        remaining = np.flatnonzero(self._symbols != _SENTINEL)
        return to_list_array(
            np.searchsorted(remaining, self._boundaries), self._symbols[remaining]
        )

    def _index(self, positions: np.ndarray) -> None:
        ranks = self._table.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        self._rank_at[positions] = ranks
        order = ranks.argsort()[np.count_nonzero(ranks == _SENTINEL) :]
        if not len(order):
            return
        ranks, positions = ranks[order], positions[order]
        group_starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[group_starts].tolist(), group_starts, [*group_starts[1:], None]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])

    def _apply(self, rank: int) -> None:
        positions = np.concatenate(self._positions.pop(rank))
        # Drop stale entries: earlier merges may have changed a pair since it was indexed.
        positions = positions[self._rank_at[positions] == rank]
        if not len(positions):
            return
        if rank in self._table.out_of_order:
            positions = self._first_of_each_word(np.sort(positions))
        elif self._table.left[rank] == self._table.right[rank]:
            positions = self._without_overlaps(np.sort(positions))
        removed = self._next[positions]
        successors = self._next[removed]
        self._symbols[positions], self._symbols[removed] = (
            self._table.merged[rank],
            _SENTINEL,
        )
        self._next[positions], self._previous[successors] = successors, positions
        self._rank_at[removed] = _SENTINEL
        # Mark merged positions so that the pair between two adjacent merges is indexed only once.
        self._rank_at[positions] = _SENTINEL - 1
        predecessors = self._previous[positions]
        self._index(
            np.concatenate(
                [positions, predecessors[self._rank_at[predecessors] >= _SENTINEL]]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of a repeated symbol, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _first_of_each_word(self, positions: np.ndarray) -> np.ndarray:
        """Return the leftmost pair in each word and requeue the rest."""
        is_first = (
            np.diff(self._boundaries.searchsorted(positions), prepend=_SENTINEL) > 0
        )
        self._index(positions[~is_first])
        return positions[is_first]


class BpeCodec:
    """Batch encoder and decoder for a BPE tokenizer file. Lookup tables are built lazily."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        unsupported = [name for name in _BPE_VARIANT_OPTIONS if model.get(name)]
        unsupported += [
            flag
            for flag in flags
            if any(token[flag] for token in config["added_tokens"])
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"not a plain BPE tokenizer: {', '.join(unsupported) or model['type']}"
            )
        self._vocabulary: dict[str, int] = model["vocab"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._suffix = model.get("end_of_word_suffix") or ""
        self._unknown = self._vocabulary.get(model.get("unk_token"), _SENTINEL)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [
                tuple(self._vocabulary[token] for token in (a, b, a + b))
                for a, b in pairs
            ]
        )
        self._steps_json = json.dumps(
            {
                **config,
                "added_tokens": [],
                "model": {"type": "BPE", "vocab": {}, "merges": []},
            }
        )
        self._by_words = supports_wordwise_encoding(tokenizer_json)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as a list of token ids."""
        return self._encoder(texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(_SENTINEL).to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        null_index = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > null_index), null_index, flat_ids)
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        tokens, decoder = to_list_array(offsets, tokens), self._steps.decoder
        if decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array([decoder.decode(row.as_py()) for row in tokens], pa.string())

    @cached_property
    def _steps(self) -> Tokenizer:
        return Tokenizer.from_str(self._steps_json)

    @cached_property
    def _encoder(self) -> Callable[[pa.Array], pa.Array]:
        if not self._by_words:
            return self._encode_texts
        return WordwiseEncoder(self._steps, self._encode_words, self._encode_texts)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token strings indexed by id, with a trailing null for out-of-range ids."""
        id_to_token = {
            token_id: token
            for token, token_id in (self._vocabulary | self._added).items()
        }
        return pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        dict_array = pa.array(words, pa.large_string()).dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        return (
            PairIndex(*self._spell(distinct_words), self._merges)
            .merge_all()
            .take(dict_array.indices)
        )

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        longest_first = sorted(self._added, key=len, reverse=True)
        split_on_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        added_to_index = {token: index for index, token in enumerate(self._added)}
        words, indices, offsets = [], [], [0]
        for text in texts.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            for segment in split_on_added(text):
                if segment in added_to_index:
                    indices.append(added_to_index[segment])
                elif segment:
                    start = len(added_to_index) + len(words)
                    words += pre_tokenize(self._steps, segment)
                    indices += range(start, len(added_to_index) + len(words))
            offsets.append(len(indices))
        encoded_words = self._encode_words(words)
        encoded_added = pa.array(
            [[token_id] for token_id in self._added.values()], encoded_words.type
        )
        encoded = pa.concat_arrays([encoded_added, encoded_words]).take(
            np.array(indices, np.int64)
        )
        return to_list_array(encoded.offsets.take(offsets), encoded.values)

    def _spell(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the character-level token ids of the words, and the word offsets.

        The last character of each word is looked up with the end-of-word suffix.
        """
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        char_keys = 2 * np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
        char_keys[offsets[1:][np.diff(offsets) > 0] - 1] += 1
        id_by_key = np.bincount(char_keys).astype(np.int32)
        for key in np.flatnonzero(id_by_key).tolist():
            token = chr(key >> 1) + self._suffix * (key & 1)
            id_by_key[key] = self._vocabulary.get(token, self._unknown)
        symbols = id_by_key[char_keys]
        dropped = np.flatnonzero(symbols == _SENTINEL)
        return np.delete(symbols, dropped), offsets - np.searchsorted(dropped, offsets)
