"""Tokenizer loading, and cached encoding that tokenizes each distinct word in a partition once."""

import json
import os
from collections.abc import Callable
from functools import reduce
from operator import or_
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airtide.llm.texts import WordCache, flatten_bytes, to_list_array, to_binary_array

_WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
_PUNCTUATION = ".,!?;:"
# Latin, Greek and Cyrillic letters, which are normalized independently of adjacent characters.
_LETTERS = "".join(char for char in map(chr, range(0x500)) if char.lower().isalpha())


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The contents are shipped to tasks, so the file only needs to exist on the driver.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder of {name}, or set TOKENIZER_DIR")
    return Path(folder, name).read_text(encoding="utf-8")


def supports_wordwise_encoding(tokenizer_json: str) -> bool:
    """Check whether text can be split at word boundaries and each segment encoded independently.

    Only the pipeline steps listed here are known to be safe. Any other requires full-text encoding.
    """
    config = json.loads(tokenizer_json)

    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return [] if component is None else component.get(sequence_key, [component])

    def preserves_word_boundaries(step: dict) -> bool:
        collapses_whitespace = (step.get("pattern"), step.get("content")) == (
            {"Regex": r"\s+"},
            " ",
        )
        return step["type"] in ("NFC", "Lowercase") or collapses_whitespace

    def splits_at_word_boundaries(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True) and not step["add_prefix_space"]
        word_pattern = {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        }
        return step == {
            "type": "Split",
            "pattern": word_pattern,
            "behavior": "Removed",
            "invert": True,
        }

    def is_split_safe(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        has_no_delimiters = set(token["content"]).isdisjoint(_WHITESPACE + _PUNCTUATION)
        return (
            has_no_delimiters
            and not is_context_sensitive
            and not token["content"].isalpha()
        )

    return (
        all(
            map(
                preserves_word_boundaries,
                get_steps(config["normalizer"], "normalizers"),
            )
        )
        and any(
            map(
                splits_at_word_boundaries,
                get_steps(config["pre_tokenizer"], "pretokenizers")[:1],
            )
        )
        and all(map(is_split_safe, config["added_tokens"]))
    )


def pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize ``text`` into the words passed to the tokenizer's model."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


class WordwiseEncoder:
    """Encode texts segment by segment. The tokenizer must pass ``supports_wordwise_encoding``.

    Only uncached segments are encoded. Most are runs of letters, for which a translation table
    reproduces the output of ``pre_tokenize``; these go to ``encode_words``. The rest need the full
    tokenizer pipeline and fall back to ``encode_texts``.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        encode_words: Callable[[list[str]], pa.Array],
        encode_texts: Callable[[pa.Array], pa.Array],
    ):
        self._encode_words = encode_words
        self._encode_texts = encode_texts
        probe_results = {
            char: pre_tokenize(tokenizer, f"a{char}a") for char in _LETTERS
        }
        letter_map = {
            char: words[0][1:-1]
            for char, words in probe_results.items()
            if len(words) == 1
        }
        self._plain_word = f"^ ?[{''.join(letter_map)}]+$"
        self._spelling = str.maketrans(
            {**letter_map, " ": pre_tokenize(tokenizer, " a")[0][:-1]}
        )
        has_no_word_markers = probe_results["a"] == ["aaa"]
        self._memo = WordCache(
            self._encode_parts if has_no_word_markers else encode_texts
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        split_points = _find_split_points(data, text_offsets)
        encoded = self._memo(to_binary_array(data, split_points))
        return to_list_array(
            encoded.offsets.take(np.searchsorted(split_points, text_offsets)),
            encoded.values,
        )

    def _encode_parts(self, segments: pa.Array) -> pa.Array:
        strings = segments.cast(pa.large_string())
        is_plain = pc.match_substring_regex(strings, self._plain_word)
        plain_indices = pc.indices_nonzero(is_plain)
        fallback_indices = pc.indices_nonzero(pc.invert(is_plain))
        joined = "\n".join(strings.take(plain_indices).to_numpy(zero_copy_only=False))
        words = joined.translate(self._spelling).split()
        encoded = [
            self._encode_words(words),
            self._encode_texts(segments.take(fallback_indices)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([plain_indices, fallback_indices]))
        )


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and unambiguous word boundaries.

    A word boundary falls before a space or newline not preceded by whitespace, between such a
    newline and a letter, and between a letter and punctuation.
    """

    def find_positions(chars: str) -> np.ndarray:
        return np.flatnonzero(reduce(or_, (data == byte for byte in chars.encode())))

    def is_preceded_by(positions: np.ndarray, chars: str) -> np.ndarray:
        suffix_table = np.zeros((256, 256), bool)
        for char in map(str.encode, chars):
            suffix_table[char[-2] if len(char) > 1 else slice(None), char[-1]] = True
        return suffix_table[
            data.take(positions - 2, mode="clip"), data.take(positions - 1, mode="clip")
        ]

    spaces = find_positions(" \n")
    punctuation = find_positions(_PUNCTUATION)
    spaces = spaces[~is_preceded_by(spaces, _WHITESPACE)]
    punctuation = punctuation[is_preceded_by(punctuation, _LETTERS)]
    line_starts = spaces[data[spaces] == ord("\n")] + 1
    is_split_point = np.zeros(len(data) + 1, bool)
    for positions in (
        text_offsets,
        spaces,
        punctuation,
        line_starts[is_preceded_by(line_starts + 1, _LETTERS)],
    ):
        is_split_point[positions] = True
    return np.flatnonzero(is_split_point)
