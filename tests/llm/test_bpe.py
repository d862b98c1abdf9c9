"""Test the pair-index BPE implementation against the tokenizers library."""

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from airtide.llm import bpe, queries
from airtide.llm.vocabulary import read_tokenizer, supports_wordwise_encoding
from airtide.sources.tables import create_literal_table
from tests.llm import plain


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_sample_documents_match_reference_tokenizer(spark, small_tables):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in plain.read_rows(small_tables, "documents", "doc_id", "text"):
        ids = encode_text(tokenizer, text)
        hash_inputs = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(ids), *digests))
    assert plain.result(queries.bpe_round_trip(spark, small_tables)) == plain.sort_rows(
        expected
    )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_random_edge_case_texts_match_reference_tokenizer(name):
    tokenizer_json = read_tokenizer(name)
    rng = random.Random(5)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    codec = bpe.BpeCodec(tokenizer_json)
    parts = [
        *"".join(plain.EDGE_CASE_TEXTS[1:8]),
        *"    \n.,é" * 8,
        "<|endoftext|>",
        "'s",
        "The",
        "ing",
    ]
    assert supports_wordwise_encoding(tokenizer_json)
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1_500)]
        ids = codec.encode(pa.array(texts).cast(pa.binary()))
        assert ids.to_pylist() == [encode_text(tokenizer, text) for text in texts]
        decoded = [
            tokenizer.decode(row, skip_special_tokens=False) for row in ids.to_pylist()
        ]
        assert codec.decode(ids).to_pylist() == decoded


@pytest.mark.parametrize("seed", range(8))
def test_shuffled_merge_tables_match_reference_tokenizer(seed):
    rng, tokens, merges = random.Random(seed), ["a", "b"], set()
    for _ in range(14):
        merges.add(pair := tuple(rng.choices(tokens, k=2)))
        tokens = sorted({*tokens, "".join(pair)})
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(
        models.BPE(vocabulary, rng.sample(sorted(merges), len(merges)))
    )
    texts = ["".join(rng.choices("aaabbb?", k=rng.randrange(40))) for _ in range(300)]
    actual = bpe.BpeCodec(tokenizer.to_str()).encode(pa.array(texts).cast(pa.binary()))
    assert actual.to_pylist() == [encode_text(tokenizer, text) for text in texts]


def test_round_trip_preserves_edge_case_rows_and_extra_columns(spark):
    tokenizer_json = read_tokenizer(queries.BYTE_TOKENIZER)
    rows = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "x"),
        (20, plain.generate_text(1, 50_000)),
    ]
    docs = plain.make_documents_df(spark, rows).withColumns(
        {"token_ids": F.lit(1), "ids": F.lit(2)}
    )
    actual_df = bpe.encode(docs, tokenizer_json).withColumn(
        "back", bpe.decode("token_ids", tokenizer_json)
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        (i, text, encode_text(tokenizer, text), 2, text or "") for i, text in rows
    ]
    assert plain.result(actual_df) == plain.sort_rows(expected)
    assert bpe.encode_and_decode(docs.limit(0), tokenizer_json).count() == 0


def test_decoding_skips_unknown_ids(spark):
    ids_df = create_literal_table(
        spark, [([64, None, -1, 10**6, 65],), (None,), ([],)], "ids array<int>"
    )
    decoded_df = ids_df.select(
        bpe.decode("ids", read_tokenizer(queries.BYTE_TOKENIZER))
    )
    assert plain.result(decoded_df) == [("",), ("",), ("ab",)]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeCodec(Tokenizer(models.BPE({"a": 0}, [], dropout=0.5)).to_str())
