"""Round-trip tests for bit-packed token files."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from airtide.llm import bpe, queries, token_files
from airtide.llm.token_files import (
    TokenShard,
    pack_ids,
    read_token_files,
    unpack_ids,
    write_token_files,
)
from airtide.llm.vocabulary import read_tokenizer
from tests.llm import plain


def reference_token_layout(rows, tokenizer_json, eos_id):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        yield doc_id, offset, len(ids), ids
        offset += len(ids)


@pytest.mark.parametrize("width", range(1, 33))
def test_packed_ids_use_exact_bit_width_and_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 150)
    packed = pack_ids(ids, width)
    expected = sum(int(token_id) << index * width for index, token_id in enumerate(ids))
    assert packed == expected.to_bytes(192 * width // 8, "little")
    assert unpack_ids(packed, width)[:150].tolist() == ids.tolist()


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer_json = read_tokenizer(name)
    rng = random.Random(1)
    chars = [*map(chr, range(0x520)), *"   \n\n.,'ste\u2003" * 80, "<|endoftext|>"]
    texts = pa.array(["".join(rng.choices(chars, k=25)).encode() for _ in range(4_000)])
    expected = token_files.make_library_encoder(tokenizer_json, by_words=False)(texts)
    assert token_files.make_library_encoder(tokenizer_json, by_words=True)(
        texts
    ).equals(expected)
    assert bpe.BpeCodec(tokenizer_json).encode(texts).equals(expected)


def test_sample_documents_round_trip_in_order(spark, small_tables):
    rows = plain.read_rows(small_tables, "documents", "doc_id", "text")
    expected = [
        (*index_entry, zlib.crc32(np.array(ids, "<u4")))
        for *index_entry, ids in reference_token_layout(
            rows, read_tokenizer(queries.BYTE_TOKENIZER), 2
        )
    ]
    assert plain.result(queries.packed_tokens(spark, small_tables)) == plain.sort_rows(
        expected
    )


def test_edge_case_rows_round_trip_across_multiple_shards(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    tokenizer_json = read_tokenizer(queries.BYTE_TOKENIZER)
    output_dir = str(tmp_path / "a folder")
    rows = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "x"),
        (3, "w"),
        (-4, "first"),
    ]
    rows.append((5, plain.generate_text(1, 90_000)))
    docs_df = plain.make_documents_df(spark, rows).withColumns(
        {"start": F.lit(1), "file": F.lit(2)}
    )
    assert (
        write_token_files(docs_df, output_dir, tokenizer_json, 2, shard_ids=1).count()
        > 3
    )
    actual = plain.result(read_token_files(spark, output_dir))
    assert actual == plain.sort_rows(reference_token_layout(rows, tokenizer_json, 2))
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, tokenizer_json, 2)


def test_random_access_with_a_three_bit_vocabulary(spark, tmp_path):
    tokenizer_json = Tokenizer(
        models.BPE({char: i for i, char in enumerate("abcd")}, [])
    ).to_str()
    rows = [(10 * i, "".join(plain.generate_words(i, 20, "abcd"))) for i in range(9)]
    manifest_df = write_token_files(
        plain.make_documents_df(spark, rows), tmp_path, tokenizer_json, 4, block_ids=64
    )
    path = tmp_path / manifest_df.first().file
    expected = {
        doc_id: ids
        for doc_id, _, _, ids in reference_token_layout(rows, tokenizer_json, 4)
    }
    token_stream = [token_id for ids in expected.values() for token_id in ids]
    with TokenShard(f"file:{path}") as shard:
        assert shard.width == 3
        assert shard.document(30).tolist() == expected[30]
        for start, end in [
            (0, 0),
            (63, 65),
            (64, 128),
            (100, 700),
            (0, len(token_stream)),
        ]:
            assert shard.ids(start, end).tolist() == token_stream[start:end]
        with pytest.raises(KeyError):
            shard.document(31)
        with pytest.raises(IndexError):
            shard.ids(0, len(token_stream) + 1)
    # Truncate the file to simulate an incomplete write.
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="complete"):
        TokenShard(f"file:{path}")


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    tokenizer_json = read_tokenizer(queries.BYTE_TOKENIZER)
    assert (
        write_token_files(
            plain.make_documents_df(spark, []), tmp_path, tokenizer_json, 2
        ).count()
        == 0
    )
    assert read_token_files(spark, tmp_path).count() == 0
