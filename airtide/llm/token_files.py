"""Read and write token ids, bit-packed to the minimum width that fits the vocabulary.

A dataset is a folder of shards in ascending ``doc_id`` order, plus a Parquet ``manifest`` that is
written last and serves as the completion marker. Shard layout (all values little-endian):

====================  ==========================================================================
blocks                ``block_ids`` tokens each, ``width`` bits per token, least significant bit
                      first; the last block may be shorter, zero-padded to a multiple of 64 tokens
block offsets         int64 start offset of each block, then the end offset of the last block
document ids          int64 per document; the first ``n_unnamed`` ids are null and stored as 0
document offsets      int64 token offset of each document in the shard, then the total token count
trailer               int64 width, block_ids, n_blocks, n_documents, n_unnamed; then ``TOKPACK1``
====================  ==========================================================================
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtide.llm.frames import cache_per_worker, checkpoint_and_cleanup
from airtide.llm.streams import create_file, open_file
from airtide.llm.texts import (
    to_list_array,
    lengths_to_offsets,
    to_binary_array,
    slice_by_size,
    to_utf8_bytes,
)
from airtide.llm.vocabulary import WordwiseEncoder, supports_wordwise_encoding
from airtide.operators.ranking import with_running_total
from airtide.sources.filesystem import Folder

TOKENS_PER_BLOCK = 1 << 16
TOKENS_PER_SHARD = 1 << 28

_MAGIC = b"TOKPACK1"
_TRAILER_FORMAT = "<5q8s"
_NUM_LANES = 64
_SLICE_BYTES = 4 << 20
_SLICE_TOKENS = 1 << 18
_ENCODE_BATCH_SIZE = 1 << 10


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    eos_id: int,
    shard_ids: int = TOKENS_PER_SHARD,
    block_ids: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and write shards to a new ``folder``.

    Returns the manifest: each shard's ``file``, ``first_doc_id``, ``last_doc_id``, ``n_documents``,
    ``n_tokens`` and ``start``, its global token offset. A shard is closed after the first batch of
    documents that brings it to at least ``shard_ids`` tokens.

    Null or empty text produces only the EOS token. Rows with a null ``doc_id`` sort first. Rows
    with duplicate ids are all written, ordered by text. Other columns are ignored, and empty input
    produces an empty manifest.
    """
    if eos_id < 0 or block_ids < 1 or block_ids % _NUM_LANES:
        raise ValueError(
            f"the end id must not be negative, and blocks hold {_NUM_LANES} * n ids"
        )
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    uri = target.uri
    by_words = supports_wordwise_encoding(tokenizer_json)
    bit_width = max(
        1, eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    ).bit_length()
    encoder = cache_per_worker(
        spark, lambda: make_library_encoder(tokenizer_json, by_words)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = _encode_batches(batches, encoder, eos_id)
        for shard_index, first_batch in enumerate(encoded_batches):
            filename = (
                f"shard-{TaskContext.get().partitionId():07d}-{shard_index:05d}.bin"
            )
            with create_file(f"{uri}/{filename}") as stream:
                entry = _write_shard(
                    stream,
                    chain([first_batch], encoded_batches),
                    bit_width,
                    block_ids,
                    shard_ids,
                )
            entry_arrays = [pa.array([value], pa.int64()) for value in entry.values()]
            yield pa.record_batch(
                [pa.array([filename]), *entry_arrays], ["file", *entry]
            )

    # Sort before encoding: range partitioning samples its input, which evaluates it twice.
    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    sorted_texts = texts.repartitionByRange("doc_id", F.substring("text", 1, 64))
    sorted_texts = sorted_texts.sortWithinPartitions("doc_id", "text")
    schema = "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
    shards = checkpoint_and_cleanup(sorted_texts.mapInArrow(write_partition, schema))
    running_totals = with_running_total(
        shards, ["file"], F.col("n_tokens"), "end", "total"
    )
    manifest = running_totals.select(
        *shards.columns, (F.col("end") - F.col("n_tokens")).alias("start")
    )
    manifest.write.parquet(f"{uri}/manifest")
    return spark.read.parquet(f"{uri}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for each document in a dataset.

    ``start`` is the document's global token offset. With ``as_bytes``, ``token_ids`` is a binary
    value of little-endian unsigned 32-bit integers instead of an array.
    """
    uri = Folder(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenShard(f"{uri}/{entry['file']}") as shard:
                yield from _iter_document_batches(shard, entry["start"], as_bytes)

    shards = spark.read.parquet(f"{uri}/manifest").select("file", "start")
    ids_type = "binary" if as_bytes else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    return shards.repartitionByRange(max(shards.count(), 1), "file").mapInArrow(
        read_partition, schema
    )


class TokenShard:
    """Random-access reader for one shard, such as ``file:/data/shard-0000000-00000.bin``."""

    def __init__(self, uri: str):
        self._file = open_file(uri)
        trailer_offset = self._file.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = self._file.read_at(
            struct.calcsize(_TRAILER_FORMAT), max(trailer_offset, 0)
        )
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{uri} is not a complete token shard")
        self.width, self._block_ids, n_blocks, n_docs, n_null_ids, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        index_size = 8 * (n_blocks + 2 * n_docs + 2)
        index = np.frombuffer(
            self._file.read_at(index_size, trailer_offset - index_size), "<i8"
        )
        self._blocks, doc_ids, self.offsets = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_docs]
        )
        self._named = doc_ids[n_null_ids:]
        self._unnamed = n_null_ids
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.offsets[-1]:
            raise IndexError(
                f"the shard has {self.offsets[-1]} ids, not {start} to {end}"
            )
        first_block = start // self._block_ids
        start_byte, end_byte = self._blocks[
            [first_block, -(-end // self._block_ids)]
        ].tolist()
        token_ids = unpack_ids(
            self._file.read_at(end_byte - start_byte, start_byte), self.width
        )
        return token_ids[start - first_block * self._block_ids :][: end - start]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with the given ``doc_id``."""
        position = int(np.searchsorted(self._named, doc_id))
        if position == len(self._named) or self._named[position] != doc_id:
            raise KeyError(doc_id)
        return self.ids(*self.offsets[self._unnamed + position :][:2])


def pack_ids(token_ids: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack ids at ``bit_width`` bits each, zero-padding to a multiple of 64 ids.

    Every 64 ids fill exactly ``bit_width`` 64-bit words, so each lane has a fixed bit offset.
    """
    lanes = (
        np.pad(token_ids, (0, -len(token_ids) % _NUM_LANES))
        .reshape(-1, _NUM_LANES)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((bit_width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word_index, shift = divmod(lane * bit_width, 64)
        words[word_index] |= values << shift
        if shift + bit_width > 64:
            words[word_index + 1] |= values >> (64 - shift)
    return np.ascontiguousarray(words.T).tobytes()


def unpack_ids(packed: bytes, bit_width: int) -> np.ndarray:
    """Unpack the output of ``pack_ids``, including its zero padding."""
    words = np.ascontiguousarray(np.frombuffer(packed, "<u8").reshape(-1, bit_width).T)
    lanes = np.empty((_NUM_LANES, words.shape[1]), "<u4")
    for lane in range(_NUM_LANES):
        word_index, shift = divmod(lane * bit_width, 64)
        values = words[word_index] >> shift
        if shift + bit_width > 64:
            values |= words[word_index + 1] << (64 - shift)
        lanes[lane] = values & ((1 << bit_width) - 1)
    return lanes.T.reshape(-1)


def _iter_document_batches(
    shard: TokenShard, shard_offset: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for start, end in slice_by_size(np.diff(shard.offsets), _SLICE_TOKENS):
        offsets = shard.offsets[start : end + 1]
        token_ids = shard.ids(offsets[0], offsets[-1])
        relative_offsets = offsets - offsets[0]
        if as_bytes:
            token_ids = to_binary_array(
                token_ids.view(np.uint8), 4 * relative_offsets
            ).cast(pa.binary())
        else:
            token_ids = to_list_array(relative_offsets, token_ids.view(np.int32))
        columns = [
            shard.doc_ids[start:end],
            shard_offset + offsets[:-1],
            np.diff(offsets),
            token_ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[pa.Array], pa.Array],
    eos_id: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, token counts and flattened token ids for each slice of documents."""
    for batch in batches:
        for start, end in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
        ):
            encoded = encoder(batch["text"][start:end])
            lengths = encoded.value_lengths().to_numpy()
            token_ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(lengths), eos_id
            )
            yield batch["doc_id"][start:end], lengths + 1, token_ids


def make_library_encoder(
    tokenizer_json: str, by_words: bool
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes UTF-8 texts to the same ids as the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> pa.Array:
        token_ids, offsets = [], [0]
        for tokens in map(tokenizer.model.tokenize, words):
            token_ids += [token.id for token in tokens]
            offsets.append(len(token_ids))
        return to_list_array(np.array(offsets), np.array(token_ids, np.int32))

    def encode_texts(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        token_ids = [np.zeros(0, np.int32)]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return to_list_array(
            lengths_to_offsets(np.concatenate(lengths)), np.concatenate(token_ids)
        )

    return (
        WordwiseEncoder(tokenizer, encode_words, encode_texts)
        if by_words
        else encode_texts
    )


def _write_shard(
    stream: pa.NativeFile,
    encoded_batches: Iterable[tuple],
    bit_width: int,
    block_ids: int,
    shard_ids: int,
) -> dict:
    """Write encoded batches until the shard is full, and return its manifest entry."""
    doc_ids = []
    lengths = []
    buffer = np.zeros(0, np.int32)
    n_tokens = 0
    for batch_doc_ids, batch_lengths, token_ids in encoded_batches:
        # Copy the ids: a slice would keep the texts of its entire record batch in memory.
        doc_ids.append(pa.concat_arrays([batch_doc_ids]))
        lengths.append(batch_lengths)
        n_tokens += len(token_ids)
        buffer = np.concatenate([buffer, token_ids])
        while len(buffer) >= _SLICE_TOKENS:
            stream.write(pack_ids(buffer[:_SLICE_TOKENS], bit_width))
            buffer = buffer[_SLICE_TOKENS:]
        if n_tokens >= shard_ids:
            break
    stream.write(pack_ids(buffer, bit_width))
    doc_ids = pa.concat_arrays(doc_ids)
    block_offsets = np.append(
        np.arange(0, n_tokens, block_ids) * bit_width // 8, stream.tell()
    )
    for section in (
        block_offsets,
        doc_ids.fill_null(0).to_numpy(),
        lengths_to_offsets(np.concatenate(lengths)),
    ):
        stream.write(section.astype("<i8").tobytes())
    counts = (len(block_offsets) - 1, len(doc_ids), doc_ids.null_count)
    stream.write(struct.pack(_TRAILER_FORMAT, bit_width, block_ids, *counts, _MAGIC))
    return {
        "first_doc_id": doc_ids[0].as_py(),
        "last_doc_id": doc_ids[-1].as_py(),
        "n_documents": len(doc_ids),
        "n_tokens": n_tokens,
    }
