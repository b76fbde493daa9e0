"""Tokenize texts into arrays of word hashes, one block of documents at a time.

Words are compared by 64-bit hashes after ASCII lower-casing. A null text has no words.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges, segment_starts
from tillworks.llm.packed import pack, unpack
from tillworks.llm.steps import stored, materialize_bucketed

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

BLOCK_BYTES = 8 * 2**20

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 32
_WORD_BATCH_SIZE = 2**15


class WordBlock(NamedTuple):
    """A block of documents, with words dictionary-encoded against a block-local vocabulary."""

    doc_ids: pa.Array
    lengths: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of_texts(cls, documents: pa.Table) -> "WordBlock":
        """Build a block from ``doc_id`` and ``text`` columns, tokenizing on whitespace."""
        hashes, lengths = hash_words(documents["text"], WHITE_SPACE)
        tokens, vocabulary = pd.factorize(hashes)
        return cls(documents["doc_id"].combine_chunks(), lengths, vocabulary, tokens)

    @classmethod
    def of_row(cls, row: dict) -> "WordBlock":
        """Deserialize a row produced by ``materialize_text_blocks``."""
        lengths, vocabulary, tokens = (unpack(row[name])[0] for name in cls._fields[1:])
        return cls(
            pa.array(row["doc_ids"], pa.int64()), lengths, vocabulary.view("u8"), tokens
        )


def materialize_text_blocks(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES, buckets: int = 0
) -> DataFrame:
    """Materialize documents as tokenized blocks, with a ``block`` id for later passes to join on.

    If ``buckets`` is set, the table is bucketed so that those passes do not shuffle the blocks.
    """

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(WordBlock.of_texts, iter_text_blocks(batches, block_bytes)):
            row = {name: [pack(getattr(block, name))] for name in WordBlock._fields[1:]}
            row["doc_ids"] = pa.ListArray.from_arrays(
                [0, len(block.doc_ids)], block.doc_ids
            )
            yield pa.record_batch(row | {"n_words": [len(block.tokens)]})

    schema = "lengths binary, vocabulary binary, tokens binary, doc_ids array<long>, n_words long"
    blocks = select_id_and_text(documents).mapInArrow(encode_blocks, schema)
    blocks = blocks.withColumn("block", F.monotonically_increasing_id())
    return materialize_bucketed(blocks, "block", buckets) if buckets else stored(blocks)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that downstream tasks expect."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because rows can be large."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Table]:
    """Rebatch rows into tables of about ``block_bytes`` of ``text``, without splitting any text."""
    pending, remaining = [], block_bytes
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        ends = np.cumsum(lengths + _ROW_BYTES)
        start = 0
        consumed = 0
        while start < len(ends):
            stop = min(int(np.searchsorted(ends, consumed + remaining)) + 1, len(ends))
            pending.append(batch.slice(start, stop - start))
            start = stop
            remaining = remaining - (ends[stop - 1] - consumed)
            consumed = ends[stop - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining = [], block_bytes
    if pending:
        yield pa.Table.from_batches(pending)


def hash_words(
    texts: pa.ChunkedArray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in ``texts``, in order, and the word count of each text."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8]).lower()
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _WORD_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WORD_BATCH_SIZE)
        hashes[batch] = _hash_spans(data, starts[batch], ends[batch] - starts[batch])
    text_ends = np.cumsum([len(text) + 1 for text in encoded])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. Requires at least 7 padding bytes after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunk_counts = (sizes + 7) >> 3
    chunk_offsets = segment_starts(chunk_counts)
    positions = concat_ranges(0, chunk_counts)
    chunks = uint64_view[np.repeat(starts, chunk_counts) + 8 * positions]
    chunks[chunk_offsets + chunk_counts - 1] <<= (8 * (-sizes & 7)).view(np.uint64)
    hash_sums = np.add.reduceat(
        mix64(chunks + (positions + 1).view(np.uint64) * GOLDEN_RATIO_64), chunk_offsets
    )
    return mix64(hash_sums + sizes.view(np.uint64))
