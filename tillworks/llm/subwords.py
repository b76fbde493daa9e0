"""Hashed word and character n-gram features for text classifiers."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.llm.arrays import GOLDEN_RATIO_64, mix64, segment_starts

MAX_NGRAM_LENGTH = 5
MAX_PASSAGE_CHARS = 2**16


class HashedFeatures(NamedTuple):
    """Feature hashes, each paired with the text offset of a character within the feature."""

    hashes: np.ndarray
    offsets: np.ndarray


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def iter_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Lazily convert Arrow texts to Python strings. Nulls become empty strings."""
    return (text.as_py() or "" for text in texts)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)


def iter_passages(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, passage)`` chunks of bounded length, splitting at spaces where possible."""
    start = 0
    while start < len(text):
        end = start + MAX_PASSAGE_CHARS
        if end < len(text):
            end = text.rfind(" ", start, end) + 1 or end
        yield start, text[start:end]
        start = end


def extract_subwords(
    text: str, is_word_char: np.ndarray, longest_stem: int = 0
) -> list[HashedFeatures]:
    """Return a text's hashed words, followed by their character n-grams of each length from 3 up.

    An n-gram may include a word boundary. For lengths above ``MAX_NGRAM_LENGTH`` and up to
    ``longest_stem``, only word prefixes are extracted. ``is_word_char`` is a lookup table indexed
    by code point; its last entry applies to all higher code points.
    """
    code_points = to_code_points(f" {text} ")
    in_word = is_word_char.take(code_points.view(np.int64), mode="clip")
    code_points *= in_word
    hashes = code_points[:-1] * GOLDEN_RATIO_64 + code_points[1:]
    is_valid = in_word[1:]
    ngrams = []
    for length in range(3, MAX_NGRAM_LENGTH + 1):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + code_points[length - 1 :]
        is_valid = is_valid[:-1] & in_word[length - 2 : -1]
        offsets = np.flatnonzero(is_valid)
        ngrams.append(
            HashedFeatures(
                hashes[offsets] * GOLDEN_RATIO_64 + np.uint64(length), offsets
            )
        )
    prefix_offsets = np.flatnonzero(is_valid & ~in_word[: len(is_valid)])
    hashes = hashes[prefix_offsets]
    for length in range(MAX_NGRAM_LENGTH + 1, longest_stem + 1):
        can_extend = in_word[prefix_offsets + length - 2]
        prefix_offsets = prefix_offsets[can_extend]
        hashes = (
            hashes[can_extend] * GOLDEN_RATIO_64
            + code_points[prefix_offsets + length - 1]
        )
        ngrams.append(
            HashedFeatures(hashes * GOLDEN_RATIO_64 + np.uint64(length), prefix_offsets)
        )
    # Each character of a word is the middle of one trigram, so hash the word from its trigrams.
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    word_hashes = np.add.reduceat(
        mix64(ngrams[0].hashes), segment_starts(boundaries[1::2] - boundaries[::2])
    )
    return [HashedFeatures(word_hashes, boundaries[::2]), *ngrams]
