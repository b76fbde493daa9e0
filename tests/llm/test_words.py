"""Tests for word and subword hashing, and for packing multiple keys into one row."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words
from tillworks.llm import packed
from tillworks.llm.arrays import unique_with_inverse
from tillworks.llm.subwords import MAX_PASSAGE_CHARS, iter_passages, extract_subwords
from tillworks.llm.words import WHITE_SPACE, hash_words, iter_text_blocks


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbé\0 \n\x0b\x1c\xa0", max_size=40), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, lengths = hash_words(pa.chunked_array([texts], pa.string()), WHITE_SPACE)
    expected = [word for text in texts for word in words(text)]
    assert lengths.tolist() == [len(words(text)) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)))
def test_unique_with_inverse_distinguishes_hashes_differing_only_in_low_bits(hashes):
    distinct, inverse = unique_with_inverse(np.array(hashes, np.uint64))
    assert distinct.tolist() == sorted(set(hashes))
    assert distinct[inverse].tolist() == hashes


def test_text_blocks_preserve_order_and_never_split_a_text():
    texts = ["x" * size for size in (10, 500, 0, 40, 90, 90, 90)] + [None]
    batches = pa.table({"text": texts}).to_batches(3)
    blocks = [block["text"].to_pylist() for block in iter_text_blocks(batches, 200)]
    assert [len(block) for block in blocks] == [2, 3, 2, 1]
    assert sum(blocks, []) == texts


def test_passages_cover_text_with_or_without_spaces():
    for text in ("word " * MAX_PASSAGE_CHARS, "x" * (2 * MAX_PASSAGE_CHARS + 1)):
        passages = list(iter_passages(text))
        assert "".join(passage for _, passage in passages) == text
        assert all(
            text.startswith(passage, offset) and len(passage) <= MAX_PASSAGE_CHARS
            for offset, passage in passages
        )


def test_subwords_are_character_ngrams_including_word_boundaries():
    text = "a abcdefgh  abcdefx a"
    is_word_char = np.arange(256) != ord(" ")
    whole_words, *ngrams_by_length = extract_subwords(
        text, is_word_char, longest_stem=7
    )
    assert whole_words.offsets.tolist() == [0, 2, 12, 20]
    assert len(set(whole_words.hashes)) == 3
    for length, ngrams in enumerate(ngrams_by_length, 3):
        expected = [
            f" {word} "[start : start + length]
            for word in text.split()
            for start in range(len(word) + 3 - length)
            if length <= 5 or start == 0
        ]
        assert len(ngrams.hashes) == len(expected)
        assert (
            len(set(zip(expected, ngrams.hashes)))
            == len(set(expected))
            == len(set(ngrams.hashes))
        )


def test_sum_by_key_aggregates_packed_chunks():
    keys = np.array([0, 5, 2**63, 2**64 - 1], np.uint64)
    values = np.array([[1, -2, 2**40, 0], [7, 7, 7, 7]])
    full_batch = packed.pieces(9, range(10, 14), keys, *values)
    assert full_batch["shard"].to_pylist() == [10, 12, 13]
    partial_batch = packed.pieces(8, range(10, 14), keys[1:2], np.array([10]))
    actual_keys, sums = packed.sum_by_key(
        pa.Table.from_batches([full_batch, partial_batch])
    )
    assert actual_keys.tolist() == keys.tolist()
    assert sums.tolist() == [[1, 8, 2**40, 0], [7, 7, 7, 7]]
