"""Detect benchmark contamination in training documents using winnowing.

Winnowing keeps only the minimum of every ``w`` consecutive k-gram hashes (Schleimer, Wilkerson and
Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003). Two texts that share a
window of ``w + k - 1`` words select the same k-gram from it, so joining on fingerprints and
extending each match to the full window gives no false negatives. ``k`` and ``w`` depend on the
window length.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    mix64,
    segment_ids,
    concat_ranges,
    rolling_hashes,
    segment_starts,
)
from tillworks.llm.steps import stored
from tillworks.llm.words import (
    NON_ALPHANUMERIC,
    hash_words,
    select_id_and_text,
    iter_text_blocks,
)
from tillworks.operators.joins import lookup_join

# A bitmap of benchmark fingerprints filters out most corpus fingerprints before the join. Its size
# is fixed: a larger benchmark only raises the false positive rate.
_BITMAP_BITS = 2**26
_BLOCK_BYTES = 2**20


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Find each document's words that fall in a ``window``-word match with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters. An item shorter than
    ``window`` is treated as a single window. The result has ``doc_id``, ``text_hash`` (the text's
    ``xxhash64``), ``n_words``, ``n_hit``, the matched ``spans`` as end-exclusive word offsets, and
    the sorted ``item_ids`` as strings. Other columns are ignored.

    Every row is checked on its full text, including duplicate rows and rows with a null id. Null
    and empty texts have no words and no matches. Duplicate items count once, and an item with a
    null id still matches but is omitted from ``item_ids``.
    """
    windows = stored(_build_benchmark_windows(benchmark, window))
    fingerprinted = stored(_fingerprint_documents(documents, windows))

    fingerprints = fingerprinted.select("row", F.inline("fingerprints"))
    kgram_offsets = windows.select("length", "fingerprint", "lead").distinct()
    start = F.col("position") - F.col("lead")
    context_offset = start - F.col("first")
    words = F.when(
        context_offset >= 0, F.slice("around", context_offset + 1, F.col("length"))
    )
    candidates = lookup_join(
        fingerprints, kgram_offsets, ["length", "fingerprint"], "inner"
    ).select("row", "length", words.alias("words"), start.alias("start"))
    item_windows = windows.select("length", "words", "item_id").distinct()
    matches = lookup_join(candidates, item_windows, ["length", "words"], "inner")
    matched_ranges = F.collect_set(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    )
    hits = matches.groupBy("row").agg(
        F.sort_array(F.array_distinct(F.flatten(matched_ranges))).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = F.coalesce("hit", F.array())
    return fingerprinted.join(hits, "row", "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        F.size(hit_positions).cast("long").alias("n_hit"),
        _runs(hit_positions).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def is_contaminated(min_percent: int = 5) -> Column:
    """Return whether a ``find_contamination`` row has hits on ``min_percent`` or more of its words.

    A row with no hits is never contaminated.
    """
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop contaminated rows, keeping all columns. Each row is evaluated on its own text."""
    contaminated = find_contamination(documents, benchmark, window).where(
        is_contaminated(min_percent)
    )
    keys_to_drop = stored(contaminated.select("doc_id", "text_hash"))
    same_id = documents["doc_id"].eqNullSafe(keys_to_drop["doc_id"])
    same_text = F.xxhash64(documents["text"]) == keys_to_drop["text_hash"]
    return documents.join(keys_to_drop, same_id & same_text, "anti")


def winnow(
    words: np.ndarray, window_starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of the minimum k-gram in each ``length``-word window, and all hashes.

    Ties go to the leftmost k-gram, so the selection depends only on the window's contents.
    """
    k = math.ceil(0.6 * length)
    kgram_hashes = rolling_hashes(words, k)
    n_windows = max(len(words) - length + 1, 0)
    min_hashes = kgram_hashes[:n_windows]
    min_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, length - k + 1):
        shifted = kgram_hashes[offset : offset + n_windows]
        np.maximum(
            min_offsets, (shifted < min_hashes) * np.int32(offset), out=min_offsets
        )
        min_hashes = np.minimum(min_hashes, shifted)
    return window_starts + min_offsets[window_starts], kgram_hashes


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each window's words, fingerprint and ``lead`` (the selected k-gram's word offset)."""

    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            words, word_counts = hash_words(block["text"], NON_ALPHANUMERIC)
            lengths = word_counts.clip(max=window)
            for length in set(lengths.tolist()) - {0}:
                window_counts = np.where(lengths == length, word_counts - length + 1, 0)
                starts = concat_ranges(segment_starts(word_counts), window_counts)
                positions, kgram_hashes = winnow(words, starts, length)
                yield pa.record_batch(
                    {
                        "item_id": block["item_id"]
                        .combine_chunks()
                        .take(segment_ids(window_counts)),
                        "length": np.full(len(starts), length, np.int32),
                        "fingerprint": mix64(kgram_hashes[positions]).view(np.int64),
                        "lead": (positions - starts).astype(np.int32),
                        "words": _slice_word_lists(words, starts, starts + length),
                    }
                )

    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    schema = "item_id string, length int, fingerprint long, lead int, words array<long>"
    return items.mapInArrow(extract_windows, schema)


def _fingerprint_documents(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each document with a unique ``row`` id and its fingerprints that pass the bitmap."""
    lengths = windows.agg(F.collect_set("length")).first()[0] or [1]
    bitmap = documents.sparkSession.sparkContext.broadcast(
        _build_fingerprint_bitmap(windows)
    )

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            words, word_counts = hash_words(block["text"], NON_ALPHANUMERIC)
            rows, fingerprints = zip(
                *(
                    _compute_fingerprints(words, word_counts, n, bitmap.value)
                    for n in lengths
                )
            )
            rows = np.concatenate(rows)
            order = np.argsort(rows, kind="stable")
            offsets = np.searchsorted(rows[order], np.arange(len(word_counts) + 1))
            per_document = pa.ListArray.from_arrays(
                offsets, pa.concat_arrays(fingerprints).take(order)
            )
            result = block.drop_columns("text").append_column(
                "n_words", pa.array(word_counts)
            )
            yield from result.append_column(
                "fingerprints", per_document
            ).combine_chunks().to_batches()

    schema = (
        "doc_id long, text_hash long, n_words long, fingerprints array<struct<"
        "length: int, fingerprint: long, position: int, first: int, around: array<long>>>"
    )
    texts = select_id_and_text(documents).withColumn("text_hash", F.xxhash64("text"))
    return texts.mapInArrow(fingerprint_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _compute_fingerprints(
    words: np.ndarray, word_counts: np.ndarray, length: int, bitmap: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the text indices and records of the fingerprints that pass the bitmap filter.

    Each record includes its context in ``around``: the words of every window that selected the
    fingerprint, starting at word offset ``first``.
    """
    text_starts = segment_starts(word_counts)
    starts = concat_ranges(text_starts, (word_counts - length + 1).clip(min=0))
    positions, kgram_hashes = winnow(words, starts, length)
    run_bounds = np.flatnonzero(np.diff(positions, prepend=-1, append=-1))
    fingerprints = mix64(kgram_hashes[positions[run_bounds[:-1]]]).view(np.int64)
    bit_indices = fingerprints & (_BITMAP_BITS - 1)
    candidates = np.flatnonzero((bitmap[bit_indices >> 6] >> (bit_indices & 63)) & 1)
    first_starts = starts[run_bounds[candidates]]
    last_starts = starts[run_bounds[candidates + 1] - 1]
    rows = np.searchsorted(text_starts, first_starts, side="right") - 1
    fields = {
        "length": np.full(len(rows), length, np.int32),
        "fingerprint": fingerprints[candidates],
        "position": (positions[run_bounds[candidates]] - text_starts[rows]).astype(
            np.int32
        ),
        "first": (first_starts - text_starts[rows]).astype(np.int32),
        "around": _slice_word_lists(words, first_starts, last_starts + length),
    }
    return rows, pa.record_batch(fields).to_struct_array()


def _build_fingerprint_bitmap(windows: DataFrame) -> np.ndarray:
    bit_index = F.pmod("fingerprint", F.lit(_BITMAP_BITS)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    slot_masks = (
        windows.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(mask)).toArrow()
    )
    bitmap = np.zeros(_BITMAP_BITS // 64, np.int64)
    bitmap[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return bitmap


def _slice_word_lists(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    offsets = np.append(0, np.cumsum(ends - starts))
    return pa.ListArray.from_arrays(
        offsets, words[concat_ranges(starts, ends - starts)].view(np.int64)
    )


def _runs(positions: Column) -> Column:
    """Collapse sorted, distinct positions into end-exclusive ranges of consecutive values."""
    run_starts = F.filter(
        positions, lambda n, i: ~F.get(positions, i - 1).eqNullSafe(n - 1)
    )
    run_ends = F.filter(
        positions, lambda n, i: ~F.get(positions, i + 1).eqNullSafe(n + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")),
    )
