"""SentencePiece encoding with seeded BPE-dropout, and decoding.

A text is first split into characters. A priority queue holds the adjacent pairs that form a piece,
highest score first and leftmost on ties. Each popped pair is merged unless it is dropped based on
a hash of the seed, record key, position and piece (after Provilkov et al., "BPE-Dropout", 2020).
Each seed therefore gives a different, deterministic segmentation that decodes to the original text.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges
from tillworks.llm.steps import with_struct_fields
from tillworks.llm.subwords import iter_texts, valid_utf8_text
from tillworks.llm.words import iter_text_blocks

# SentencePiece's whitespace marker.
_SPACE = "▁"
_BATCH_CHARS = 2**19
# Runs of up to 2 ** _PLACE_BITS characters use the vectorised merge; longer ones use a heap each.
_PLACE_BITS = 5
_NO_MERGE = np.iinfo(np.int32).max
_ABSORBED, _UNKNOWN = -1, -2


class Vocabulary:
    """The vocabulary of a BPE model with byte fallback and no text normalisation.

    The model file is read only on the driver.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
        ids = range(model.get_piece_size())
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "i4"
        )
        probe = model.normalize("Ａ  b\n").replace(_SPACE, " ")
        if (
            not model.is_byte(int(self._byte_ids[0]))
            or probe.removeprefix(" ") != "Ａ  b\n"
        ):
            raise ValueError(f"{model_file} cannot encode every text without loss")
        self._prefix = " " * probe.startswith(" ")

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = (
            id for id in ids if not any(check(id) for check in special_checks)
        )
        self._ids = {
            model.id_to_piece(id).replace(_SPACE, " "): id for id in regular_ids
        }
        id_to_bytes = {id: piece.encode() for piece, id in self._ids.items()}
        id_to_bytes |= {
            id: bytes([byte]) for byte, id in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array(
            [id_to_bytes.get(id, b"") for id in ids], pa.large_binary()
        )
        self._ranks = np.unique(
            [-model.get_score(id) for id in ids], return_inverse=True
        )[1]

        char_to_id = {
            ord(piece): id for piece, id in self._ids.items() if len(piece) == 1
        }
        self._characters = np.full(max(char_to_id) + 2, _UNKNOWN, np.int32)
        self._characters[list(char_to_id)] = list(char_to_id.values())
        merges = {
            self._ids[piece[:split]] << 32 | self._ids[piece[split:]]: id
            for piece, id in self._ids.items()
            for split in range(1, len(piece))
            if piece[:split] in self._ids and piece[split:] in self._ids
        }
        self._pairs = pd.Index(list(merges))
        # Append a sentinel for index -1, which is returned for pairs that have no merge.
        self._merged = np.array([*merges.values(), _UNKNOWN], np.int32)
        priorities = self._ranks[self._merged[:-1]] << _PLACE_BITS
        self._priorities = np.append(priorities, _NO_MERGE).astype(np.int32)
        bigrams = {
            ord(a) << 32 | ord(b)
            for piece in self._ids
            for a, b in zip(piece, piece[1:])
        }
        self._adjacent = pd.Index(sorted(bigrams))

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode texts as piece ids, seeding each text's dropout with its 64-bit key."""
        threshold = np.uint64(round(dropout * 2**32))
        batches = []
        capacity = 0
        chunk_offsets = [0]
        for text, key in zip(iter_texts(texts), keys.tolist()):
            chunks = list(self._parts(text and self._prefix + text))
            chunk_offsets.append(chunk_offsets[-1] + len(chunks))
            for start, chunk in chunks:
                if capacity <= 0:
                    batches.append([])
                    capacity = _BATCH_CHARS
                batches[-1].append(
                    (chunk, (key + start * int(GOLDEN_RATIO_64)) % 2**64)
                )
                capacity -= len(chunk)
        encoded = [self._encode_parts(*zip(*batch), threshold) for batch in batches]
        ids_by_chunk = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        offsets = ids_by_chunk.offsets.take(chunk_offsets)
        return pa.ListArray.from_arrays(
            offsets, ids_by_chunk.values, mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of piece ids into texts."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        piece_bytes = self._spellings.take(ids.flatten()).fill_null(b"")
        piece_lists = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths)), piece_bytes
        )
        joined = pc.binary_join(
            piece_lists, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(self._prefix) for text in joined
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _parts(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield (offset, chunk) pairs of about one batch each, never splitting a possible piece."""
        start = 0
        while start < len(text):
            end = start + _BATCH_CHARS
            while (
                end < len(text)
                and (ord(text[end - 1]) << 32 | ord(text[end])) in self._adjacent
            ):
                end += 1
            yield start, text[start:end]
            start = end

    def _encode_parts(
        self, chunks: Sequence[str], start_salts: Sequence[int], threshold: np.uint64
    ) -> pa.ListArray:
        """Encode chunks as piece ids. The salt increases by ``GOLDEN_RATIO_64`` per character."""
        lengths = np.array([len(chunk) for chunk in chunks])
        joined = "".join(chunks)
        codepoints = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
        salts = (
            np.array(start_salts, "u8").repeat(lengths)
            + concat_ranges(0, lengths).view("u8") * GOLDEN_RATIO_64
        )

        symbols = self._characters.take(codepoints, mode="clip")
        for starts, length in self._runs(codepoints, np.cumsum(lengths)):
            if length <= 2**_PLACE_BITS:
                indices = starts + np.arange(length)[:, None]
                symbols[indices] = self._merge_together(
                    symbols[indices], salts[indices], threshold
                )
            else:
                for run in map(slice, starts, starts + length):
                    self._merge_singly(joined[run], symbols[run], salts[run], threshold)

        token_starts = np.flatnonzero(symbols != _ABSORBED)
        ids, ends = self._with_bytes(symbols[token_starts], codepoints[token_starts])
        offsets = np.append(0, ends)[
            np.searchsorted(token_starts, np.append(0, np.cumsum(lengths)))
        ]
        return pa.ListArray.from_arrays(offsets, ids)

    def _runs(
        self, codepoints: np.ndarray, text_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield run start offsets grouped by run length. No piece can span a run boundary."""
        is_boundary = np.ones(len(codepoints) + 1, bool)
        is_boundary[1:-1] = (
            self._adjacent.get_indexer(codepoints[:-1] << 32 | codepoints[1:]) < 0
        )
        is_boundary[text_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.diff(boundaries)
        for length in np.flatnonzero(np.bincount(lengths)[2:]) + 2:
            yield boundaries[:-1][lengths == length], length

    def _merge_together(
        self, grid: np.ndarray, salts: np.ndarray, threshold: np.uint64
    ) -> np.ndarray:
        """Apply vectorised BPE merges to runs of equal length, one run per column of ``grid``."""
        length, width = grid.shape
        # Append an unmergeable sentinel row that acts as the neighbour at both ends of every run.
        symbols = np.append(grid, np.full(width, _UNKNOWN)).astype(np.int64)
        indices = np.arange(len(symbols))
        salts = salts.ravel()
        next_idx = indices + width
        prev_idx = indices - width
        positions = np.repeat(np.arange(length + 1, dtype=np.int32), width)
        priorities = np.full(len(symbols), _NO_MERGE, np.int32)
        candidate_ids = np.empty(len(symbols), np.int32)

        def update_candidates(
            left: np.ndarray | slice, right: np.ndarray | slice
        ) -> None:
            pair_idx = self._pairs.get_indexer(symbols[left] << 32 | symbols[right])
            priorities[left] = self._priorities[pair_idx] | positions[left]
            candidate_ids[left] = self._merged[pair_idx]

        update_candidates(slice(0, -2 * width), slice(width, -width))
        while True:
            best = priorities.reshape(-1, width).min(axis=0)
            active_runs = np.flatnonzero(best != _NO_MERGE)
            if not len(active_runs):
                return symbols[:-width].reshape(grid.shape)
            left = (best[active_runs] & (2**_PLACE_BITS - 1)) * width + active_runs
            priorities[left] = _NO_MERGE
            left = left[~_dropout_mask(salts[left], candidate_ids[left], threshold)]
            right = next_idx[left]
            successor = next_idx[right]
            symbols[left], symbols[right], priorities[right] = (
                candidate_ids[left],
                _ABSORBED,
                _NO_MERGE,
            )
            next_idx[left], prev_idx[successor] = successor, left
            update_candidates(
                np.append(prev_idx[left], left), np.append(left, successor)
            )

    def _merge_singly(
        self, run: str, symbols: np.ndarray, salts: np.ndarray, threshold: np.uint64
    ) -> None:
        """Apply BPE merges to one long run using a heap, updating ``symbols`` in place."""
        next_idx = list(range(1, len(run) + 2))
        prev_idx = list(range(-1, len(run)))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(left: int) -> None:
            end = next_idx[next_idx[left]]
            if (
                end <= len(run)
                and (piece_id := self._ids.get(run[left:end])) is not None
            ):
                heapq.heappush(heap, (int(self._ranks[piece_id]), left, end, piece_id))

        for left in range(len(run)):
            push_candidate(left)
        while heap:
            _, left, end, piece_id = heapq.heappop(heap)
            is_stale = symbols[left] == _ABSORBED or next_idx[next_idx[left]] != end
            if (
                is_stale
                or _dropout_mask(
                    salts[left : left + 1], np.array([piece_id]), threshold
                )[0]
            ):
                continue
            symbols[left], symbols[next_idx[left]] = piece_id, _ABSORBED
            next_idx[left], prev_idx[end] = end, left
            push_candidate(left)
            if left:
                push_candidate(prev_idx[left])

    def _with_bytes(
        self, symbols: np.ndarray, codepoints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters. Return the ids and each symbol's end offset."""
        unknown = np.flatnonzero(symbols == _UNKNOWN)
        sizes = np.ones(len(symbols), int)
        sizes[unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], codepoints[unknown], side="right"
        )
        utf8_bytes = (
            codepoints[unknown].astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids = np.repeat(symbols, sizes)
        ids[ids == _UNKNOWN] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, np.cumsum(sizes)


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add ``piece_ids`` for each full text, and ``lossless``, whether the ids decode back to it.

    With ``dropout`` 0 the ids match SentencePiece's, except that a literal '▁' is encoded
    as bytes so that it does not decode to a space. The output depends only on the seed, ``doc_id``
    and text, so duplicate rows get the same ids and a null id is a valid key. An empty text gives
    an empty list, a null text gives null, and invalid UTF-8 is read as U+FFFD. Existing columns
    with these two names are replaced; all others are preserved.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")

    @F.arrow_udf("piece_ids array<int>, lossless boolean")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            for block in iter_text_blocks(
                [pa.record_batch([*columns], ["text", "key"])], _BATCH_CHARS
            ):
                texts = block["text"].combine_chunks()
                ids = vocabulary.encode(texts, block["key"].to_numpy(), dropout)
                lossless = pc.equal(vocabulary.decode(ids), texts).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, lossless], ["piece_ids", "lossless"]
                )

    encoded = encode(valid_utf8_text(), F.xxhash64(F.lit(seed), "doc_id"))
    return with_struct_fields(documents, encoded, "piece_ids", "lossless")


def decode_texts(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column, replacing any existing column of that name.

    A null list gives null. Control pieces and null ids are skipped, invalid byte sequences decode
    to U+FFFD, and an out-of-vocabulary id raises an error.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from (
                vocabulary.decode(ids[i : i + 256]) for i in range(0, len(ids), 256)
            )

    return encoded_df.withColumn("text", decode("piece_ids"))


def _dropout_mask(
    salts: np.ndarray, piece_ids: np.ndarray, threshold: np.uint64
) -> np.ndarray:
    return mix64(salts ^ piece_ids.astype(np.uint64)) >> 32 < threshold
