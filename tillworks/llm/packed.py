"""Aggregations and joins on hashed n-grams, with many keys packed into each row.

One row per n-gram would shuffle several times the size of the corpus. Instead, each block of
documents sorts its distinct keys and splits them into one packed row (a *piece*) per key range (a
*shard*). Spark groups the pieces by shard, and the responses by block. Keys are deduplicated within
each block, so frequent keys do not cause skew. Values are integer matrices with one column per key.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.arrays import unique_with_inverse, mix64

PIECES = "block long, shard long, keys binary, values binary"
REPLIES = "block long, shard long, values binary"

# Approximate number of keys that a shard's task holds in memory at a time.
SHARD_KEYS = 1_200_000
# Maximum fan-out per task, which keeps pieces large regardless of corpus size.
MAX_PIECES = 256


@dataclass(frozen=True)
class Route:
    """A multi-stage shuffle plan that routes pieces to their final shards.

    Each block splits its keys into ``shards`` pieces. If the resulting shards would be too large,
    ``relays`` intermediate stages follow. Each merges a *bundle* (a salted subset of one shard's
    pieces) and repartitions it with the same fan-out.
    """

    shards: int
    relays: int

    @classmethod
    def for_keys(cls, spark: SparkSession, keys: int) -> "Route":
        """Create a route with enough final shards for the given number of keys."""
        parallelism = min(spark.sparkContext.defaultParallelism, MAX_PIECES)
        min_shards = max(math.ceil(keys / SHARD_KEYS), parallelism)
        num_stages = max(math.ceil(math.log(min_shards, MAX_PIECES)), 1)
        return cls(math.ceil(min_shards ** (1 / num_stages)), num_stages - 1)

    @property
    def branches(self) -> int:
        """The number of consecutive final shards that each first-stage shard fans out to."""
        return self.shards**self.relays

    def deliver(self, pieces_df: DataFrame, additive: int | None = None) -> DataFrame:
        """Route pieces to their final shards, merging them with ``sum_by_key`` at each relay."""
        for stage in range(self.relays):
            pieces_df = self._relay(self._bundled(pieces_df, stage), stage, additive)
        return pieces_df

    def corpus_totals(self, requests: DataFrame) -> DataFrame:
        """Return one response per piece, with its keys' values summed across all pieces."""

        def sum_shard(shard: pa.Table) -> pa.Table:
            keys, piece_indices = _distinct_keys(shard)
            return _build_responses(
                shard, _merge_values(shard, piece_indices, len(keys)), piece_indices
            )

        return self._ask(
            requests, lambda df: df.groupBy("shard").applyInArrow(sum_shard, REPLIES)
        )

    def look_up(self, requests: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Return one response per piece, with its keys' values from ``lookup_df``.

        ``lookup_df`` holds pieces already routed by ``deliver``, whose values are summed by key.
        Missing keys get zeros.
        """

        def look_up_shard(
            request_pieces: pa.Table, lookup_pieces: pa.Table
        ) -> pa.Table:
            keys = np.zeros(1, np.uint64)
            values = np.zeros((1, 1), np.int64)
            if lookup_pieces.num_rows and request_pieces.num_rows:
                keys, values = sum_by_key(lookup_pieces)
            piece_indices = []
            for request_keys in map(unpack_keys, request_pieces["keys"].to_pylist()):
                positions = np.searchsorted(keys[:-1], request_keys)
                piece_indices.append(
                    np.where(keys[positions] == request_keys, positions, len(keys))
                )
            return _build_responses(
                request_pieces, np.pad(values, [(0, 0), (0, 1)]), piece_indices
            )

        def join_by_shard(pieces_df: DataFrame) -> DataFrame:
            lookup_by_shard = lookup_df.select("shard", "keys", "values").groupBy(
                "shard"
            )
            return (
                pieces_df.groupBy("shard")
                .cogroup(lookup_by_shard)
                .applyInArrow(look_up_shard, REPLIES)
            )

        return self._ask(requests, join_by_shard)

    def _ask(
        self,
        requests: DataFrame,
        handler: Callable[[DataFrame], DataFrame],
        stage: int = 0,
    ) -> DataFrame:
        """Apply ``handler`` at the final shards and route its responses back through the relays."""
        if stage == self.relays:
            return handler(requests)

        def scatter_responses(bundle: pa.Table, responses: pa.Table) -> pa.Table:
            keys, piece_indices = _distinct_keys(bundle)
            response_positions = np.argsort(
                np.argsort(self._branch(keys, stage), kind="stable")
            )
            values = unpack_values(responses.sort_by("shard"))
            return _build_responses(
                bundle,
                values,
                [response_positions[indices] for indices in piece_indices],
            )

        bundles_df = self._bundled(requests, stage)
        responses_by_block = self._ask(
            self._relay(bundles_df, stage), handler, stage + 1
        ).groupBy("block")
        return (
            bundles_df.groupBy("bundle")
            .cogroup(responses_by_block)
            .applyInArrow(scatter_responses, REPLIES)
        )

    def _bundled(self, pieces_df: DataFrame, stage: int) -> DataFrame:
        bundles_per_shard = self.shards ** (self.relays - stage)
        salt = F.pmod(F.xxhash64("block"), F.lit(bundles_per_shard))
        return pieces_df.withColumn("bundle", F.col("shard") * bundles_per_shard + salt)

    def _relay(
        self, bundles_df: DataFrame, stage: int, additive: int | None = None
    ) -> DataFrame:
        def merge_and_split(bundle: pa.Table) -> pa.Table:
            keys, values = sum_by_key(bundle, additive)
            shard_ids = bundle["shard"][0].as_py() * self.shards + self._branch(
                keys, stage
            )
            order = np.argsort(shard_ids, kind="stable")
            batch = _split_by_shard(
                bundle["bundle"][0].as_py(),
                shard_ids[order],
                keys[order],
                *values[:, order],
            )
            return pa.Table.from_batches([batch])

        return bundles_df.groupBy("bundle").applyInArrow(merge_and_split, PIECES)

    def _branch(self, keys: np.ndarray, stage: int) -> np.ndarray:
        return mix64(keys + np.uint64(stage)).view(np.int64) % self.shards


def pack(*rows: np.ndarray) -> bytes:
    """Compress integer arrays of equal length.

    The values are first split into byte planes, and high-order planes that are all zero are dropped.
    """
    flat = np.concatenate(rows or [[]], dtype="<u8", casting="unsafe")
    byte_width = max((int(flat.max(initial=0)).bit_length() + 7) // 8, 1)
    byte_planes = np.ascontiguousarray(
        flat.view(np.uint8).reshape(-1, 8).T[:byte_width]
    )
    return bytes([*divmod(len(rows), 256), byte_width]) + zstandard.compress(
        byte_planes.ravel(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into a signed integer matrix with one row per array."""
    num_rows = 256 * packed[0] + packed[1]
    byte_width = packed[2]
    byte_planes = np.frombuffer(zstandard.decompress(packed[3:]), np.uint8)
    flat = np.zeros((len(byte_planes) // byte_width, 8), np.uint8)
    for byte_index, plane in enumerate(byte_planes.reshape(byte_width, -1)):
        flat[:, byte_index] = plane
    return flat.view("<i8").reshape(num_rows, len(flat) // max(num_rows, 1))


def pack_keys(keys: np.ndarray) -> bytes:
    """Compress sorted hashes using delta encoding."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    """Decode the hashes compressed by ``pack_keys``."""
    return np.cumsum(unpack(packed)[0].view(np.uint64))


def assign_key_shards(keys: np.ndarray, shards: range) -> np.ndarray:
    """Return each key's shard id, partitioning the key space into equal ranges."""
    return ((keys >> 32).view(np.int64) * len(shards) >> 32) + shards.start


def pieces(
    block: int, shards: range, keys: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    """Partition a block's sorted keys and their values into rows with the ``PIECES`` schema."""
    return _split_by_shard(block, assign_key_shards(keys, shards), keys, *values)


def unpack_values(rows: pa.Table, min_rows: int = 1) -> np.ndarray:
    """Unpack the values of pieces or responses and stack them horizontally, zero-filling missing rows."""
    matrices = [unpack(values) for values in rows["values"].to_pylist()]
    offsets = np.cumsum([0, *(matrix.shape[1] for matrix in matrices)])
    values = np.zeros((max([min_rows, *map(len, matrices)]), offsets[-1]), np.int64)
    for matrix, start, end in zip(matrices, offsets, offsets[1:]):
        values[: len(matrix), start:end] = matrix
    return values


def sum_by_key(
    shard: pa.Table, additive: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys of the given pieces, and their values summed by key.

    If ``additive`` is set, only that many leading value rows are summed. The remaining rows must
    be identical for a given key in all pieces.
    """
    keys, piece_indices = _distinct_keys(shard)
    return keys, _merge_values(shard, piece_indices, len(keys), additive)


def gather_responses(
    responses: pa.Table, shards: range, min_rows: int = 1
) -> np.ndarray:
    """Return the values that a block received from the given shards, in key order."""
    in_range = (pc.field("shard") >= shards.start) & (pc.field("shard") < shards.stop)
    return unpack_values(responses.filter(in_range).sort_by("shard"), min_rows)


def _split_by_shard(
    block: int, shard_ids: np.ndarray, keys: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    segments = [slice(*bounds) for bounds in zip(starts, [*starts[1:], len(keys)])]
    return pa.record_batch(
        {
            "block": np.full(len(segments), block, np.int64),
            "shard": shard_ids[starts],
            "keys": pa.array(
                [pack_keys(keys[segment]) for segment in segments], pa.binary()
            ),
            "values": pa.array(
                [pack(*(row[segment] for row in values)) for segment in segments],
                pa.binary(),
            ),
        }
    )


def _distinct_keys(shard: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys of the given pieces, and each piece's indices into them."""
    key_arrays = [unpack_keys(keys) for keys in shard["keys"].to_pylist()]
    keys, inverse = unique_with_inverse(np.concatenate(key_arrays))
    return keys, np.split(
        inverse, np.cumsum([len(piece_keys) for piece_keys in key_arrays])[:-1]
    )


def _merge_values(
    shard: pa.Table,
    piece_indices: list[np.ndarray],
    size: int,
    additive: int | None = None,
) -> np.ndarray:
    matrices = [unpack(values) for values in shard["values"].to_pylist()]
    merged = np.zeros((max(map(len, matrices)), size), np.int64)
    for values, indices in zip(matrices, piece_indices):
        for row_index, (total, row) in enumerate(zip(merged, values)):
            total[indices] = (
                total[indices] + row
                if additive is None or row_index < additive
                else row
            )
    return merged


def _build_responses(
    request_pieces: pa.Table, values: np.ndarray, piece_indices: list[np.ndarray]
) -> pa.Table:
    packed_values = pa.array(
        [pack(*values.take(indices, axis=1)) for indices in piece_indices], pa.binary()
    )
    return request_pieces.select(["block", "shard"]).append_column(
        "values", packed_values
    )
