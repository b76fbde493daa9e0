"""Approximate maximum inner product search using a compact random projection index.

Vectors are projected onto a few Gaussian axes and indexed in a kd-tree. A query scores candidates
in order of projected distance, until a chi-square early termination test shows that the rest are
unlikely to improve the result (Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in
High Dimensional Euclidean Space with a Tiny Index", 2014).

The top levels of the tree partition the table into cells, stored as shards of bounded size. A query
searches its nearest shard first, and is then routed only to the shards that the test cannot prune.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import mix64, segment_ids, concat_ranges, segment_starts
from tillworks.llm.kd_tree import (
    KdTree,
    GaussianProjection,
    KDTreeShard,
    squared_box_distances,
)
from tillworks.llm.steps import draw, stored, with_struct_fields
from tillworks.operators.joins import lookup_join, spread, union_by_name
from tillworks.operators.ranking import top_n_per_group

# Approximate number of vector components per index shard, and per block of queries.
VALUES_PER_SHARD = 2**19

_QUERY_BATCH_SIZE = 1024


class _CellBounds(NamedTuple):
    """The bounding box of each cell's projected vectors, and the cell's shard count."""

    lows: np.ndarray
    highs: np.ndarray
    shards: np.ndarray


@dataclass(frozen=True)
class VectorIndex:
    """Indexed ``rows`` of ``vec_id``, ``embedding`` and ``shard``, with query routing metadata."""

    rows: DataFrame
    projection: GaussianProjection
    cells: _CellBounds
    shard_rows: int


def build_index(
    embeddings: DataFrame,
    num_axes: int = 10,
    confidence: float = 0.95,
    sample_rows: int = 50_000,
    shard_values: int = VALUES_PER_SHARD,
    seed: int = 0,
) -> VectorIndex:
    """Index all rows of ``vec_id`` and ``embedding``, sampling only to fit the cell boundaries.

    Each true neighbour is found with a probability of at least ``confidence``. Rows with a null id
    are dropped, as are vectors that are null, zero or contain a null or non-finite component.
    Short vectors are zero-padded, and duplicate ids keep the lexicographically greatest vector.
    """
    if num_axes < 2 or num_axes % 2 or not 0 < confidence < 1:
        raise ValueError(
            "need an even number of axes, and a confidence between 0 and 1"
        )
    vectors_df = stored(_clean_embeddings(embeddings))
    num_vectors, dimensions, max_norm = vectors_df.agg(
        F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(_squared_norm()))
    ).first()
    projection = GaussianProjection.draw(
        dimensions or 1, max_norm or 1.0, num_axes, confidence, seed
    )
    shard_rows = max(shard_values // (dimensions or 1), 1)

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return _to_list_array(projection.of_vectors(_to_matrix(embeddings, dimensions)))

    sampled_df = vectors_df.where(draw("vec_id") * num_vectors < sample_rows).orderBy(
        draw("vec_id")
    )
    sample = sampled_df.select(project("embedding")).limit(sample_rows).toArrow()[0]
    cell_tree = KdTree.fit(
        _to_matrix(sample, num_axes),
        min(math.ceil(num_vectors / shard_rows), len(sample) // 16),
    )

    @F.arrow_udf("point array<double>, cell long")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        points = projection.of_vectors(_to_matrix(embeddings, dimensions))
        columns = {"point": _to_list_array(points), "cell": cell_tree.leaves_of(points)}
        return pa.record_batch(columns).to_struct_array()

    assigned_df = stored(
        with_struct_fields(vectors_df, assign_cells("embedding"), "point", "cell")
    )
    coordinates = [F.col("point")[axis] for axis in range(num_axes)]
    cell_stats = assigned_df.groupBy("cell").agg(
        F.array(*map(F.min, coordinates)).alias("lows"),
        F.array(*map(F.max, coordinates)).alias("highs"),
        F.ceil(F.count("*") / shard_rows).alias("shards"),
    )
    cell_stats = cell_stats.toArrow().sort_by("cell")
    shard_counts = cell_stats["shards"].to_numpy()
    shard_offsets = cell_stats.select(["cell", "shards"]).append_column(
        "first", pa.array(segment_starts(shard_counts))
    )
    # Safe to broadcast: the number of cells is bounded by the sample size.
    joined_df = assigned_df.join(
        F.broadcast(embeddings.sparkSession.createDataFrame(shard_offsets)), "cell"
    )
    shard_id = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("shards"))
    sharded_df = joined_df.select("vec_id", "embedding", shard_id.alias("shard"))
    cells = _CellBounds(
        _to_matrix(cell_stats["lows"], num_axes),
        _to_matrix(cell_stats["highs"], num_axes),
        shard_counts,
    )
    return VectorIndex(sharded_df, projection, cells, shard_rows)


def find_nearest_neighbours(
    queries: DataFrame, index: VectorIndex, k: int = 20
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1. The score is the double-precision inner product, and ties go to the lower id.
    A query never matches the row with its own id. Queries are cleaned as in ``build_index``, other
    columns are ignored, and a query without candidates produces no rows.
    """
    initial_bounds = {"floor": F.lit(-math.inf), "home": F.lit(-1).cast("long")}
    first_pass_df = stored(
        _route(_clean_embeddings(queries).withColumns(initial_bounds), index)
    )
    first_results_df = stored(_search_shards(first_pass_df, index, k))

    kth_score = F.when(F.count("*") == k, F.min("score"))
    thresholds_df = first_results_df.groupBy(F.col("query_id").alias("vec_id")).agg(
        kth_score.alias("kth")
    )
    bounds = {"floor": F.coalesce("kth", "floor"), "home": F.col("shard")}
    second_pass_df = stored(
        _route(
            first_pass_df.join(thresholds_df, "vec_id", "left").withColumns(bounds),
            index,
        )
    )
    candidates_df = union_by_name(
        first_results_df, _search_shards(second_pass_df, index, k)
    )
    ranked_df = top_n_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    df = df.where((_squared_norm() > 0) & (_squared_norm() < math.inf)).dropna()
    return df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _squared_norm() -> Column:
    return F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x)


def _route(queries: DataFrame, index: VectorIndex) -> DataFrame:
    """Route each query to its nearest shard or, if ``home`` is set, to all other shards in range."""
    projection, cells = index.projection, index.cells
    shard_offsets = segment_starts(cells.shards)

    def select_shards(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        vectors = _to_matrix(batch["embedding"], len(projection.matrix) - 1)
        distances = squared_box_distances(
            projection.of_queries(vectors), cells.lows, cells.highs
        )
        home_shards = batch["home"].to_numpy()
        if home_shards[0] < 0:
            nearest_cells = distances.argmin(axis=1)
            id_hashes = mix64(batch["vec_id"].to_numpy().view(np.uint64)).view(np.int64)
            return (
                np.arange(len(home_shards)),
                shard_offsets[nearest_cells] + id_hashes % cells.shards[nearest_cells],
            )
        squared_radii = projection.reach(vectors, batch["floor"].to_numpy())
        row_idx, cell_idx = np.nonzero(distances <= squared_radii[:, None])
        row_idx = np.repeat(row_idx, cells.shards[cell_idx])
        shard_ids = concat_ranges(shard_offsets[cell_idx], cells.shards[cell_idx])
        return (
            row_idx[shard_ids != home_shards[row_idx]],
            shard_ids[shard_ids != home_shards[row_idx]],
        )

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_size = max(2**15 // max(cells.shards.sum(), 1), 1)
        for batch in batches:
            for start in range(
                0, batch.num_rows if len(shard_offsets) else 0, slice_size
            ):
                row_idx, shard_ids = select_shards(batch.slice(start, slice_size))
                yield batch.take(row_idx + start).append_column(
                    "shard", pa.array(shard_ids)
                )

    schema = "vec_id long, embedding array<double>, floor double, home long, shard long"
    return queries.select("vec_id", "embedding", "floor", "home").mapInArrow(
        route_batches, schema
    )


def _search_shards(routed_df: DataFrame, index: VectorIndex, k: int) -> DataFrame:
    """Return each routed query's top ``k`` within its shard.

    To limit skew, queries are salted into blocks and a hot shard is replicated to each block.
    """
    projection = index.projection
    dimensions = len(index.projection.matrix) - 1
    block_counts_df = routed_df.groupBy("shard").agg(
        F.ceil(F.count("*") / index.shard_rows).alias("blocks")
    )
    block_id = F.pmod(F.xxhash64("vec_id", "shard"), F.col("blocks"))
    salted_queries_df = lookup_join(routed_df, block_counts_df, "shard").withColumn(
        "block", block_id
    )
    all_block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    replicated_index_df = lookup_join(
        index.rows, block_counts_df, "shard", "inner"
    ).withColumn("block", all_block_ids)

    def search_block(table: pa.Table) -> pa.Table:
        is_query = table["floor"].is_valid()
        queries = table.filter(is_query)
        vectors = table.filter(pc.invert(is_query))
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if queries.num_rows and vectors.num_rows:
            matrix = _to_matrix(vectors["embedding"], dimensions)
            shard = KDTreeShard(vectors["vec_id"].to_numpy(), matrix, projection)
            for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
                query_ids = batch["vec_id"].to_numpy()
                min_scores = batch["floor"].to_numpy()
                query_matrix = _to_matrix(batch["embedding"], dimensions)
                query_idx, neighbour_ids, scores = shard.search(
                    query_ids, query_matrix, min_scores, k
                )
                results.append((query_ids[query_idx], neighbour_ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    combined_df = union_by_name(salted_queries_df, replicated_index_df).select(
        "shard", "block", "vec_id", "embedding", "floor"
    )
    by_block = spread(combined_df, "shard", "block").groupBy("shard", "block")
    return by_block.applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix, truncating or zero-padding each row to ``width``."""
    lengths = pc.list_value_length(list_array).to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=width)))
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        list_array
    ).to_numpy()
    return matrix[:, :width]


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
