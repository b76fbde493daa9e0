"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Shingles are counted across the corpus and ordered by frequency. Documents with too many unique
   shingles to reach the threshold are pruned, and identical shingle sets are deduplicated.
2. Two similar sets must share one of their rarest shingles (prefix filtering). The sets containing
   such a shingle are candidates, grouped under their lowest id (``host``), so each set is shuffled
   once per group rather than once per shingle.
3. Each candidate group is self-joined on a ``PrefixTree``. Oversized groups are split into
   partitions that are joined independently. Only candidates still outside the group's largest
   component are then compared with all the others, which avoids an all-pairs comparison of large
   near-duplicate clusters.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillworks.llm import packed
from tillworks.llm.arrays import (
    unique_with_inverse,
    mix64,
    segment_ids,
    concat_ranges,
    rolling_hashes,
    sorted_distinct,
    segment_starts,
    sum_by_group,
)
from tillworks.llm.prefix_tree import PrefixTree
from tillworks.llm.steps import stored, materialize_result
from tillworks.llm.words import WordBlock, iter_rows, materialize_text_blocks
from tillworks.operators.graphs import connected_components
from tillworks.operators.joins import lookup_join, spread, union_by_name

# Target partition size for oversized groups. Large sets reach the shingle limit with fewer sets.
SETS_PER_PARTITION = 256
SHINGLES_PER_PARTITION = 250_000

# Shingles rarely repeat within a block, so larger blocks would only use more memory.
_BLOCK_BYTES = 4 * 2**20


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    part_sets: int = SETS_PER_PARTITION,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the lowest id in the document's connected component. Two documents are
    connected if their shingle sets have a Jaccard similarity of at least ``min_percent`` percent.
    Words are split on whitespace, and a text shorter than ``shingle_words`` forms a single shingle.
    Texts are not truncated, and other columns are ignored. A null or blank text has no shingles and
    forms its own component. Duplicate rows get the same result, and a row with a null id gets a
    null component.
    """

    def compute() -> DataFrame:
        shingled, sets = _build_distinct_sets(documents, shingle_words, min_percent)
        roots = sets.join(
            _find_components(sets, min_percent, part_sets), "node", "left"
        )
        roots = roots.select("digest", F.coalesce("root", "node").alias("root"))
        component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
        with_roots = lookup_join(shingled, roots, "digest")
        return with_roots.select(
            "doc_id", "n_shingles", component_id.alias("component_id")
        )

    return materialize_result(documents.sparkSession, compute)


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    part_sets: int = SETS_PER_PARTITION,
) -> DataFrame:
    """Return similar pairs as ``doc_id``, a higher ``other_id``, ``intersection`` and ``union``.

    Documents with identical shingle sets are represented by the lowest id, and the rest are paired
    only with that representative. Rows with a null id or no words produce no pairs. The matching
    rules are those of ``find_near_duplicate_groups``, but the cost here is quadratic in the size of
    a group of non-identical near duplicates.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        *endpoints, overlaps = _build_prefix_tree(tile).links(min_percent)
        ids, sizes = (
            tile[name].to_numpy()[np.array(endpoints)]
            for name in ("node", "n_shingles")
        )
        columns = [
            ids.min(axis=0),
            ids.max(axis=0),
            overlaps,
            sizes.sum(axis=0) - overlaps,
        ]
        return pa.table(columns, ["doc_id", "other_id", "intersection", "union"])

    def compute() -> DataFrame:
        shingled, sets = _build_distinct_sets(documents, shingle_words, min_percent)
        tiles = _assign_tiles(
            _build_candidate_groups(sets, part_sets).withColumn("label", F.col("node"))
        )
        schema = "doc_id long, other_id long, intersection long, union long"
        pairs = _group_by_tile(tiles, sets).applyInArrow(find_tile_pairs, schema)
        exact_pairs = lookup_join(
            shingled, sets.select("digest", "node"), "digest", "inner"
        )
        exact_pairs = exact_pairs.select(
            "node", "doc_id", "n_shingles", "n_shingles"
        ).toDF(*pairs.columns)
        return (
            union_by_name(pairs, exact_pairs)
            .where(F.col("doc_id") < F.col("other_id"))
            .distinct()
        )

    return materialize_result(documents.sparkSession, compute)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns.

    If several rows share that id, one whose text sorts last is kept. Rows with a null id are
    dropped.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, min_percent)
    canonical_ids = groups.where(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    rows = documents.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    )
    return rows.withColumn("copy", row_number).where(F.col("copy") == 1).select("row.*")


def _build_distinct_sets(
    documents: DataFrame, shingle_words: int, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``_shingle_documents`` output and the distinct shingle sets that could match.

    Each distinct set has its lowest ``doc_id`` as ``node``.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("need a word per shingle, and a percentage from 1 to 100")
    spark = documents.sparkSession
    shingled = materialize_result(
        spark, lambda: _shingle_documents(documents, shingle_words, min_percent)
    )
    set_columns = (
        F.first(name).alias(name) for name in ("n_shingles", "shared", "rarest")
    )
    by_digest = shingled.dropna(subset=["doc_id", "shared"]).groupBy("digest")
    return shingled, stored(by_digest.agg(F.min("doc_id").alias("node"), *set_columns))


def _shingle_documents(
    documents: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Compute each document's ``n_shingles`` and a ``digest`` of its shingle set.

    Documents that could match also get ``shared``, the shingles that occur in other documents (most
    frequent first), and ``rarest``, the least frequent of those. Any two matching documents have at
    least one ``rarest`` shingle in common.
    """
    blocks = materialize_text_blocks(documents, _BLOCK_BYTES)
    total_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    route = packed.Route.for_keys(documents.sparkSession, total_words)
    shards = range(route.shards)

    def emit_block_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            keys, _, key_indices = _block_shingles(WordBlock.of_row(row), shingle_words)
            yield packed.pieces(row["block"], shards, keys, np.bincount(key_indices))

    def build_block_sets(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = WordBlock.of_row(rows.to_pylist()[0])
        keys, doc_indices, key_indices = _block_shingles(block, shingle_words)
        counts = packed.gather_responses(responses, shards)[0]
        return _build_ordered_sets(
            block.doc_ids,
            doc_indices,
            keys[key_indices],
            counts[key_indices],
            min_percent,
        )

    responses = stored(
        route.corpus_totals(blocks.mapInArrow(emit_block_counts, packed.PIECES))
    )
    schema = (
        "doc_id long, n_shingles long, digest binary, shared binary, rarest array<long>"
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(build_block_sets, schema)
    )


def _block_shingles(
    block: WordBlock, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted shingle hashes and distinct (document index, hash index) pairs."""
    padding = np.where(block.lengths > 0, shingle_words - block.lengths, 0).clip(min=0)
    pad_positions = np.repeat(np.cumsum(block.lengths), padding)
    words = np.insert(block.vocabulary[block.tokens], pad_positions, 0)
    lengths = block.lengths + padding
    shingle_counts = (lengths - shingle_words + 1).clip(min=0)
    shingles = rolling_hashes(words, shingle_words)[
        concat_ranges(segment_starts(lengths), shingle_counts)
    ]
    keys, key_indices = unique_with_inverse(shingles)
    return keys, *np.divmod(
        sorted_distinct(segment_ids(shingle_counts) << 32 | key_indices), 2**32
    )


def _build_ordered_sets(
    doc_ids: pa.Array,
    doc_indices: np.ndarray,
    shingles: np.ndarray,
    doc_freqs: np.ndarray,
    min_percent: int,
) -> pa.Table:
    """Build ``_shingle_documents`` rows from distinct shingles and their document frequencies."""
    set_sizes = np.bincount(doc_indices, minlength=len(doc_ids))
    n_shared = np.bincount(doc_indices[doc_freqs > 1], minlength=len(doc_ids))
    min_overlap = np.maximum(-(-min_percent * set_sizes // 100), 1)
    n_shared[n_shared < min_overlap] = 0
    n_rarest = (n_shared - min_overlap + 1).clip(min=0)

    # Store each shingle's rarity in its top byte so that all tasks use the same sort order.
    keep_mask = (doc_freqs > 1) & (n_shared[doc_indices] > 0)
    rarity = 255 - (6 * np.log2(doc_freqs[keep_mask] + 0.5)).astype(np.uint64).clip(
        max=255
    )
    sort_keys = rarity << 56 | shingles[keep_mask] >> 8
    sets = [np.sort(keys) for keys in np.split(sort_keys, np.cumsum(n_shared)[:-1])]
    digests = np.column_stack(
        [
            sum_by_group(doc_indices, hashes, len(set_sizes))
            for hashes in (shingles, mix64(shingles))
        ]
    )
    rarest = [
        keys[len(keys) - count :].view(np.int64) for keys, count in zip(sets, n_rarest)
    ]
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": set_sizes,
            "digest": pa.array([digest.tobytes() for digest in digests], pa.binary()),
            "shared": pa.array([keys.tobytes() or None for keys in sets], pa.binary()),
            "rarest": pa.array(rarest, pa.list_(pa.int64())),
        }
    )


def _build_candidate_groups(sets: DataFrame, part_sets: int) -> DataFrame:
    """Return each candidate ``node`` per ``host``, with its ``load`` as a partition fraction."""
    load = F.greatest(
        F.col("n_shingles") / SHINGLES_PER_PARTITION, F.lit(1 / part_sets)
    )
    postings = sets.select(
        "node",
        F.least(load, F.lit(0.5)).alias("load"),
        F.explode("rarest").alias("shingle"),
    )
    shingle_hosts = (
        postings.groupBy("shingle")
        .agg(F.min("node").alias("host"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    candidates = lookup_join(postings, shingle_hosts, "shingle", "inner").select(
        "host", "node", "load"
    )
    return stored(candidates.distinct())


def _find_components(sets: DataFrame, min_percent: int, part_sets: int) -> DataFrame:
    """Return the ``root`` of each ``node`` connected, directly or transitively, to a lower one."""
    candidates = _build_candidate_groups(sets, part_sets)
    partition_counts = candidates.groupBy("host").agg(
        F.ceil(F.sum("load")).alias("parts")
    )

    # Replicate the host to every partition of its group to connect its near duplicates across them.
    host_partitions = F.when(
        F.col("node") == F.col("host"), _index_range(F.col("parts"))
    )
    partitioned = lookup_join(candidates, partition_counts, "host").select(
        "host",
        "node",
        F.col("node").alias("label"),
        F.explode(
            host_partitions.otherwise(F.array(_hash_partition_id(F.col("parts"))))
        ).alias("tile"),
    )
    roots = connected_components(_find_tile_edges(partitioned, sets, min_percent))
    oversized_groups = stored(
        lookup_join(
            candidates, partition_counts.where(F.col("parts") > 1), "host", "semi"
        )
    )
    if oversized_groups.isEmpty():
        return roots
    labelled = oversized_groups.join(roots, "node", "left").withColumn(
        "label", F.coalesce("root", "node")
    )
    edges = _find_tile_edges(_assign_tiles(stored(labelled)), sets, min_percent)
    return connected_components(union_by_name(roots, edges))


def _assign_tiles(labelled: DataFrame) -> DataFrame:
    """Assign each group's candidates to tiles so that any two with different labels share one."""
    label_loads = labelled.groupBy("host", "label").agg(F.sum("load").alias("load"))
    group_stats = stored(
        label_loads.groupBy("host")
        .agg(
            F.max(F.struct("load", "label"))["label"].alias("main"),
            F.ceil(F.max("load")).alias("inner"),
            F.ceil(F.sum("load") - F.max("load")).alias("outer"),
        )
        .where(F.col("outer") > 0)
    )
    n_main_parts = F.col("inner")
    n_other_parts = F.col("outer")
    is_main = F.col("label") == F.col("main")
    partition_id = F.when(
        is_main, n_other_parts + _hash_partition_id(n_main_parts)
    ).otherwise(_hash_partition_id(n_other_parts))
    paired_partitions = _index_range(
        F.when(is_main, n_other_parts).otherwise(n_other_parts + n_main_parts)
    )
    replicated = spread(
        lookup_join(labelled, group_stats, "host", "inner"), "node"
    ).select(
        "host",
        "node",
        "label",
        partition_id.alias("part"),
        F.explode(paired_partitions).alias("other"),
    )
    tile = F.sort_array(F.array("part", "other"))
    return replicated.select("host", "node", "label", tile.alias("tile"))


def _find_tile_edges(tiles: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Self-join each tile and emit an edge from each non-root label to its lowest connected one."""

    def connect_tile(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        roots = _build_prefix_tree(tile).connect(labels, min_percent)
        return pa.table(
            {"node": labels[roots != labels], "root": roots[roots != labels]}
        )

    return _group_by_tile(tiles, sets).applyInArrow(
        connect_tile, "node long, root long"
    )


def _group_by_tile(tiles: DataFrame, sets: DataFrame) -> GroupedData:
    members = lookup_join(
        tiles, sets.select("node", "n_shingles", "shared"), "node", "inner"
    )
    return spread(members, "host", "tile").groupBy("host", "tile")


def _build_prefix_tree(tile: pa.Table) -> PrefixTree:
    ordered_sets = [
        np.frombuffer(buffer, np.uint64) for buffer in tile["shared"].to_pylist()
    ]
    return PrefixTree(ordered_sets, tile["n_shingles"].to_numpy())


def _hash_partition_id(n_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("host", "node"), n_partitions)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)
