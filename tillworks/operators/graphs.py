"""Iterative graph algorithms over edge DataFrames."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup_join, union_by_name, estimate_num_tasks
from tillworks.sources.folders import materialize

# Power iterations between materializations. Divisible by cycle lengths 2 and 3.
_STEPS = 6
# Out-degree above which a node is treated as a hub.
HUB_EDGES = 50_000
# Sentinel block id for hubs, which are replicated to every block.
_EVERY_BLOCK = -1


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest node, the ``root``.

    Roots are omitted from the result. This is the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the number of iterations is logarithmic
    in the length of the longest path, and the edge count never increases.
    """
    endpoints = F.greatest(*links.columns).alias("high"), F.least(*links.columns).alias(
        "low"
    )
    edges = materialize(
        links.select(*endpoints).where(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` from edges of ``source``, ``node`` and ``weight``.

    The random walk follows an edge with probability ``damping``. Otherwise, or at a dangling node,
    it teleports to any node. Scores are proportional to the solution of ``x = 1 + damping * P'x``.
    If an iteration changes no entry of ``x`` by more than ``r``, every entry is within a factor
    ``1 +- r`` of that solution, so ``tolerance`` bounds the relative error for every node.

    The graph is partitioned once into blocks of bounded size. Each iteration then shuffles one
    array of partial sums per pair of blocks, instead of one row per edge.
    """
    blocks, count = _partition_graph(nodes, edges, damping)
    scores = blocks.select("block", F.col("base").alias("score"))
    previous_residual, extrapolated = math.inf, False
    while True:
        scores = materialize(_walk(scores, blocks, count))
        residual, total_mass, mean_teleport = scores.agg(
            F.max("moved"),
            F.sum("mass"),
            F.try_divide(F.sum("jumps"), F.sum("jumpers")),
        ).first()
        if residual is None or residual <= tolerance / (2 + tolerance):
            scored_blocks = blocks.select("block", "node", "own").join(
                scores.hint("merge"), "block"
            )
            node_scores = scored_blocks.select(
                F.inline(F.arrays_zip("node", "own", "score"))
            ).where("own")
            return node_scores.select(
                "node", (F.col("score") / F.lit(total_mass)).alias("score")
            )
        # At convergence the mean teleport mass is 1, so rescaling to that removes most of the error.
        decay = 0.0
        scale = mean_teleport
        slowest_decay = damping**_STEPS
        if not extrapolated and math.isclose(
            residual / previous_residual, slowest_decay, rel_tol=0.2
        ):
            # The remaining error is in closed cycles and decays at a known rate, so it can be
            # subtracted (Haveliwala et al., "Computing PageRank using Power Extrapolation", 2003).
            decay = slowest_decay
            scale = 1 - slowest_decay
            extrapolated = True
        scores = scores.select("block", _update_scores(decay, scale))
        previous_residual = residual


def _update_scores(decay: float, scale: float) -> Column:
    scores = F.zip_with(
        "score",
        "walk_before",
        lambda current, previous: (current - decay * previous) / scale,
    )
    return scores.alias("score")


def _partition_graph(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> tuple[DataFrame, int]:
    """Partition the graph, returning one row of arrays per ``block`` and the number of blocks.

    A block holds a subset of the nodes and their outgoing edges. A hub's edges are co-located with
    their target nodes instead, and only one of its replicas is flagged ``own``. An edge is encoded
    as its ``source`` index into ``node``, its damped and normalised weight (``share``), and its
    index (``slot``) into ``target``. Targets are grouped by ``address``, their destination block.
    """
    endpoints = edges.select(
        F.posexplode(F.array("node", "source")).alias("leaves", "node"), "weight"
    )
    node_stats = materialize(
        union_by_name(nodes.select("node", F.lit(1.0).alias("base")), endpoints)
        .groupBy("node")
        .agg(
            F.zeroifnull(F.sum("base")).alias("base"),
            F.zeroifnull(F.sum("leaves")).alias("out_edges"),
            F.sum(F.col("leaves") * F.col("weight")).cast("double").alias("out_weight"),
            F.bool_or(~F.col("leaves").eqNullSafe(1)).alias("reached"),
        )
    )
    graph_size = node_stats.agg(F.zeroifnull(F.sum(F.col("out_edges") + 1))).first()[0]
    count = estimate_num_tasks(nodes.sparkSession, graph_size)
    node_type = node_stats.schema["node"].dataType

    def get_block_id(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast(node_type)), F.lit(count))

    is_hub = F.col("out_edges") > HUB_EDGES
    hubs = F.broadcast(
        node_stats.where(is_hub).select("node", F.lit(True).alias("to_hub"))
    )
    routed_edges = edges.join(hubs, "node", "left").join(
        hubs.toDF("source", "from_hub"), "source", "left"
    )
    routed_edges = routed_edges.select(
        F.when(F.col("from_hub"), get_block_id("node"))
        .otherwise(get_block_id("source"))
        .alias("block"),
        F.when(F.col("to_hub"), _EVERY_BLOCK)
        .otherwise(get_block_id("node"))
        .alias("address"),
        F.col("source").cast(node_type).alias("source"),
        F.col("node").cast(node_type).alias("target"),
        F.col("weight").cast("double").alias("weight"),
    )
    routed_nodes = node_stats.withColumn(
        "block", F.when(is_hub, _EVERY_BLOCK).otherwise(get_block_id("node"))
    )
    is_primary = F.col("reached") & (F.col("block") == get_block_id("node"))
    replicas = _replicate_to_blocks(routed_nodes, count).withColumn("own", is_primary)

    def pack_block(block_nodes: pa.Table, block_edges: pa.Table) -> pa.Table:
        block_edges = block_edges.sort_by("address")
        source_idx = pc.index_in(
            block_edges["source"], block_nodes["node"].combine_chunks()
        ).to_numpy()
        targets = block_edges["target"].combine_chunks().dictionary_encode("encode")
        dest_blocks, first_idx = np.unique(
            block_edges["address"].to_numpy(), return_index=True
        )
        offsets = [*targets.indices.to_numpy()[first_idx], len(targets.dictionary)]
        arrays = {
            **{
                name: block_nodes[name].combine_chunks()
                for name in ("node", "own", "base")
            },
            # Fraction of a node's score that teleports instead of following its edges.
            "jumping": np.where(
                block_nodes["out_edges"].to_numpy() > 0, 1 - damping, 1.0
            ),
            "source": source_idx,
            "share": damping
            * block_edges["weight"].to_numpy()
            / block_nodes["out_weight"].to_numpy()[source_idx],
            "slot": targets.indices,
            "target": pa.ListArray.from_arrays(offsets, targets.dictionary),
            "address": dest_blocks,
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(v)], v) for name, v in arrays.items()
        }
        return pa.table({"block": block_nodes["block"][:1], **row})

    id_array_type = f"array<{node_type.simpleString()}>"
    schema = (
        f"block bigint, node {id_array_type}, own array<boolean>, base array<double>, jumping array<double>, "
        f"source array<int>, share array<double>, slot array<int>, target array<{id_array_type}>, "
        "address array<bigint>"
    )
    blocks = (
        replicas.groupBy("block")
        .cogroup(routed_edges.groupBy("block"))
        .applyInArrow(pack_block, schema)
    )
    return materialize(blocks, options={"parquet.enable.dictionary": "false"}), count


def _walk(scores: DataFrame, blocks: DataFrame, count: int) -> DataFrame:
    """Run ``_STEPS`` power iterations, returning each block's old and new scores and residual."""

    def flatten(table: pa.Table, name: str) -> np.ndarray:
        return pc.list_flatten(table[name]).to_numpy()

    def build_row(block: pa.Table, **arrays: np.ndarray) -> dict:
        columns = {
            name: pa.ListArray.from_arrays([0, len(v)], v) for name, v in arrays.items()
        }
        return {"block": block["block"], **columns}

    def aggregate_messages(block: pa.Table, messages: pa.Table) -> np.ndarray:
        nodes = pc.list_flatten(block["node"]).combine_chunks()
        target_idx = pc.index_in(pc.list_flatten(messages["target"]), nodes).to_numpy()
        return flatten(block, "base") + np.bincount(
            target_idx, flatten(messages, "inflow"), len(nodes)
        )

    def propagate_scores(block: pa.Table, messages: pa.Table) -> pa.Table:
        is_first = "inflow" not in messages.column_names
        score = (
            flatten(messages, "score")
            if is_first
            else aggregate_messages(block, messages)
        )
        state = build_row(
            block,
            score=score,
            walk_before=score if is_first else flatten(messages, "walk_before"),
        )
        sums = np.bincount(
            flatten(block, "slot"),
            score[flatten(block, "source")] * flatten(block, "share"),
        )
        targets = pc.list_flatten(block["target"]).combine_chunks()
        inflow = pa.ListArray.from_arrays(targets.offsets, sums.astype(float))
        outgoing = {
            "block": flatten(block, "address"),
            "target": targets,
            "inflow": inflow,
        }
        return pa.concat_tables(
            [pa.table(state), pa.table(outgoing)], promote_options="default"
        )

    def finalize_scores(block: pa.Table, messages: pa.Table) -> pa.Table:
        score = aggregate_messages(block, messages)
        is_primary = flatten(block, "own")
        base = flatten(block, "base")
        stats = {
            "moved": [np.abs(score - flatten(messages, "score")).max()],
            "mass": [score[is_primary].sum()],
            "jumps": [(score * base * flatten(block, "jumping"))[is_primary].sum()],
            "jumpers": [np.count_nonzero(base[is_primary])],
        }
        return pa.table(
            build_row(block, score=score, walk_before=flatten(messages, "walk_before"))
            | stats
        )

    def cogroup_with_blocks(messages: DataFrame, *columns: str):
        block_columns = (
            F.col(name).alias(name) for name in ("block", "node", "base", *columns)
        )
        return (
            blocks.select(*block_columns)
            .groupBy("block")
            .cogroup(messages.groupBy("block"))
        )

    state_schema = "block bigint, score array<double>, walk_before array<double>"
    message_schema = (
        f"target {blocks.schema['node'].dataType.simpleString()}, inflow array<double>"
    )
    for _ in range(_STEPS):
        cogrouped = cogroup_with_blocks(
            scores, "source", "share", "slot", "target", "address"
        )
        scores = _replicate_to_blocks(
            cogrouped.applyInArrow(
                propagate_scores, f"{state_schema}, {message_schema}"
            ),
            count,
        )
    stats_schema = "moved double, mass double, jumps double, jumpers bigint"
    return cogroup_with_blocks(scores, "own", "jumping").applyInArrow(
        finalize_scores, f"{state_schema}, {stats_schema}"
    )


def _replicate_to_blocks(rows: DataFrame, count: int) -> DataFrame:
    """Replicate rows marked ``_EVERY_BLOCK`` to all blocks, leaving other rows unchanged."""
    all_block_ids = F.when(
        F.col("block") == _EVERY_BLOCK, F.sequence(F.lit(0), F.lit(count - 1))
    )
    return rows.withColumn(
        "block", F.explode(all_block_ids.otherwise(F.array("block")))
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    rewired = lookup_join(edges, min_neighbours, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )
    return rewired.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the minimum of its neighbourhood."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _get_min_neighbours(edges), "high", "inner")
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    return (
        edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.max("is_high").alias("is_high"))
        .where((F.col("is_high") == 1) & (F.col("degree") > 1))
        .isEmpty()
    )
