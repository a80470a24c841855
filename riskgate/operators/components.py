"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to a representative in its component and relabels the edges with
those representatives. New random priorities shrink the graph geometrically regardless of topology,
so even a long chain converges in a logarithmic number of iterations. Each task contracts whole
blocks of edges, and a single task finishes the graph once the edge count fits in one block.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgate.operators.skew import HotKeys, skew_join, broadcast_or_skew_join
from riskgate.session import (
    MAX_BLOCK_EDGES,
    LoopState,
    materialize,
    get_shuffle_partitions,
    get_size_setting,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    A component is identified by one of its members. Nodes with only self-loops are excluded.
    """
    state = LoopState(edges.sparkSession, "components")
    limit = get_size_setting(edges.sparkSession, MAX_BLOCK_EDGES)
    edges, mappings = _drop_self_loops(edges), []
    while True:
        edges = state.advance(edges)
        num_blocks = edges.count() // limit + 1
        labels = materialize(
            _select_representatives(edges, num_blocks, limit, seed=len(mappings))
        )
        mappings.append(labels.drop("disputed"))
        if num_blocks == 1 or labels.where("disputed").isEmpty():
            break
        edges = _drop_self_loops(_contract_edges(edges, mappings[-1])).distinct()

    resolved = mappings.pop()
    for mapping in reversed(mappings):
        joined = skew_join(
            mapping, resolved.toDF("component", "final"), ["component"], "node", "left"
        )
        final_component = F.coalesce("final", "component").alias("component")
        resolved = materialize(joined.select("node", final_component))
    return resolved


def star_edges(links: DataFrame) -> DataFrame:
    """Build edges from each ``node`` to the smallest node with the same ``via``."""
    hubs = links.groupBy("via").agg(
        F.min("node").alias("hub"), F.count("*").alias("nodes")
    )
    stars = skew_join(links, hubs.where(F.col("nodes") > 1), ["via"], "node")
    return stars.select("node", "hub").toDF("a", "b")


def pack_small_components(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct ``(node, via)`` links by whether their component fits in one task.

    The first DataFrame holds the links of small components, with each component assigned to a
    single ``block``. The second holds the links of large components. Nodes that share no ``via``
    with another node are excluded from both.
    """
    spark = links.sparkSession
    limit = get_size_setting(spark, MAX_BLOCK_EDGES)
    components = connected_components(star_edges(links))
    labelled = materialize(skew_join(links, components, ["node"], "via"))

    num_links = labelled.count()
    num_blocks = max(get_shuffle_partitions(spark), num_links // limit)
    block = F.pmod(F.xxhash64("component"), F.lit(num_blocks)).alias("block")
    if num_links <= limit:
        return labelled.select(*links.columns, block), links.limit(0)

    large_components = (
        labelled.groupBy("component").count().where(F.col("count") > limit)
    )
    joined = broadcast_or_skew_join(
        labelled, large_components, ["component"], "node", "left"
    )
    return (
        joined.where(F.isnull("count")).select(*links.columns, block),
        joined.where(F.isnotnull("count")).select(*links.columns),
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as integers by first appearance; return the codes and the unique values.

    ``pandas.factorize`` would treat strings that differ only after a NUL character as equal.
    """
    code_by_value = {}
    codes = [
        code_by_value.setdefault(value, len(code_by_value)) for value in values.tolist()
    ]
    return np.array(codes, dtype=np.int64), np.array(
        list(code_by_value), dtype=values.dtype
    )


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints)


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_a = HotKeys.of(edges, ["a"]).join(
        edges, mapping.toDF("a", "new_a"), spread_by="b"
    )
    mapped_both = HotKeys.of(edges, ["b"]).join(
        mapped_a, mapping.toDF("b", "new_b"), spread_by="a"
    )
    return mapped_both.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))


def _select_representatives(
    edges: DataFrame, num_blocks: int, limit: int, seed: int
) -> DataFrame:
    """Select each node's lowest-priority representative; set ``disputed`` if blocks disagree."""
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.withColumns(
        {f"{end}_priority": F.xxhash64(F.lit(seed), end) for end in "ab"}
    )
    contract = partial(_contract_blocks, limit=limit)
    schema = f"node {node_type}, priority long, component {node_type}"
    if num_blocks == 1:
        candidates = ranked.coalesce(1).mapInPandas(contract, schema)
        return candidates.select("node", "component", F.lit(False).alias("disputed"))

    # Range partitioning co-locates a node's edges, so more nodes merge, but still splits the edges
    # of a very high-degree node. Sorting ensures that a retried task builds the same blocks.
    num_partitions = min(num_blocks, get_shuffle_partitions(edges.sparkSession))
    ordered = ranked.repartitionByRange(num_partitions, "a", "b").sortWithinPartitions(
        "a", "b"
    )
    candidates = ordered.mapInPandas(contract, schema)
    candidate = F.struct("priority", "component")
    return candidates.groupBy("node").agg(
        F.min(candidate)["component"].alias("component"),
        (F.min(candidate) != F.max(candidate)).alias("disputed"),
    )


def _contract_blocks(
    batches: Iterator[pd.DataFrame], limit: int
) -> Iterator[pd.DataFrame]:
    block = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= limit:
            yield _contract_block(pd.concat(block))
            block = []
    if block:
        yield _contract_block(pd.concat(block))


def _contract_block(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the lowest-priority node reachable within the block."""
    nodes = np.concatenate([edges["a"], edges["b"]])
    priorities = np.concatenate([edges["a_priority"], edges["b_priority"]])
    priority_order = np.argsort(priorities)
    codes = np.empty(len(nodes), dtype=np.int64)
    codes[priority_order], ids = factorize(nodes[priority_order])
    priority_by_code = np.empty(len(ids), dtype=np.int64)
    priority_by_code[codes] = priorities

    left, right = np.split(codes, 2)
    root = np.arange(len(ids))
    while (root[left] != root[right]).any():
        endpoint_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame(
        {"node": ids, "priority": priority_by_code[root], "component": ids[root]}
    )
