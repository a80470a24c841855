"""Breadth-first search and value propagation over a bipartite graph.

Each link connects a ``node`` to a shared entity, or ``via``, such as a user to a device. Node pairs
are never generated, so cost stays linear in the links even for a via with millions of nodes. These
graphs have many small connected components and a few large ones. Small components are packed into
blocks and processed in a single shuffle regardless of depth; large ones are processed iteratively
with salted joins.
"""

from collections import defaultdict
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgate.operators.components import factorize, pack_small_components
from riskgate.operators.skew import HotKeys
from riskgate.session import LoopState, materialize

# The search checks for components that have become small after 1, 4, 16, ... iterations.
REPACK_FACTOR = 4


def nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    Runs a multi-source breadth-first search, breaking ties by the lowest source. Each via is
    removed once visited, so the remaining graph shrinks and splits into smaller components.
    """
    frontier = sources.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("source")
    )
    frontier = materialize(frontier)
    results = [frontier]
    repack_at = 1
    state = LoopState(links.sparkSession, "search")
    hot_nodes, hot_vias = (HotKeys.of(links, [key]) for key in ("node", "via"))
    min_source = F.min("source").alias("source")

    for hops in count(1):
        visited_vias = (
            hot_nodes.join(links, frontier, "via").groupBy("via").agg(min_source)
        )
        marked_links = state.advance(hot_vias.join(links, visited_vias, "node", "left"))
        reached = marked_links.dropna(subset="source").groupBy("node")
        reached = reached.agg(F.lit(hops).alias("hops"), min_source)
        frontier = materialize(reached.join(frontier, "node", "left_anti"))
        if frontier.isEmpty():
            break
        results.append(frontier)
        links = marked_links.where(F.isnull("source")).drop("source")
        if hops == repack_at:
            small_components, links = pack_small_components(links)
            seeded = hot_nodes.join(small_components, frontier, "via", "left")
            results.append(
                seeded.groupBy("block").applyInPandas(_bfs_block, frontier.schema)
            )
            repack_at *= REPACK_FACTOR
        if links.isEmpty():
            break
    return reduce(DataFrame.union, results)


def propagate_values(
    links: DataFrame, initial_df: DataFrame, iterations: int, self_weight: float
) -> DataFrame:
    """Propagate each node's initial value (``own``) and add the result as ``value``.

    In each iteration, every via takes the mean of its nodes. Every node then takes a weighted
    average of its initial value and the mean of its vias. Isolated nodes keep their exact initial
    value.
    """

    def propagate_in_block(block: pd.DataFrame) -> pd.DataFrame:
        return _propagate_block(block, iterations, self_weight)

    small_components, large_components = pack_small_components(links)
    hot_nodes = HotKeys.of(links, ["node"])
    schema = initial_df.select("node", F.col("own").alias("value")).schema
    propagated = (
        hot_nodes.join(small_components, initial_df, "via")
        .groupBy("block")
        .applyInPandas(propagate_in_block, schema)
    )
    if not large_components.isEmpty():
        seeded = materialize(hot_nodes.join(large_components, initial_df, "via"))
        propagated = propagated.union(
            _propagate_by_joins(seeded, iterations, self_weight)
        )
    return initial_df.join(propagated, "node", "left").withColumn(
        "value", F.coalesce("value", "own")
    )


def _bfs_block(links: pd.DataFrame) -> pd.DataFrame:
    """Finish the search in memory for complete components, starting from nodes with a source."""
    vias_by_node = defaultdict(list)
    nodes_by_via = defaultdict(list)
    for node, via in zip(links["node"], links["via"]):
        vias_by_node[node].append(via)
        nodes_by_via[via].append(node)

    seeds = links.dropna(subset="source").drop_duplicates("node").sort_values("source")
    # The queue stays ordered by hops, then source, so the first visit to a node is optimal.
    queue = list(zip(seeds["node"], seeds["hops"].astype(int), seeds["source"]))
    visited = set(seeds["node"])
    for node, hops, source in queue:
        for via in vias_by_node[node]:
            unvisited = set(nodes_by_via.pop(via, ())) - visited
            visited |= unvisited
            queue.extend((neighbour, hops + 1, source) for neighbour in unvisited)
    return pd.DataFrame(queue[len(seeds) :], columns=["node", "hops", "source"])


def _propagate_block(
    links: pd.DataFrame, iterations: int, self_weight: float
) -> pd.DataFrame:
    def mean_by(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return (np.bincount(group_ids, values) / np.bincount(group_ids))[group_ids]

    nodes, vias = (factorize(links[name].to_numpy())[0] for name in ("node", "via"))
    current = initial = links["own"].to_numpy()
    for _ in range(iterations):
        current = self_weight * initial + (1 - self_weight) * mean_by(
            nodes, mean_by(vias, current)
        )
    return links[["node"]].assign(value=current).drop_duplicates("node")


def _propagate_by_joins(
    links: DataFrame, iterations: int, self_weight: float
) -> DataFrame:
    hot_nodes, hot_vias = (HotKeys.of(links, [key]) for key in ("node", "via"))
    state = LoopState(links.sparkSession, "diffusion")
    values = links.groupBy("node").agg(F.max("own").alias("value"))
    weighted_avg = self_weight * F.max("own") + (1 - self_weight) * F.avg("value")
    for _ in range(iterations):
        by_via = hot_nodes.join(links, values, "via").groupBy("via")
        with_via_means = hot_vias.join(
            links, by_via.agg(F.avg("value").alias("value")), "node"
        )
        values = state.advance(
            with_via_means.groupBy("node").agg(weighted_avg.alias("value"))
        )
    return values
