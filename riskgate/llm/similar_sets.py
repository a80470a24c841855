"""Cluster similar sets that share a bucket, without materializing candidate pairs.

Each task compares the sets in one *tile* by matrix multiplication and emits only a spanning forest.
A small bucket is a single tile. A large bucket is first split into slices, with a few anchor sets
replicated to each, which connects a cluster of near-duplicates in linear time. An exact second pass
then compares each set outside the largest component with all other sets. If there are many such
sets, components that share too few tokens with the others are pruned first. The cost is therefore
quadratic only in the number of sets that fall just below the similarity threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgate.operators.components import connected_components
from riskgate.operators.selection import top_per_group
from riskgate.operators.skew import broadcast_if_small, skew_join
from riskgate.session import materialize

MATRIX_CELLS = 2**22
# Buckets with the same minimum node id and slice count are merged into one group.
GROUP_KEYS = ["hub", "slices"]
# Counting shared tokens costs about as much as comparing this many slices with all the others.
MAX_UNSCREENED_SLICES = 8


@dataclass(frozen=True)
class SetLinker:
    """Links sets whose Jaccard similarity is at least ``threshold``.

    The other settings control task size and never cause a link within a bucket to be missed.
    """

    threshold: float
    slice_sets: int = 128
    slice_tokens: int = 2**18
    anchors: int = 8

    def members(self, buckets: DataFrame) -> DataFrame:
        """Group the nodes that share a bucket, given rows of ``bucket``, ``node`` and set ``size``.

        Merging buckets into groups means near-duplicates are compared once, not once per bucket.
        """
        n_slices = F.pow(2, F.ceil(F.log2(self._slices(F.lit(True))))).cast("long")
        bucket_stats = buckets.groupBy("bucket").agg(
            F.min("node").alias("hub"),
            F.max("node").alias("last"),
            n_slices.alias("slices"),
        )
        members = skew_join(
            buckets, bucket_stats.where("hub < last"), ["bucket"], "node"
        )
        return materialize(members.select(*GROUP_KEYS, "node", "size").distinct())

    def components(
        self, members: DataFrame, token_sets: DataFrame, known: DataFrame
    ) -> DataFrame:
        """Find connected components from similar pairs within groups and ``known`` edges (a, b).

        ``token_sets`` is a materialized table of each member ``node`` and its distinct integer
        ``tokens``.
        """
        members = members.withColumn("slice", _assign_slice("slices"))
        large_group_members = members.where("slices > 1")
        anchors = top_per_group(
            large_group_members, GROUP_KEYS, ["node"], self.anchors, "rank"
        )
        tiles = members.unionByName(_replicate_to_slices(anchors.drop("rank"))).drop(
            "size"
        )
        components = connected_components(self._compare(tiles, token_sets).union(known))
        if large_group_members.isEmpty():
            return components

        unresolved = self._undecided(large_group_members, components)
        if unresolved.isEmpty():
            return components
        needs_pruning = F.col("outside_share") * F.col("slices") > MAX_UNSCREENED_SLICES
        if not unresolved.where(needs_pruning).isEmpty():
            candidates = self._contenders(unresolved.where(needs_pruning), token_sets)
            unresolved = unresolved.where(~needs_pruning).union(
                candidates.select(unresolved.columns)
            )
        return connected_components(
            self._compare(self._crossed(unresolved), token_sets).union(components)
        )

    def _undecided(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return members of multi-component groups, flagging those ``outside`` the largest one."""
        labelled = members.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        component_stats = labelled.groupBy(*GROUP_KEYS, "component").agg(
            F.count("*").alias("members"), F.min("size").alias("smallest")
        )
        group_stats = component_stats.groupBy(GROUP_KEYS).agg(
            (1 - F.max("members") / F.sum("members")).alias("outside_share"),
            F.min("smallest").alias("smallest"),
            F.max(F.struct("members", "component"))["component"].alias("main"),
        )
        disconnected_groups = _replicate_to_slices(
            group_stats.where("outside_share > 0")
        )
        unresolved = labelled.join(disconnected_groups, [*GROUP_KEYS, "slice"])
        return materialize(
            unresolved.withColumn("outside", F.col("component") != F.col("main"))
        )

    def _contenders(self, unresolved: DataFrame, token_sets: DataFrame) -> DataFrame:
        """Keep members whose component shares enough tokens with the others to allow a match."""
        component_keys = [*GROUP_KEYS, "component"]
        # Spark infers this filter for only one use of ``component_tokens``. Making it explicit
        # lets both uses share a shuffle.
        members = broadcast_if_small(unresolved.where(F.isnotnull("component"))).join(
            token_sets, "node"
        )
        component_tokens = members.select(
            *component_keys, F.explode("tokens").alias("token")
        ).distinct()
        token_stats = component_tokens.groupBy(*GROUP_KEYS, "token").agg(
            F.min("component").alias("component"), F.count("*").alias("holders")
        )
        overlaps = (
            component_tokens.select(*component_keys, F.lit(1).alias("tokens"))
            .union(token_stats.where("holders = 1").select(*component_keys, F.lit(-1)))
            .groupBy(component_keys)
            .agg(F.sum("tokens").alias("shared"))
        )
        min_match_size = F.greatest("smallest", F.col("size") * self.threshold)
        min_overlap = F.floor(
            (F.col("size") + min_match_size) * self.threshold / (1 + self.threshold)
        )
        return materialize(
            skew_join(unresolved, overlaps, component_keys, "node").where(
                F.col("shared") >= min_overlap
            )
        )

    def _crossed(self, candidates: DataFrame) -> DataFrame:
        """Build tiles pairing each member outside the largest component with its whole group."""
        grid = candidates.groupBy(GROUP_KEYS).agg(
            self._slices(F.col("outside")).alias("rows"),
            self._slices(F.lit(True)).alias("columns"),
        )
        members = candidates.join(
            _replicate_to_slices(grid.where("rows > 0")), [*GROUP_KEYS, "slice"]
        )
        row_tile_keys = [
            _assign_slice("rows").alias("row"),
            _explode_slices("columns").alias("column"),
        ]
        column_tile_keys = [_explode_slices("rows"), _assign_slice("columns")]
        outside_tiles = members.where("outside").select(
            *GROUP_KEYS, "node", *row_tile_keys
        )
        return outside_tiles.union(
            members.select(*GROUP_KEYS, "node", *column_tile_keys)
        )

    def _slices(self, condition: Column) -> Column:
        n_sets = F.count_if(condition)
        n_tokens = F.sum(F.when(condition, F.col("size")))
        slices_by_tokens = F.least(n_tokens / self.slice_tokens, n_sets / 2)
        return F.ceil(F.greatest(n_sets / self.slice_sets, slices_by_tokens))

    def _compare(self, tiles: DataFrame, token_sets: DataFrame) -> DataFrame:
        """Link similar nodes within each tile. All columns except ``node`` form the tile key."""
        tile_keys = [name for name in tiles.columns if name != "node"]
        grouped_tiles = (
            broadcast_if_small(tiles).join(token_sets, "node").groupBy(tile_keys)
        )
        return grouped_tiles.applyInArrow(
            lambda tile: self._forest(tile), "a long, b long"
        )

    def _forest(self, tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        sizes = pc.list_value_length(tile["tokens"]).to_numpy()
        overlaps = _intersection_sizes(
            pc.list_flatten(tile["tokens"]).to_numpy(), sizes
        )
        is_similar = overlaps / (sizes[:, None] + sizes - overlaps) >= self.threshold
        roots = np.full(len(nodes), -1)
        for root in range(len(nodes)):
            frontier = [root] if roots[root] < 0 else []
            while len(frontier):
                roots[frontier] = root
                frontier = np.flatnonzero(
                    is_similar[frontier].any(axis=0) & (roots < 0)
                )
        is_non_root = nodes != nodes[roots]
        return pa.table({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _assign_slice(slice_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), slice_count_col)


def _explode_slices(slice_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(slice_count_col) - 1))


def _replicate_to_slices(df: DataFrame) -> DataFrame:
    """Replicate each row to every slice of its group, so joins can be salted to avoid skew."""
    return df.withColumn("slice", _explode_slices("slices"))


def _intersection_sizes(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the tokens shared by each pair of different sets, skipping tokens unique to one set."""
    _, token_idx, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared[token_idx]]
    columns = (np.cumsum(is_shared) - 1)[token_idx[is_shared[token_idx]]]
    overlaps = np.zeros((len(sizes), len(sizes)))
    n_shared = int(is_shared.sum())
    block_width = max(1, MATRIX_CELLS // len(sizes))
    for start in range(0, n_shared, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        matrix = np.zeros((len(sizes), min(block_width, n_shared - start)), np.float32)
        matrix[rows[in_block], columns[in_block] - start] = 1
        overlaps += matrix @ matrix.T
    return overlaps
