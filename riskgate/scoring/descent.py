"""Two equivalent tree traversal strategies for random forest inference.

``BroadcastTraversal`` broadcasts the trees and avoids a shuffle. ``JoinTraversal`` handles forests
too large to broadcast by joining rows to nodes one level at a time. Both take a column of feature
arrays, where null marks a row that cannot be scored, and return null for such rows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgate.operators.running import rows_before, with_running_aggregates
from riskgate.operators.skew import skew_join
from riskgate.scoring.encoders import FEATURES
from riskgate.session import LoopState, materialize

NODE_ARRAY_COLUMNS = (
    "left_child",
    "right_child",
    "split_feature",
    "threshold",
    "fraud_prob",
)
NUM_FEATURES = len(FEATURES)


def to_feature_matrix(features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of the batch's non-null feature arrays, and the batch's validity mask."""
    valid_mask = features.is_valid().to_numpy(zero_copy_only=False)
    return features.flatten().to_numpy().reshape(-1, NUM_FEATURES), valid_mask


class Tree(NamedTuple):
    """A tree as node-indexed arrays. Leaves are self-loops, so all rows take ``depth`` steps."""

    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    fraud_prob: np.ndarray
    effects: np.ndarray
    depth: int

    @classmethod
    def of(cls, left, right, feature, threshold, fraud_prob) -> "Tree":
        """Build a tree from stored arrays, summing feature contributions along each node's path."""
        children = np.where(
            (left < 0)[:, None], np.arange(len(left))[:, None], np.c_[left, right]
        )
        contributions = np.zeros((len(left), NUM_FEATURES))
        depth, level = 0, np.array([0])
        while (parents := level[left[level] >= 0].repeat(2)).size:
            depth = depth + 1
            level = children[parents[::2]].ravel()
            contributions[level] = contributions[parents]
            contributions[level, feature[parents]] += (
                fraud_prob[level] - fraud_prob[parents]
            )
        split_features = feature.clip(0).astype(np.intp)
        return cls(
            children.ravel(),
            split_features,
            threshold,
            fraud_prob,
            contributions,
            depth,
        )

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of the matrix."""
        values = matrix.ravel()
        row_offsets = np.arange(0, matrix.size, NUM_FEATURES)
        node = np.zeros(len(matrix), dtype=np.intp)
        for _ in range(self.depth):
            goes_right = values[row_offsets + self.feature[node]] > self.threshold[node]
            node = self.children[2 * node + goes_right]
        return node


class BroadcastTraversal:
    """Scores Arrow batches against a broadcast copy of the trees."""

    def __init__(self, trees: DataFrame):
        table = trees.toArrow().sort_by("tree_id")
        tree_rows = zip(*(table[name] for name in NODE_ARRAY_COLUMNS))
        forest = [
            Tree.of(*(node_array.values.to_numpy() for node_array in row))
            for row in tree_rows
        ]
        # Plain tuples can be unpickled on executors that lack this module.
        self._forest = trees.sparkSession.sparkContext.broadcast(
            [tuple(tree) for tree in forest]
        )

    def with_score(self, df: DataFrame, features: Column, output_col: str) -> DataFrame:
        """Add the mean leaf probability across all trees."""
        forest = self._forest

        @F.arrow_udf("double")
        def forest_score(batch: pa.Array) -> pa.Array:
            matrix, valid_mask = to_feature_matrix(batch)
            trees = list(map(Tree._make, forest.value))
            predictions = (tree.fraud_prob[tree.leaves(matrix)] for tree in trees)
            scores = np.zeros(len(batch))
            scores[valid_mask] = sum(predictions) / len(trees)
            return pa.array(scores, mask=~valid_mask)

        return df.withColumn(output_col, _prevent_reevaluation(forest_score)(features))

    def with_effects(
        self, df: DataFrame, features: Column, output_col: str
    ) -> DataFrame:
        """Add an array of feature contributions relative to the mean root probability."""
        forest = self._forest

        @F.arrow_udf("array<double>")
        def forest_effects(batch: pa.Array) -> pa.Array:
            matrix, valid_mask = to_feature_matrix(batch)
            total = sum(
                tree.effects[tree.leaves(matrix)]
                for tree in map(Tree._make, forest.value)
            )
            offsets = pa.array(np.r_[0, valid_mask.cumsum() * NUM_FEATURES], pa.int32())
            means = total.ravel() / len(forest.value)
            return pa.ListArray.from_arrays(offsets, means, mask=pa.array(~valid_mask))

        return df.withColumn(
            output_col, _prevent_reevaluation(forest_effects)(features)
        )


class JoinTraversal:
    """Scores distinct feature vectors by joining them to the nodes, one level per iteration."""

    def __init__(self, trees: DataFrame):
        self._tree_count = trees.count()
        indexed_df = with_running_aggregates(
            trees, [], ["tree_id"], {"tree": rows_before()}
        )
        nodes_df = indexed_df.select(
            "tree", F.posexplode(F.arrays_zip(*NODE_ARRAY_COLUMNS)).alias("node", "at")
        )
        self._nodes = materialize(nodes_df.select("tree", "node", "at.*"))

    def with_score(self, df: DataFrame, features: Column, output_col: str) -> DataFrame:
        """Add the mean leaf probability across all trees."""
        return self._with_mean(df, features, F.avg("prob").alias(output_col))

    def with_effects(
        self, df: DataFrame, features: Column, output_col: str
    ) -> DataFrame:
        """Add an array of feature contributions relative to the mean root probability."""
        means = F.array(
            *(F.avg(F.col("effects")[index]) for index in range(NUM_FEATURES))
        )
        return self._with_mean(df, features, means.alias(output_col))

    def _with_mean(
        self, df: DataFrame, features: Column, mean_expr: Column
    ) -> DataFrame:
        keyed_df = df.withColumns(
            {"_vector": features, "_row": F.xxhash64(*df.columns)}
        )
        leaves_df = self._leaves(keyed_df.select("_vector").dropna().distinct())
        means_df = materialize(leaves_df.groupBy("_vector").agg(mean_expr))
        return skew_join(keyed_df, means_df, ["_vector"], "_row", "left").drop(
            "_vector", "_row"
        )

    def _leaves(self, vectors: DataFrame) -> DataFrame:
        max_tree_index = self._tree_count - 1
        traversals_df = vectors.select(
            "_vector",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max_tree_index))).alias(
                "tree"
            ),
            F.lit(0).alias("node"),
            F.lit(-1).alias("came_by"),
            F.lit(0.0).alias("prob"),
            F.lit([0.0] * NUM_FEATURES).alias("effects"),
        )
        goes_left = F.get("_vector", "split_feature") <= F.col("threshold")
        child = F.when(goes_left, F.col("left_child")).otherwise(F.col("right_child"))
        updates = {
            "node": F.when(child < 0, F.col("node")).otherwise(child),
            "came_by": F.col("split_feature"),
            "prob": F.col("fraud_prob"),
        }
        state = LoopState(vectors.sparkSession, "descent")
        while True:
            joined_df = skew_join(
                traversals_df, self._nodes, ["tree", "node"], "_vector"
            )
            contributions_df = joined_df.withColumn(
                "effects", F.transform("effects", _add_contribution)
            )
            traversals_df = state.advance(
                contributions_df.withColumns(updates).drop(*NODE_ARRAY_COLUMNS)
            )
            if traversals_df.where(F.col("came_by") >= 0).isEmpty():
                return traversals_df


def _add_contribution(effect: Column, feature: Column) -> Column:
    contribution = F.col("fraud_prob") - F.col("prob")
    return effect + F.when(feature == F.col("came_by"), contribution).otherwise(0)


def _prevent_reevaluation(udf):
    """Prevent the optimizer from inlining an expensive UDF into each filter on its result."""
    return udf.asNondeterministic()
