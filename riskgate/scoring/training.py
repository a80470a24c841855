"""Train random forests with MLlib and convert them to the model format used for screening."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import all_not_null, finite, null_to_zero
from riskgate.scoring.descent import NODE_ARRAY_COLUMNS
from riskgate.scoring.encoders import (
    CODE_COLUMNS,
    NUMERIC_FEATURES,
    Encoders,
    fit_encoder_classes,
)
from riskgate.scoring.forest import ForestModel
from riskgate.session import MAX_CONCURRENT_JOBS, materialize, new_scratch_path
from riskgate.sources.tables import literal_rows

# Every task sends statistics for all nodes being split, which costs more than processing a small
# partition. So the number of small tasks is capped, and they are filled before more are added.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 250_000
MAX_SMALL_TASKS = 12

# MLlib caches a few hundred bytes per example for the duration of training.
CACHED_ROWS_PER_CORE = 2_000_000


@dataclass(frozen=True)
class ForestParams:
    """Forest hyperparameters. Many bins are needed because fraud lies in the tail of the amounts.

    Training uses all labelled rows unless ``max_rows`` sets an approximate limit, in which case
    rows are sampled by a seeded hash of ``seq``.
    """

    num_trees: int = 30
    max_depth: int = 8
    max_bins: int = 128
    max_rows: int | None = None
    seed: int = 7

    def params(self) -> dict:
        """Return the equivalent MLlib random forest parameters."""
        return {
            "numTrees": self.num_trees,
            "maxDepth": self.max_depth,
            "maxBins": self.max_bins,
            "seed": self.seed,
            "featureSubsetStrategy": "sqrt",
        }


DEFAULT_FOREST_PARAMS = ForestParams()


def training_rows(transactions: DataFrame) -> DataFrame:
    """Return the rows that have a label and valid values for all six features."""
    is_valid = all_not_null(
        "label_is_fraud", *map(finite, NUMERIC_FEATURES), *CODE_COLUMNS
    )
    return transactions.where(is_valid)


def num_training_tasks(num_rows: int) -> int:
    """Derive the task count from the row count alone, since it determines the bootstrap samples."""
    small_tasks = min(math.ceil(num_rows / MIN_ROWS_PER_TASK), MAX_SMALL_TASKS)
    return max(small_tasks, math.ceil(num_rows / MAX_ROWS_PER_TASK))


def max_concurrent_forests(spark: SparkSession, num_rows: int) -> int:
    """Return how many forests can train concurrently while each keeps ``num_rows`` rows cached."""
    cache_capacity = CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(1, min(cache_capacity // max(num_rows, 1), MAX_CONCURRENT_JOBS))


def train_forest(
    transactions: DataFrame, config: ForestParams = DEFAULT_FOREST_PARAMS
) -> ForestModel:
    """Fit encoders and a forest on the valid rows. With none, the model cannot score any row."""
    return TrainingSet.of(transactions, config).fit(config)


@dataclass(frozen=True)
class TrainingSet:
    """Encoders fitted on all valid rows, and the encoded training examples, if any."""

    encoders: Encoders
    examples: DataFrame | None

    @classmethod
    def of(
        cls, transactions: DataFrame, config: ForestParams = DEFAULT_FOREST_PARAMS
    ) -> "TrainingSet":
        """Encode the valid rows, then repartition and sort so input partitioning has no effect."""
        training_df = training_rows(transactions)
        classes_df = materialize(fit_encoder_classes(training_df))
        encoders = Encoders(classes_df)
        (num_rows,) = (
            classes_df.where("feature = 'currency'").agg(F.sum("transactions")).first()
        )
        if not num_rows:
            return cls(encoders, None)

        if config.max_rows is not None and num_rows > config.max_rows:
            hash_bucket = F.pmod(F.xxhash64(F.lit(config.seed), "seq"), F.lit(num_rows))
            training_df = training_df.where(hash_bucket < config.max_rows)
            num_rows = config.max_rows
        examples_df = (
            encoders.with_features(training_df)
            .select(
                "seq", "features", F.col("label_is_fraud").cast("double").alias("label")
            )
            .repartition(num_training_tasks(num_rows), "seq")
            .sortWithinPartitions("seq")
        )
        return cls(
            encoders, examples_df.withColumn("features", array_to_vector("features"))
        )

    def fit(self, config: ForestParams) -> ForestModel:
        """Train a bagged forest on the raw feature values.

        A regression forest on 0/1 labels makes the same splits as Gini impurity. MLlib's classifier
        would merge sibling leaves that predict the same class, losing most of the ranking
        information for a rare class.
        """
        spark = self.encoders.classes.sparkSession
        if self.examples is None:
            single_leaf_df = literal_rows(
                spark, *map(F.lit, (0, [-1], [-1], [-1], [0.0], [0.0]))
            )
            return ForestModel(
                single_leaf_df.toDF("tree_id", *NODE_ARRAY_COLUMNS), self.encoders
            )
        mllib_model = RandomForestRegressor(**config.params(), bootstrap=True).fit(
            self.examples
        )
        return ForestModel(_to_tree_rows(spark, mllib_model), self.encoders)

    def fit_each(self, configs: Sequence[ForestParams]) -> list[ForestModel]:
        """Fit one forest per configuration, encoding the examples only once.

        Trees are built level by level, so for configurations that differ only in depth, only the
        deepest forest is trained and the others are derived by truncating it.
        """
        if self.examples is None:
            return [self.fit(config) for config in configs]
        deepest_models, models = {}, {}
        self.examples.persist(StorageLevel.DISK_ONLY)
        try:
            for config in sorted(configs, key=lambda config: -config.max_depth):
                group_key = replace(config, max_depth=0)
                if group_key in deepest_models:
                    truncated_df = _truncate_trees(
                        deepest_models[group_key].trees, config.max_depth
                    )
                    models[config] = ForestModel(truncated_df, self.encoders)
                else:
                    models[config] = deepest_models[group_key] = self.fit(config)
        finally:
            self.examples.unpersist()
        return [models[config] for config in configs]


def _truncate_trees(trees: DataFrame, depth: int) -> DataFrame:
    """Truncate the trees by converting their nodes at ``depth`` to leaves."""

    def get_children(level: Column, _: Column) -> Column:
        left = F.transform(level, lambda node: F.get("left_child", node))
        right = F.transform(level, lambda node: F.get("right_child", node))
        return F.filter(F.concat(left, right), lambda node: node >= 0)

    def prune_last_level(value: Column, node: Column) -> Column:
        return F.when(F.array_contains("last_level", node), -1).otherwise(value)

    last_level = F.aggregate(
        F.array_repeat(F.lit(0), depth), F.array(F.lit(0)), get_children
    )
    split_cols = ("left_child", "right_child", "split_feature")
    return (
        trees.withColumn("last_level", last_level)
        .withColumns({name: F.transform(name, prune_last_level) for name in split_cols})
        .drop("last_level")
    )


def _to_tree_rows(
    spark: SparkSession, mllib_model: RandomForestRegressionModel
) -> DataFrame:
    """Save an MLlib forest and aggregate its node table into one row per tree."""
    model_dir = new_scratch_path(spark, "mllib-forest")
    mllib_model.write().session(spark).save(model_dir)
    node = F.struct(
        F.col("nodeData.id"),
        F.col("nodeData.leftChild").alias("left_child"),
        F.col("nodeData.rightChild").alias("right_child"),
        F.col("nodeData.split.featureIndex").alias("split_feature"),
        null_to_zero(F.get("nodeData.split.leftCategoriesOrThreshold", 0)).alias(
            "threshold"
        ),
        F.col("nodeData.prediction").alias("fraud_prob"),
    )
    return (
        spark.read.parquet(f"{model_dir}/data")
        .groupBy(F.col("treeID").cast("long").alias("tree_id"))
        .agg(F.sort_array(F.collect_list(node)).alias("nodes"))
        .select("tree_id", *(F.col(f"nodes.{name}") for name in NODE_ARRAY_COLUMNS))
    )
