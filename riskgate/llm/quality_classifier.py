"""A document quality classifier that learns passage weights from document-level labels.

Each document is a bag of passages covering all of its words (multiple-instance learning). Gated
attention weights the passages, so a low-quality section can determine the score of a long document
that mean pooling would accept. Training is data-parallel: each shard of the labelled documents runs
several steps from the same weights, and the results are averaged. Only weights leave the executors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.llm.attention import Bags, GatedAttention
from riskgate.llm.corpus import is_held_out, read_corpus_table
from riskgate.llm.texts import (
    Words,
    count_per_segment,
    flatten_bytes,
    map_texts,
    sizes_to_offsets,
    expand_runs,
)
from riskgate.operators.skew import broadcast_or_skew_join
from riskgate.session import materialize

PASSAGE_WORDS = 64
# A word's shape is a bitmask of the character classes it contains.
CHARACTER_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
SHAPES = 2 ** len(CHARACTER_CLASSES)
LENGTHS = 16
WORD_BUCKETS = 64
REPEAT_KINDS = 4
FEATURES = SHAPES + LENGTHS + WORD_BUCKETS + REPEAT_KINDS
QUALITY_THRESHOLD = 0.7


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``max_labelled`` documents are sampled, using a seeded hash."""

    max_labelled: int = 20_000
    shard_passages: int = 2**15
    averagings: int = 4
    steps: int = 250
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality with a gated attention network over passage features."""

    network: GatedAttention

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "QualityClassifier":
        """Train a model to predict ``labels.quality`` (1 or 0) from ``text``, joined on ``doc_id``.

        Other label values and null ids are ignored, and conflicting labels resolve to 1. With no
        labels, every score is 0.5. The result does not depend on partitioning.
        """
        bags = _build_labelled_bags(documents, labels, config)
        ((n_passages,),) = bags.agg(F.sum("n_passages")).collect()
        network = GatedAttention.untrained(FEATURES, config.seed)
        if not n_passages:
            return cls(network)

        n_shards = math.ceil(n_passages / config.shard_passages)
        sharded = bags.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards))
        )
        sharded = sharded.repartition(4 * n_shards, "shard").persist()
        try:
            for round_idx in range(config.averagings):
                network = _train_and_average(
                    network, sharded, config.steps, (config.seed, round_idx)
                )
        finally:
            sharded.unpersist()
        return cls(network)

    def score(self, documents: DataFrame, keep_text: bool = False) -> DataFrame:
        """Add a document-level ``score`` from 0 to 1 and per-passage ``attention`` weights.

        Only ``text`` is used, without truncation. A null, empty or blank text is treated as one
        passage with no words. Returns one row per input row, so empty input gives empty output.
        Existing columns with the same names are overwritten.
        """
        schema = "score double, attention array<double>"
        return map_texts(documents, self._predict, schema, keep_text=keep_text)

    def _predict(self, texts: pa.Array) -> list:
        bags = extract_passage_features(texts)
        scores, attention = self.network.predict(bags)
        return [
            scores,
            pa.ListArray.from_arrays(sizes_to_offsets(bags.sizes), attention),
        ]


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of up to ``PASSAGE_WORDS`` words and compute features.

    The features are square roots of each passage's normalised word histograms: by shape, length,
    hash bucket and repetition type (repeating the previous word or a phrase elsewhere in the text).
    """
    words = Words.of(texts)
    bag_sizes = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    text_idx, word_pos = expand_runs(words.counts)
    passage_idx = (
        sizes_to_offsets(bag_sizes)[text_idx]
        + word_pos * bag_sizes[text_idx] // words.counts[text_idx]
    )

    data, offsets = flatten_bytes(words.vocabulary)
    shapes = sum(
        (
            count_per_segment(np.isin(np.arange(256), list(char_class))[data], offsets)
            > 0
        )
        << bit
        for bit, char_class in enumerate(CHARACTER_CLASSES)
    )
    repeats_previous = (np.diff(words.ids, prepend=-1) == 0) & (word_pos > 0)
    word_features = (
        (shapes[words.ids], SHAPES),
        (np.minimum(np.diff(offsets), LENGTHS)[words.ids] - 1, LENGTHS),
        (words.hashes().view(np.int64) & (WORD_BUCKETS - 1), WORD_BUCKETS),
        (2 * repeats_previous + words.in_repeated_window(3), REPEAT_KINDS),
    )
    n_passages = bag_sizes.sum()
    counts = np.hstack(
        [
            np.bincount(
                passage_idx * n_bins + bin_idx, minlength=n_passages * n_bins
            ).reshape(n_passages, n_bins)
            for bin_idx, n_bins in word_features
        ]
    )
    frequencies = (
        counts / np.maximum(1, np.bincount(passage_idx, minlength=n_passages))[:, None]
    )
    return Bags(np.sqrt(frequencies, dtype=np.float32), bag_sizes)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the 25% holdout split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    scored = QualityClassifier.fit(documents, labels).score(
        documents.select("doc_id", "text")
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def _build_labelled_bags(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64(F.lit(config.seed), "doc_id"), "doc_id")
        .limit(config.max_labelled)
    )

    def extract_flat_features(texts: pa.Array) -> list:
        bags = extract_passage_features(texts)
        offsets = sizes_to_offsets(bags.sizes) * FEATURES
        return [
            bags.sizes,
            pa.ListArray.from_arrays(offsets, bags.features.reshape(-1)),
        ]

    labelled = broadcast_or_skew_join(
        documents.select("doc_id", "text"), sampled_labels, ["doc_id"], "doc_id"
    )
    deduplicated = labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return materialize(
        map_texts(
            deduplicated,
            extract_flat_features,
            "n_passages long, features array<float>",
        )
    )


def _train_and_average(
    network: GatedAttention, bags: DataFrame, steps: int, seed: tuple
) -> GatedAttention:
    """Train one model replica per shard and average the parameters, weighted by document count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_id = shard["shard"][0].as_py()
        shard = shard.sort_by("doc_id")
        features = pc.list_flatten(shard["features"]).to_numpy().reshape(-1, FEATURES)
        shard_bags = Bags(features, shard["n_passages"].to_numpy())
        weights = network.trained(
            shard_bags, shard["label"].to_numpy(), steps, (*seed, shard_id)
        ).weights
        return pa.table(
            {"shard": [shard_id], "documents": [len(shard)], "weights": [weights]}
        )

    schema = "shard long, documents long, weights array<double>"
    _, doc_counts, shard_weights = zip(
        *sorted(bags.groupBy("shard").applyInArrow(train_shard, schema).collect())
    )
    return GatedAttention(
        FEATURES, np.average(shard_weights, axis=0, weights=doc_counts)
    )
