"""Tests for the quality classifier's gradient, attention weights and held-out accuracy."""

import random

import numpy as np
import pytest

from riskgate.llm.attention import Bags, GatedAttention
from riskgate.llm.quality_classifier import (
    PASSAGE_WORDS,
    QualityClassifier,
    TrainingConfig,
    document_quality_scores,
)
from tests.compare import collect_by_key, roc_auc, collect_rows
from tests.llm.samples import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    create_text_df,
    prose,
    table,
    add_conflicting_columns,
)

RNG = random.Random(15)
SHARDED_TRAINING_CONFIG = TrainingConfig(shard_passages=400, averagings=2)


def document(num_passages: int, low_quality_index: int | None = None) -> str:
    passages = [prose(RNG, PASSAGE_WORDS) for _ in range(num_passages)]
    return "\n".join(
        text.upper() if i == low_quality_index else text
        for i, text in enumerate(passages)
    )


@pytest.fixture(scope="module")
def examples(spark):
    texts = [document(6, None if doc_id % 2 else doc_id % 5) for doc_id in range(200)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)]
    edge_case_labels = [(1, 0), (2, None), (4, 7), (None, 1), (999, 0)]
    return create_text_df(spark, texts), table(
        spark, labels + edge_case_labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def classifier(examples) -> QualityClassifier:
    return QualityClassifier.fit(*examples, SHARDED_TRAINING_CONFIG)


def test_log_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(16)
    bags = Bags(rng.normal(size=(8, 5)), np.array([1, 4, 3]))
    labels = np.array([1, 0, 1])
    weights = rng.normal(0, 0.4, len(GatedAttention.untrained(5).weights))

    def log_loss(delta: np.ndarray) -> float:
        probabilities, _ = GatedAttention(5, weights + delta).predict(bags)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    expected = [
        (log_loss(step) - log_loss(-step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert np.allclose(
        GatedAttention(5, weights).gradient(bags, labels), expected, atol=1e-7
    )


def test_attention_identifies_low_quality_passage(spark, classifier):
    scored = collect_by_key(
        classifier.score(create_text_df(spark, [document(9), document(9, 8)])), "doc_id"
    )
    assert scored[0]["score"] > 0.9 and scored[1]["score"] < 0.1
    assert scored[1]["attention"][8] > 0.5


def test_scores_edge_case_and_long_texts_using_all_passages(spark, classifier):
    texts = add_conflicting_columns(
        create_text_df(spark, [*EDGE_CASE_TEXTS, document(4_000)]), "score", "attention"
    )
    scored = collect_by_key(classifier.score(texts), "doc_id")
    assert [len(scored[n]["attention"]) for n in sorted(scored)] == [1] * len(
        EDGE_CASE_TEXTS
    ) + [4_000]
    assert all(0 <= row["score"] <= 1 for row in scored.values())
    assert [scored[n]["score"] for n in (1, 2)] == pytest.approx(
        [scored[0]["score"]] * 2
    )
    assert classifier.score(texts.limit(0)).isEmpty()


def test_weights_are_invariant_to_partitioning_and_duplicates(examples, classifier):
    duplicated = (df.union(df).repartition(5) for df in examples)
    assert (
        QualityClassifier.fit(*duplicated, SHARDED_TRAINING_CONFIG).network.weights
        == classifier.network.weights
    ).all()


def test_scores_default_to_one_half_without_labels(examples):
    documents, labels = examples
    untrained = QualityClassifier.fit(documents, labels.limit(0))
    assert untrained.score(documents).select("score").distinct().collect() == [(0.5,)]


def test_held_out_accuracy_and_auc_meet_thresholds(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rows = collect_rows(
        document_quality_scores(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    assert np.mean([row["predicted"] == row["quality"] for row in rows]) >= 0.97
    assert (
        roc_auc([row["quality"] for row in rows], [row["score"] for row in rows])
        >= 0.99
    )
