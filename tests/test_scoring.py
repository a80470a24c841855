"""Tests for scoring with stored forest models, encoders and external models."""

import logging
import math
import random
from types import SimpleNamespace

import numpy as np
import pytest

from riskgate.scoring.encoders import Encoders
from riskgate.scoring.external import ExternalModel, from_classifier
from riskgate.scoring.forest import ForestModel, ModelUnavailable, load_or_rules_only
from riskgate.scoring.importing import import_forest
from tests.awkward import generate_edge_case_transactions
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.rows import ENCODER_CLASSES, MODEL_TABLES, deliver, create_df, transaction


def collect_scores(scorer, spark, rows: list[dict]) -> list[tuple[float, bool]]:
    scored = collect_by_key(scorer.score(create_df(spark, rows)))
    return [
        (row["model_score"], row["used_fallback"]) for _, row in sorted(scored.items())
    ]


def test_unscorable_rows_are_kept_with_zero_score(spark, model):
    variants = [
        {"amount": 500},
        {"amount": 500.01},
        {"amount": 500.01, "transaction_type": "TRANSFER"},
        {"currency": "eur"},
        {"merchant_category": None},
        {"latitude": math.nan},
        {"amount": math.inf},
    ]
    rows = [transaction(seq, **overrides) for seq, overrides in enumerate(variants)]
    valid_scores = [(0.1875, False), (0.625, False), (0.875, False)]
    assert collect_scores(model, spark, rows) == valid_scores + [(0.0, True)] * 4


def test_non_broadcast_model_matches_broadcast_model(cramped, model):
    df = create_df(cramped, generate_edge_case_transactions(random.Random(2), 200))
    non_broadcast_model = ForestModel(
        create_df(cramped, MODEL_TABLES["forest_trees"], "forest_trees"),
        Encoders(
            create_df(cramped, MODEL_TABLES["encoder_classes"], "encoder_classes"),
            max_inline=2,
        ),
        max_broadcast_nodes=3,
    )

    def score_and_explain(forest: ForestModel) -> list[dict]:
        return collect_rows(
            forest.explain(forest.score(df)).select("seq", "model_score", "effects")
        )

    assert_same_rows(score_and_explain(non_broadcast_model), score_and_explain(model))


def test_scoring_supports_very_deep_trees(spark, model):
    depth = 300
    nodes = range(2 * depth + 1)
    is_split = [node % 2 == 0 and node < 2 * depth for node in nodes]
    right_skewed_tree = {
        "tree_id": -1,
        "left_child": [node + 1 if is_split[node] else -1 for node in nodes],
        "right_child": [node + 2 if is_split[node] else -1 for node in nodes],
        "split_feature": [0 if split else -1 for split in is_split],
        "threshold": list(nodes),
        "fraud_prob": [node / 1_000 for node in nodes],
    }
    deep_model = ForestModel(
        create_df(spark, [right_skewed_tree], "forest_trees"), model.encoders
    )
    rows = [
        transaction(seq, amount=amount) for seq, amount in enumerate([0, 500, 9_999])
    ]
    assert [score for score, _ in collect_scores(deep_model, spark, rows)] == [
        0.001,
        0.501,
        0.6,
    ]


def test_transient_read_error_is_not_treated_as_missing_model(
    spark, empty_dir, monkeypatch
):
    def raise_timeout(*_):
        raise TimeoutError("A cluster failure, made up for the test.")

    monkeypatch.setattr(Encoders, "load", raise_timeout)
    with pytest.raises(TimeoutError):
        load_or_rules_only(spark, empty_dir)


@pytest.mark.parametrize(
    "fault", ["absent", "no trees", "ragged", "no encoders", "unreadable"]
)
def test_unusable_model_raises_or_falls_back_to_zero_scores(
    spark, tmp_path, caplog, fault
):
    tables_by_fault = {
        "absent": {},
        "no trees": MODEL_TABLES | {"forest_trees": []},
        "ragged": MODEL_TABLES
        | {"forest_trees": [MODEL_TABLES["forest_trees"][0] | {"threshold": None}]},
        "no encoders": {"forest_trees": MODEL_TABLES["forest_trees"]},
        "unreadable": {"encoder_classes": MODEL_TABLES["encoder_classes"]},
    }
    for table, rows in tables_by_fault[fault].items():
        deliver(tmp_path / f"{table}.parquet", rows, table)
    if fault == "unreadable":
        (tmp_path / "forest_trees.parquet").write_text(
            "Corrupted on purpose for this test."
        )
    with pytest.raises(ModelUnavailable):
        ForestModel.load(spark, str(tmp_path))

    caplog.clear()
    scorer = load_or_rules_only(spark, str(tmp_path))
    assert collect_scores(scorer, spark, [transaction(1, amount=600)]) == [(0.0, True)]
    log_levels = [
        record.levelno
        for record in caplog.records
        if record.name.startswith("riskgate")
    ]
    assert log_levels == [logging.WARNING]


def test_imported_forest_matches_original_float32_scores(spark, tmp_path):
    # Stubs with the attributes of fitted scikit-learn objects.
    stump = SimpleNamespace(
        children_left=np.array([1, -1, -1]),
        children_right=np.array([2, -1, -1]),
        feature=np.array([0, -2, -2]),
        threshold=np.array([100.01, -2, -2]),
        value=np.array([[[6.0, 2.0]], [[4.0, 0.0]], [[2.0, 2.0]]]),
    )
    classifier = SimpleNamespace(
        n_features_in_=6, estimators_=[SimpleNamespace(tree_=stump)]
    )
    encoders = {
        name: SimpleNamespace(classes_=np.array(classes))
        for name, classes in ENCODER_CLASSES.items()
    }
    import_forest(spark, classifier, encoders).save(str(tmp_path))

    amounts = [100.01 + step * 1e-6 for step in range(-10, 10)]
    rows = [transaction(seq, amount=amount) for seq, amount in enumerate(amounts)]
    expected = [
        (0.0 if float(np.float32(amount)) <= 100.01 else 0.5, False)
        for amount in amounts
    ]
    assert (
        collect_scores(ForestModel.load(spark, str(tmp_path)), spark, rows) == expected
    )

    classifier.feature_names_in_ = ["latitude", "amount"]
    with pytest.raises(ValueError, match="exactly the features"):
        import_forest(spark, classifier, encoders)


def test_external_model_falls_back_only_for_failing_rows(spark, model):
    class FailingClassifier:
        def predict_proba(self, features):
            if (features["amount"] % 7 == 0).any():
                raise ArithmeticError
            fraud_prob = np.where(
                features["amount"] == 10, np.nan, features["amount"] / 100
            )
            return np.c_[1 - fraud_prob, fraud_prob]

    rows = [transaction(seq, amount=seq) for seq in range(60)]
    expected = [
        (0.0, True) if n % 7 == 0 or n == 10 else (n / 100, False) for n in range(60)
    ]
    scorer = ExternalModel(from_classifier(FailingClassifier()), model.encoders)
    assert collect_scores(scorer, spark, rows) == expected
