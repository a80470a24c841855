"""Tests for ML models: scoring coverage and performance on held-out data."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Observation
from pyspark.sql import functions as F

from riskgate.plans.models.anomalies import rank_anomalies, unlabelled_anomaly_scores
from riskgate.plans.models.calibration import calibrate_scores
from riskgate.plans.models.challengers import train_and_score_challenger, build_features
from riskgate.plans.models.evaluation import compute_permutation_importance
from riskgate.plans.models.retraining import (
    backtest_retraining,
    rolling_retrain_backtest,
    train_and_validate,
    tune_forest,
)
from riskgate.plans.models.scenarios import fraud_type_classifier
from riskgate.plans.profiles.segments import SEGMENT_FEATURES, user_segments
from riskgate.scoring.encoders import CODE_COLUMNS, NUMERIC_FEATURES
from riskgate.scoring.forest import ForestModel
from riskgate.scoring.training import ForestParams, TrainingSet, train_forest
from riskgate.sources.tables import read_table, read_transactions
from riskgate.sqltext import load_sql
from tests.compare import (
    collect_by_key,
    get_physical_plan,
    roc_auc,
    collect_rows,
    run_duckdb_query,
)
from tests.rows import at, create_df, profile, transaction

FORTNIGHT = timedelta(days=14)


@pytest.fixture(scope="module")
def history(sample_dir) -> pd.DataFrame:
    pdf = (
        pd.read_parquet(f"{sample_dir}/bank_transactions.parquet")
        .set_index("seq")
        .sort_index()
    )
    has_finite_features = np.isfinite(pdf[list(NUMERIC_FEATURES)]).all(axis=1)
    return pdf.assign(
        held_out=pdf.received_at > pdf.received_at.max() - FORTNIGHT,
        complete=has_finite_features & pdf[list(CODE_COLUMNS)].notna().all(axis=1),
        labelled=pdf.label_is_fraud.notna(),
    )


def to_indexed_pandas(df, index_col: str = "seq") -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(index_col).sort_index()


def compute_auc(pdf: pd.DataFrame, score_col: str) -> float:
    return roc_auc(list(pdf.label_is_fraud), list(pdf[score_col]))


def has_known_categories(pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> pd.Series:
    return (
        pdf[list(CODE_COLUMNS)]
        .isin(train_pdf[list(CODE_COLUMNS)].to_dict("list"))
        .all(axis=1)
    )


def copies(spark, num_rows: int):
    """Return `num_rows` copies of the default transaction, labelled genuine, with unique `seq`."""
    template_df = create_df(spark, [transaction(0, label_is_fraud=False)]).drop("seq")
    return spark.range(num_rows).toDF("seq").crossJoin(F.broadcast(template_df))


def test_trained_forest_meets_min_auc_on_holdout(spark, sample_dir, history, tmp_path):
    scored_pdf = to_indexed_pandas(
        train_and_validate(read_transactions(spark, sample_dir), str(tmp_path))
    )
    holdout_pdf = history.query("held_out")
    known_category_mask = has_known_categories(
        holdout_pdf, history.query("~held_out & complete & labelled")
    )
    assert (
        scored_pdf.scorable.to_dict()
        == (holdout_pdf.complete & known_category_mask).to_dict()
    )
    assert scored_pdf.fraud_score.between(0, 1).all()
    assert (scored_pdf.query("~scorable").fraud_score == 0).all()
    assert scored_pdf.flagged.equals(scored_pdf.fraud_score > 0.7)
    assert compute_auc(scored_pdf.query("scorable"), "fraud_score") >= 0.85


def test_holdout_rows_do_not_leak_into_forest_or_encoders(spark, tmp_path):
    train_rows = [
        transaction(
            seq, amount=seq, latitude=seq, longitude=seq, label_is_fraud=seq >= 50
        )
        for seq in range(100)
    ]
    holdout_fields = {"received_at": at(days=20), "label_is_fraud": True}
    flipped_label_rows = [
        train_rows[1] | holdout_fields | {"seq": seq} for seq in range(100, 400)
    ]
    transactions_df = create_df(
        spark,
        [
            *train_rows,
            *flipped_label_rows,
            transaction(400, currency="CHF", **holdout_fields),
        ],
    )
    params = ForestParams(num_trees=5, max_depth=2)

    scored = collect_by_key(train_and_validate(transactions_df, str(tmp_path), params))
    assert scored[100]["fraud_score"] < 0.5
    assert not scored[400]["scorable"]
    saved_model = ForestModel.load(spark, str(tmp_path))
    reference_model = train_forest(create_df(spark, train_rows), params)
    assert collect_by_key(saved_model.trees, "tree_id") == collect_by_key(
        reference_model.trees, "tree_id"
    )
    assert (
        collect_by_key(reference_model.score(transactions_df))[100]["model_score"]
        == scored[100]["fraud_score"]
    )


@pytest.mark.parametrize(
    "niche",
    [{"latitude": (40.2, 40.7), "longitude": (4.2, 4.7)}, {"amount": (990, 1_000)}],
)
def test_forest_detects_fraud_in_narrow_feature_range(spark, tmp_path, niche):
    rng, rows = random.Random(3), []
    feature_ranges = {
        "latitude": (39.5, 41),
        "longitude": (3.5, 5),
        "amount": (940, 1_040),
    }
    for seq in range(6_000):
        values = {name: rng.uniform(*bounds) for name, bounds in feature_ranges.items()}
        is_fraud = all(
            low <= values[name] < high for name, (low, high) in niche.items()
        )
        received_at = at(days=20 if seq >= 4_500 else 0)
        rows.append(
            transaction(seq, label_is_fraud=is_fraud, received_at=received_at, **values)
        )
    scored_pdf = to_indexed_pandas(
        train_and_validate(create_df(spark, rows), str(tmp_path))
    )
    assert compute_auc(scored_pdf, "fraud_score") >= 0.95


def test_max_rows_samples_examples_but_encoders_keep_all_categories(spark):
    transactions_df = create_df(
        spark, [transaction(seq, currency=f"C{seq % 400}") for seq in range(2_000)]
    )
    training_set = TrainingSet.of(transactions_df, ForestParams(max_rows=100))
    assert 70 <= training_set.examples.count() <= 130
    assert training_set.encoders.classes.where("feature = 'currency'").count() == 400


def test_large_training_set_is_not_sampled_by_default(spark):
    assert TrainingSet.of(copies(spark, 5_100_000)).examples.count() == 5_100_000


def test_training_partition_count_is_based_on_row_count(spark):
    assert TrainingSet.of(copies(spark, 300_000)).examples.rdd.getNumPartitions() == 12


def test_truncated_deep_forest_matches_directly_fitted_shallow_forest(
    spark, monkeypatch
):
    rng, transactions = random.Random(8), []
    for seq in range(600):
        values = {name: rng.uniform(0, 80) for name in NUMERIC_FEATURES}
        is_fraud = rng.uniform(0, 240) < sum(values.values())
        transactions.append(transaction(seq, label_is_fraud=is_fraud, **values))
    transactions = create_df(spark, transactions)
    training_set = TrainingSet.of(transactions)
    param_grid = [
        ForestParams(3, max_depth=2),
        ForestParams(3, max_depth=5),
        ForestParams(2, max_depth=2),
    ]
    expected = [
        collect_by_key(training_set.fit(params).score(transactions))
        for params in param_grid
    ]

    fit_calls = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, train_df):
        fit_calls.append((estimator.getNumTrees(), estimator.getMaxDepth()))
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    assert [
        collect_by_key(model.score(transactions))
        for model in training_set.fit_each(param_grid)
    ] == expected
    assert expected[0] != expected[1]
    assert fit_calls == [(3, 5), (2, 2)]
    assert not training_set.examples.is_cached


def test_tuning_saves_model_with_best_validation_auc(
    spark, sample_dir, history, tmp_path
):
    trials = collect_rows(
        tune_forest(read_transactions(spark, sample_dir), str(tmp_path))
    )
    (best_trial,) = [trial for trial in trials if trial["is_best"]]
    param_grid = [(trial["max_depth"], trial["num_trees"]) for trial in trials]
    assert sorted(param_grid) == [(4, 10), (4, 30), (8, 10), (8, 30)]
    assert best_trial["mean_auc"] == max(trial["mean_auc"] for trial in trials) >= 0.85
    assert (
        best_trial["rows_used"] == history.query("complete & labelled").user_id.count()
    )
    assert (
        ForestModel.load(spark, str(tmp_path)).trees.count() == best_trial["num_trees"]
    )


def test_backtest_trains_only_on_earlier_periods(spark, sample_dir, history):
    backtest_df = rolling_retrain_backtest(spark, sample_dir)
    assert "GreaterThanOrEqual(received_at," in get_physical_plan(backtest_df)
    scored_pdf = to_indexed_pandas(backtest_df)
    periods = (history.received_at - history.received_at.min()) // FORTNIGHT
    eligible_pdf = history.assign(period_no=periods).query("complete & labelled")
    assert (
        scored_pdf.period_no.to_dict()
        == eligible_pdf.query("period_no > 0").period_no.to_dict()
    )
    for period, period_pdf in scored_pdf.groupby("period_no"):
        train_pdf = eligible_pdf[eligible_pdf.period_no < period]
        assert set(period_pdf.training_rows) == {len(train_pdf)}
        assert (
            period_pdf.fraud_score[
                ~has_known_categories(eligible_pdf.loc[period_pdf.index], train_pdf)
            ]
            == 0
        ).all()
        assert (
            period_pdf.label_is_fraud.sum() < 50
            or compute_auc(period_pdf, "fraud_score") >= 0.8
        )


def test_backtest_trains_sequentially_when_cache_budget_is_exceeded(
    spark, model, monkeypatch
):
    call_log = []

    def fake_train_forest(train_df, _) -> ForestModel:
        call_log.append("start")
        call_log.append(train_df.count())
        return model

    monkeypatch.setattr(
        "riskgate.plans.models.retraining.train_forest", fake_train_forest
    )
    monkeypatch.setattr("riskgate.scoring.training.CACHED_ROWS_PER_CORE", 0)
    rows = [
        transaction(n, label_is_fraud=False, received_at=at(days=7 * n))
        for n in range(8)
    ]
    assert collect_by_key(backtest_retraining(create_df(spark, rows))).keys() == set(
        range(2, 8)
    )
    assert call_log == ["start", 6, "start", 4, "start", 2]


def test_challenger_scores_all_holdout_rows_and_meets_min_auc(
    spark, sample_dir, history, tmp_path
):
    # Using an Observation, as publishing does, makes the SparkSession non-serializable.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    profiles_df = read_table(spark, sample_dir, "stored_profiles")
    champion = ForestModel.load(spark, sample_dir)
    transactions_df = read_transactions(spark, sample_dir)
    scored_pdf = to_indexed_pandas(
        train_and_score_challenger(
            transactions_df, profiles_df, champion, f"{tmp_path}/model"
        )
    )
    expected_pdf = pd.DataFrame(
        run_duckdb_query(sample_dir, load_sql("forest_scores"))
    ).set_index("seq")
    assert list(scored_pdf.index) == list(history.query("held_out").index)
    assert np.allclose(
        scored_pdf.forest_score, expected_pdf.fraud_score[scored_pdf.index]
    )
    assert scored_pdf.challenger_score.between(0, 1).all()
    assert compute_auc(scored_pdf, "challenger_score") >= 0.88

    last_row_df = build_features(transactions_df, profiles_df, keep=[]).where(
        f"seq = {scored_pdf.index[-1]}"
    )
    rescored = PipelineModel.load(f"{tmp_path}/model").transform(last_row_df).first()
    assert rescored.probability[1] == pytest.approx(
        scored_pdf.challenger_score.iloc[-1]
    )


def test_features_use_profile_and_history_without_future_or_label_leakage(spark):
    def compute_features(
        changed_seq: int = 0, usual_country: str = "FR", **overrides
    ) -> list[int]:
        rows = [
            transaction(seq, **overrides if seq == changed_seq else {})
            for seq in (1, 2, 3)
        ]
        profiles_df = create_df(
            spark, [profile("ann", usual_country=usual_country)], "stored_profiles"
        )
        return collect_by_key(
            build_features(create_df(spark, rows), profiles_df, keep=[])
        )[2]["traits"]

    baseline = compute_features()
    assert baseline != compute_features(usual_country="MA")
    assert baseline != compute_features(1, country="MA")
    assert baseline == compute_features(
        3, country="MA", amount=9e9, event_time=at(days=-1)
    )
    assert baseline == compute_features(
        2, label_is_fraud=True, label_fraud_type="F1", input_score=1
    )


def test_fraud_type_classifier_meets_min_accuracy_on_holdout(
    spark, sample_dir, history
):
    predictions_pdf = to_indexed_pandas(fraud_type_classifier(spark, sample_dir))
    suspicious_pdf = history.query(
        "held_out & (label_is_fraud == True | 0.7 < input_score < inf)"
    )
    labelled_pdf = predictions_pdf.dropna(subset="labelled_type")
    assert list(predictions_pdf.index) == list(suspicious_pdf.index)
    assert predictions_pdf.confidence.between(0, 1, inclusive="right").all()
    assert (labelled_pdf.suggested_type == labelled_pdf.labelled_type).mean() >= 0.6


def test_permutation_importance_matches_expected_error(spark, model):
    # A quarter of the rows are high-amount frauds that score 0.625; the rest score 0.1875.
    rows = [
        transaction(seq, amount=100 if seq % 4 else 600, label_is_fraud=seq % 4 == 0)
        for seq in range(6_000)
    ]
    invalid_rows = [
        transaction(-1, amount=math.nan),
        transaction(-2, label_is_fraud=None),
    ]
    transactions_df = create_df(spark, rows + invalid_rows)
    importances = collect_by_key(
        compute_permutation_importance(transactions_df, model), "feature"
    )
    expected_error = sum(
        score_prob * label_prob * (score - label) ** 2
        for score, score_prob in ((0.625, 0.25), (0.1875, 0.75))
        for label, label_prob in ((1, 0.25), (0, 0.75))
    )
    assert importances["amount"]["rows_used"] == 6_000
    assert importances["amount"]["base_error"] == pytest.approx(
        0.25 * 0.375**2 + 0.75 * 0.1875**2
    )
    assert importances["amount"]["shuffled_error"] == pytest.approx(
        expected_error, abs=0.5 / math.sqrt(6_000)
    )
    assert importances["latitude"]["importance"] == 0
    assert (
        collect_by_key(
            compute_permutation_importance(transactions_df.repartition(3), model),
            "feature",
        )
        == importances
    )


def test_calibration_is_isotonic_fit_of_historical_fraud_rates(spark, model):
    # Groups of ten rows in ascending score order, containing 1, 8 and 4 frauds.
    score_groups = [
        {"amount": 10},
        {"amount": 600},
        {"amount": 600, "transaction_type": "TRANSFER"},
    ]
    train_rows = [
        transaction(
            10 * group_index + i,
            label_is_fraud=i < fraud_count,
            **score_groups[group_index],
        )
        for group_index, fraud_count in enumerate([1, 8, 4])
        for i in range(10)
    ]
    holdout_rows = [
        transaction(seq, received_at=at(days=20), **overrides)
        for seq, overrides in enumerate(
            [*score_groups, {"amount": math.nan}], start=100
        )
    ]
    probabilities = to_indexed_pandas(
        calibrate_scores(create_df(spark, train_rows + holdout_rows), model)
    ).fraud_probability
    assert list(probabilities) == pytest.approx([0.1, 0.6, 0.6, math.nan], nan_ok=True)


def test_user_segments_are_compact_clusters_in_feature_space(
    spark, sample_dir, history
):
    users_pdf = to_indexed_pandas(user_segments(spark, sample_dir), "user_id")
    amounts_by_user = history.query("0 < amount < inf").groupby("user_id").amount
    assert users_pdf.log_count.to_dict() == pytest.approx(
        np.log(amounts_by_user.size()).to_dict()
    )
    features = users_pdf[list(SEGMENT_FEATURES)]
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(users_pdf.segment).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[range(len(users_pdf)), users_pdf.segment].sum()
        <= 0.65 * (scaled**2).sum().sum()
    )


def test_unsupervised_anomaly_scores_detect_fraud(spark, sample_dir, history):
    scored_pdf = to_indexed_pandas(unlabelled_anomaly_scores(spark, sample_dir)).join(
        history, how="outer"
    )
    ranked_pdf = scored_pdf.sort_values(
        ["anomaly_score", "seq"], ascending=[False, True]
    )
    num_anomalies = math.ceil(len(history) / 20)
    assert np.isfinite(scored_pdf.anomaly_score).all()
    assert list(ranked_pdf.is_anomaly) == [True] * num_anomalies + [False] * (
        len(history) - num_anomalies
    )
    assert compute_auc(scored_pdf, "anomaly_score") >= 0.75


def test_identical_transactions_get_same_anomaly_score_and_rank_by_arrival(cramped):
    rows = [transaction(0, label_is_fraud=seq > 30) | {"seq": seq} for seq in range(41)]
    scored_pdf = to_indexed_pandas(rank_anomalies(create_df(cramped, rows)))
    assert scored_pdf.anomaly_score.nunique() == 1
    assert list(scored_pdf.query("is_anomaly").index) == [0, 1, 2]
