"""Feature encoding, scoring, fallback audits and score explanations for the transaction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import finite
from riskgate.operators.verdicts import SCORE_THRESHOLD
from riskgate.scoring.encoders import (
    CODE_COLUMNS,
    FEATURES,
    NUMERIC_FEATURES,
    Encoders,
    is_scorable,
    fit_encoder_classes,
)
from riskgate.scoring.external import ExternalModel, logistic_scorecard
from riskgate.scoring.forest import ForestModel
from riskgate.session import new_scratch_path
from riskgate.sources.tables import read_transactions, write_table

EFFECT_COLUMNS = (
    "amount_effect",
    "latitude_effect",
    "longitude_effect",
    "currency_effect",
    "type_effect",
    "category_effect",
)

# Coefficients for log amount, the coordinates and the three encoded categories, in feature order.
SCORECARD_INTERCEPT = -7.0
SCORECARD_WEIGHTS = (1.0, -0.01, 0.002, 0.1, 0.2, 0.05)


def audit_fallbacks(transactions: DataFrame, encoders: Encoders) -> DataFrame:
    """Count unscorable rows and their labelled frauds per missing or unseen feature value."""
    feature_checks = [
        (name, finite(name), F.lit(None).cast("string")) for name in NUMERIC_FEATURES
    ]
    feature_checks += [
        (name, F.col(code_col), F.col(name)) for name, code_col in CODE_COLUMNS.items()
    ]
    fallback_reasons = [
        F.when(
            encoded_value.isNull(),
            F.struct(
                F.lit(name).alias("feature"),
                F.when(raw_value.isNull(), "missing")
                .otherwise("unseen")
                .alias("reason"),
                F.coalesce(raw_value, F.lit("")).alias("bad_value"),
            ),
        )
        for name, encoded_value, raw_value in feature_checks
    ]
    return (
        encoders.with_codes(transactions)
        .where(~is_scorable())
        .select("label_is_fraud", "received_at", F.inline(F.array(*fallback_reasons)))
        .dropna(subset="feature")
        .groupBy("feature", "reason", "bad_value")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if("label_is_fraud").alias("labelled_frauds"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def explain_alerts(
    transactions: DataFrame, model: ForestModel, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return each model alert's feature contributions, relative to the forest's base score."""
    alerts = model.score(transactions).where(F.col("model_score") > threshold)
    contributions = F.col("effects")
    top_feature_position = F.array_position(
        contributions, F.array_max(contributions)
    ).cast("int")
    return model.explain(alerts).select(
        "seq",
        F.col("model_score").alias("fraud_score"),
        F.lit(model.base_score).alias("base_score"),
        *(
            contributions[index].alias(name)
            for index, name in enumerate(EFFECT_COLUMNS)
        ),
        F.element_at(F.lit(list(FEATURES)), top_feature_position).alias("top_feature"),
    )


def fit_label_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save label encoders for the categorical features in the transaction history.

    Returns one row per feature and category, with its code and count. Codes depend only on the set
    of distinct values, so refitting is deterministic.
    """
    classes = fit_encoder_classes(read_transactions(spark, data_dir))
    write_table(classes, new_scratch_path(spark, "encoders"), "encoder_classes")
    return classes


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each transaction's six model features using the stored encoders.

    Returns one row per input record; ``scorable`` indicates whether all six features are valid.
    """
    encoded = Encoders.load(spark, data_dir).with_codes(
        read_transactions(spark, data_dir)
    )
    numeric_cols = (finite(name).alias(name) for name in NUMERIC_FEATURES)
    return encoded.select(
        "seq", *numeric_cols, *CODE_COLUMNS.values(), is_scorable().alias("scorable")
    )


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with the stored forest.

    Returns one row per input record. Unscorable records are kept, with a score of 0 and
    ``used_fallback`` set.
    """
    scored = ForestModel.load(spark, data_dir).score(read_transactions(spark, data_dir))
    score = F.col("model_score")
    flagged = (score > SCORE_THRESHOLD).alias("flagged")
    return scored.select("seq", score.alias("fraud_score"), "used_fallback", flagged)


def external_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with a logistic scorecard through the external model interface.

    Returns one row per input record. The scorecard fails on amounts of 0 or less, and only those
    rows get the fallback score.
    """
    scorecard = logistic_scorecard(SCORECARD_INTERCEPT, SCORECARD_WEIGHTS)
    model = ExternalModel(scorecard, Encoders.load(spark, data_dir))
    scored = model.score(read_transactions(spark, data_dir))
    return scored.select(
        "seq", F.col("model_score").alias("fraud_score"), "used_fallback"
    )


def score_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why historical transactions fall back to a score of 0 with the stored encoders.

    Returns one row per feature, reason and value. These transactions appear low-risk, so fraud
    among them can go undetected.
    """
    return audit_fallbacks(
        read_transactions(spark, data_dir), Encoders.load(spark, data_dir)
    )


def forest_score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions for the stored forest's alerts over the transaction history.

    Returns one row per model alert, so that an investigator can see why it was raised.
    """
    return explain_alerts(
        read_transactions(spark, data_dir), ForestModel.load(spark, data_dir)
    )
