"""Unsupervised anomaly detection with histogram-based outlier scores (Goldstein and Dengel, 2012).

Each transaction is scored by how rare its feature values are across the full table. The histograms
have a fixed size and are embedded in the query plan as literals, so scoring needs no shuffle.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.identifiers import valid_device_or_null
from riskgate.functions.literals import folded_literal
from riskgate.functions.numbers import ceil_percent, finite
from riskgate.functions.times import utc_hour
from riskgate.operators.ranks import sort_key_literal, select_by_rank
from riskgate.session import materialize
from riskgate.sources.tables import read_transactions

ANOMALY_PERCENT = 5

# Each feature is hashed into this many bins, so high-cardinality columns cannot grow the model.
BINS = 4_096
REGION_DEGREES = 10


def fit_anomaly_scorer(transactions: DataFrame) -> Column:
    """Fit a histogram per feature and return the anomaly score expression.

    Each feature contributes the surprisal (negative log probability) of its value, centred on the
    feature's mean surprisal so that a typical transaction scores about 0.
    """
    features = _weighted_features()
    binned = transactions.select(
        F.posexplode(F.array(*(bin_index for bin_index, _ in features)))
    )
    histograms = [[0] * BINS for _ in features]
    for feature_index, bin_index, count in (
        binned.groupBy("pos", "col").count().collect()
    ):
        histograms[feature_index][bin_index] = count

    score = F.lit(0.0)
    for (bin_index, weight), histogram in zip(features, histograms):
        total = sum(histogram) + 1
        surprisals = [math.log(total / (count + 1)) for count in histogram]
        mean_surprisal = math.sumprod(histogram, surprisals) / total
        bin_scores = folded_literal(
            [weight * (surprisal - mean_surprisal) for surprisal in surprisals],
            "array<double>",
        )
        score += F.get(bin_scores, bin_index)
    return score


def rank_anomalies(
    transactions: DataFrame, share_pct: int = ANOMALY_PERCENT
) -> DataFrame:
    """Compute each row's ``anomaly_score`` and flag the top ``share_pct`` percent."""
    anomaly_score = fit_anomaly_scorer(transactions).alias("anomaly_score")
    scored = materialize(transactions.select("seq", anomaly_score))
    with_sort_key = scored.withColumn("descending", -F.col("anomaly_score"))

    def contains_cutoff(first_rank: Column, last_rank: Column, total: Column) -> Column:
        return ceil_percent(total, share_pct).between(first_rank, last_rank)

    order_by = ["descending", "seq"]
    cutoff = select_by_rank(
        with_sort_key.select(*order_by), [], order_by, contains_cutoff
    ).first()
    is_anomaly = (
        F.struct(*order_by) <= sort_key_literal(order_by, cutoff)
        if cutoff
        else F.lit(False)
    )
    return with_sort_key.select(*scored.columns, is_anomaly.alias("is_anomaly"))


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for the full transaction history and flag the top 5%.

    Returns one row per delivery. This can surface fraud patterns that no rule or label covers yet.
    """
    return rank_anomalies(read_transactions(spark, data_dir))


def _weighted_features() -> list[tuple[Column, float]]:
    """Return each feature's bin index and weight. Amount has double weight as it drives losses."""
    amount = finite("amount")
    log_amount_bucket = F.floor(F.signum(amount) * F.log2(1 + F.abs(amount)))
    region = [
        F.floor(finite(name) / REGION_DEGREES) for name in ("latitude", "longitude")
    ]
    ip_prefix = F.substring_index(F.substring_index("ip_address", ".", 1), ":", 1)
    features = [
        ([log_amount_bucket], 2.0),
        ([utc_hour("event_time")], 1.0),
        (["transaction_type", "merchant_category"], 1.0),
        (["country", "currency", *region], 0.5),
        ([ip_prefix, valid_device_or_null().isNull()], 1.0),
    ]
    return [
        (F.pmod(F.hash(*columns), F.lit(BINS)), weight) for columns, weight in features
    ]
