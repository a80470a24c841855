"""User risk signals derived from the shared-device graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.operators.components import connected_components, star_edges
from riskgate.operators.spreading import propagate_values, nearest_sources
from riskgate.plans.networks.links import (
    build_device_links,
    label_components,
    compute_user_fraud_rates,
)
from riskgate.session import materialize
from riskgate.sources.tables import read_transactions

RISK_ITERATIONS = 10
OWN_RISK_WEIGHT = 0.5


def find_rings(transactions: DataFrame) -> DataFrame:
    """Group linked users into rings, the connected components of the shared-device graph."""
    members = connected_components(star_edges(build_device_links(transactions)))
    return label_components(members, transactions, "ring")


def hops_from_fraud(transactions: DataFrame) -> DataFrame:
    """Find each reachable user's nearest fraud user and device hop count; lowest ID breaks ties."""
    fraud_users = transactions.where("label_is_fraud").select(
        F.col("user_id").alias("node")
    )
    distances = nearest_sources(
        build_device_links(transactions), fraud_users.dropna().distinct()
    )
    return distances.toDF("user_id", "hops", "nearest_fraud_user")


def spread_risk(
    transactions: DataFrame, iterations: int = RISK_ITERATIONS
) -> DataFrame:
    """Compute each user's fraud rate and propagate it by averaging across shared devices."""
    initial_risks = materialize(
        compute_user_fraud_rates(transactions)
        .select("user_id", "own_risk")
        .toDF("node", "own")
    )
    risks = propagate_values(
        build_device_links(transactions), initial_risks, iterations, OWN_RISK_WEIGHT
    )
    return risks.toDF("user_id", "own_risk", "spread_risk")


def device_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all device-sharing rings and count the known fraud users in each.

    Returns one row per member. Accounts that share devices are often run by the same people.
    """
    return find_rings(read_transactions(spark, data_dir))


def hops_to_known_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's shortest-path distance to a confirmed fraud user.

    Returns one row per fraud user and per user reachable from one through shared devices, to
    prioritise investigations.
    """
    return hops_from_fraud(read_transactions(spark, data_dir))


def device_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user by propagating fraud risk through the shared-device graph.

    Returns one row per user, for ranking accounts that have no fraud history of their own.
    """
    return spread_risk(read_transactions(spark, data_dir))
