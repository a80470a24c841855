"""Community detection on the graph of users and their shared devices and IP addresses.

Carrier IPs connect most users into one component that is too large to investigate. Label
propagation partitions it: each user takes the label with the highest total edge weight, and each
identifier takes the most common label among its users. The two sides update alternately and ties
go to the lowest label, so each update either increases the intra-label weight or only lowers
labels, which guarantees convergence (Cordasco and Gargano, 2010). A connected set of users with the
same label is a *cluster*; clusters too large to investigate are split into equal-sized communities.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import floor_div, null_to_zero
from riskgate.operators.components import connected_components, star_edges
from riskgate.operators.running import rows_before, with_running_aggregates, sum_overall
from riskgate.operators.selection import first_per_group
from riskgate.operators.skew import HotKeys, skew_join
from riskgate.plans.networks.links import (
    aggregate_identifier_usage,
    label_components,
    with_identifier_user_stats,
)
from riskgate.session import LoopState, materialize
from riskgate.sources.tables import read_transactions

MAX_COMMUNITY_SIZE = 25

DEVICE_EDGE_WEIGHT = 1.0
IP_EDGE_WEIGHT = 0.5


def find_communities(
    transactions: DataFrame, max_size: int = MAX_COMMUNITY_SIZE
) -> DataFrame:
    """Assign users who share a device or IP address to communities of 2 to ``max_size`` users.

    Communities split from the same cluster, such as a device farm, share its ``cluster_id``.
    A device links its users regardless of their number. An IP with more than ``max_size`` users is
    treated as a carrier IP, and users with no other links are returned with a null community.
    ``attachment`` is the weighted share of a user's links that fall within their community.
    """
    links = materialize(_shared_links(transactions))
    is_device = F.col("strength") == DEVICE_EDGE_WEIGHT
    peer_count = F.col("sharers") - 1
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    weight = (
        F.when(is_device, DEVICE_EDGE_WEIGHT)
        .otherwise(IP_EDGE_WEIGHT / peer_count)
        .cast("decimal(16,15)")
    )
    edges = links.where(is_device | (peer_count < max_size)).withColumn("pull", weight)

    members = materialize(
        _split_clusters(_UserIdentifierGraph(edges).clusters(), max_size)
    )
    communities = label_components(members, transactions, "community").where(
        "community_size > 1"
    )
    communities = materialize(communities)
    output_cols = [
        "community_id",
        "community_size",
        "fraud_users",
        "attachment",
        "cluster_id",
    ]
    linked_users = _compute_attachment_scores(links, communities).join(
        _with_shuffle_hint(communities), "user_id", "left"
    )
    return linked_users.select("user_id", *output_cols)


def collusion_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked users into communities small enough to investigate, with fraud user counts.

    Returns one row per user who shares a device or IP address, as leads on organised fraud.
    """
    return find_communities(read_transactions(spark, data_dir))


class _UserIdentifierGraph:
    """Bipartite graph with edges from ``user_id`` to ``identifier``, weighted by ``pull``."""

    def __init__(self, edges: DataFrame):
        self._ties = materialize(
            edges.select("user_id", "identifier", "pull", "first_user")
        )
        self._by_user = HotKeys.of(self._ties, ["user_id"])
        self._by_identifier = HotKeys.of(self._ties, ["identifier"])

    def clusters(self) -> DataFrame:
        """Return clustered users as ``node``, with ``component`` and top-weight ``identifier``."""
        labels = self._with_loners_adopted(self._settled_labels())
        labelled_edges = materialize(self._ties_of(labels))
        links = labelled_edges.select("user_id", F.struct("identifier", "label")).toDF(
            "node", "via"
        )
        strongest_edges = self._strongest(self._ties).select(
            F.col("user_id").alias("node"), "identifier"
        )
        return connected_components(star_edges(links)).join(
            _with_shuffle_hint(strongest_edges), "node"
        )

    def _settled_labels(self) -> DataFrame:
        state = LoopState(self._ties.sparkSession, "communities")
        checksum = None
        candidates = self._ties.withColumnRenamed("first_user", "label")
        while True:
            label_weights = candidates.groupBy("user_id", "label").agg(
                F.sum("pull").alias("pull")
            )
            best_labels = first_per_group(
                label_weights, ["user_id"], [F.desc("pull"), "label"]
            )
            labels = state.advance(best_labels.drop("pull"))
            prev_checksum = checksum
            checksum = labels.agg(F.bit_xor(F.xxhash64("user_id", "label"))).first()
            if checksum == prev_checksum:
                return labels
            candidates = self._by_identifier.join(
                self._ties, self._majorities(labels), "user_id"
            )

    def _with_loners_adopted(self, labels: DataFrame) -> DataFrame:
        """Relabel singleton users to match the other users of their top-weight identifier."""
        label_sizes = labels.groupBy("label").agg(F.count("*").alias("users"))
        labels_with_size = materialize(
            skew_join(labels, _with_shuffle_hint(label_sizes), ["label"], "user_id")
        )
        non_singletons = labels_with_size.where("users > 1").select("user_id", "label")
        singleton_edges = self._ties_of(
            labels_with_size.where("users = 1").select("user_id")
        )
        reassigned = self._by_identifier.join(
            self._strongest(singleton_edges),
            self._majorities(non_singletons),
            "user_id",
            "left",
        )
        return non_singletons.union(
            reassigned.select("user_id", F.coalesce("label", "identifier"))
        )

    def _majorities(self, labels: DataFrame) -> DataFrame:
        votes = self._ties_of(labels).groupBy("identifier", "label")
        majority_labels = first_per_group(
            votes.count(), ["identifier"], [F.desc("count"), "label"]
        )
        return _with_shuffle_hint(majority_labels.drop("count"))

    def _ties_of(self, users: DataFrame) -> DataFrame:
        return self._by_user.join(self._ties, _with_shuffle_hint(users), "identifier")

    @staticmethod
    def _strongest(edges: DataFrame) -> DataFrame:
        return first_per_group(edges, ["user_id"], [F.desc("pull"), "identifier"])


def _with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for data that scales with user count, so neither side is broadcast.

    Edges and labels compress so well that Spark underestimates their size from the files, and would
    broadcast them through the driver on every iteration.
    """
    return df.hint("merge")


def _shared_links(transactions: DataFrame) -> DataFrame:
    identifier = F.concat_ws(":", "kind", "identifier_text").alias("identifier")
    base_weight = F.when(F.col("kind") == "device", DEVICE_EDGE_WEIGHT).otherwise(
        IP_EDGE_WEIGHT
    )
    links = aggregate_identifier_usage(transactions).select(
        "user_id", identifier, base_weight.alias("strength")
    )
    return with_identifier_user_stats(materialize(links), ["identifier"]).where(
        F.col("sharers") > 1
    )


def _compute_attachment_scores(links: DataFrame, communities: DataFrame) -> DataFrame:
    """Compute each user's weighted mean share of same-community peers across their identifiers."""
    user_links = materialize(
        skew_join(
            links, _with_shuffle_hint(communities), ["user_id"], "identifier", "left"
        )
    )
    member_counts = user_links.groupBy("identifier", "community_id").agg(
        F.count("*").alias("together")
    )
    internal_share = null_to_zero((F.col("together") - 1) / (F.col("sharers") - 1))
    return (
        skew_join(
            user_links,
            _with_shuffle_hint(member_counts),
            ["identifier", "community_id"],
            "user_id",
            "left",
        )
        .groupBy("user_id")
        .agg(
            (F.sum(F.col("strength") * internal_share) / F.sum("strength")).alias(
                "attachment"
            )
        )
    )


def _split_clusters(clusters: DataFrame, max_size: int) -> DataFrame:
    """Split clusters evenly into the fewest parts within ``max_size``, ordered by identifier."""
    clusters = materialize(clusters)
    cluster_ids = clusters.groupBy("component").agg(F.min("node").alias("cluster_id"))
    aggregates = {"place": rows_before(), "users": sum_overall(F.lit(1))}
    indexed = with_running_aggregates(
        clusters, ["component"], ["identifier", "node"], aggregates
    )
    part_index = floor_div(
        F.col("place") * F.ceil(F.col("users") / max_size), F.col("users")
    )
    return skew_join(
        indexed,
        _with_shuffle_hint(cluster_ids),
        ["component"],
        "node",
        shaped_like=clusters,
    ).select(
        "node",
        F.struct("component", part_index.alias("part")).alias("component"),
        "cluster_id",
    )
