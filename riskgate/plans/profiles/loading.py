"""Updating stored profiles by full-row upsert or incrementally from new transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.moments import (
    merge_moments,
    moments,
    aggregate_moments,
    sample_stddev,
)
from riskgate.functions.numbers import all_not_null, finite, null_to_zero
from riskgate.operators import counters
from riskgate.operators.selection import first_per_group
from riskgate.schemas import PROFILE_FIELDS, PROFILE_VALUES
from riskgate.session import new_scratch_path
from riskgate.sources.store import Snapshot, TableStore, derive_load_name
from riskgate.sources.tables import read_table, read_transactions

TABLE = "profiles"


def upsert_profiles(stored_profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each user's latest update as a full row, recording the action in ``outcome``."""
    profile = F.struct(*PROFILE_VALUES, "created_at")
    latest_updates = first_per_group(
        updates.dropna(subset="user_id"), ["user_id"], [F.desc("update_seq")]
    )
    existing = stored_profiles.select("user_id", profile.alias("old"))
    incoming = latest_updates.select("user_id", profile.alias("new"))
    outcome = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .otherwise("updated")
    )
    merged = existing.join(incoming, "user_id", "full").withColumn(
        "profile", F.coalesce("new", "old")
    )
    return merged.select("user_id", "profile.*", outcome.alias("outcome"))


def load_profiles(
    stored_profiles: DataFrame,
    updates: DataFrame,
    stored_counters: DataFrame,
    store: TableStore,
    load_name: str | None = None,
) -> Snapshot:
    """Upsert ``profiles`` and reset ``counters`` in a single commit.

    ``stored_profiles`` and ``stored_counters`` seed a new store. Loads are idempotent, keyed by
    ``load_name`` or else by their sequence numbers, so a rerun does not reset the counters again.
    """
    load_name = load_name or f"profiles-{derive_load_name(updates, 'update_seq')}"
    if not store.latest().has_applied(load_name):
        with store.commit(load_name) as commit:
            commit.replace(
                TABLE,
                upsert_profiles(
                    _read_or_default(commit, TABLE, stored_profiles), updates
                ),
            )
            current_counters = _read_or_default(commit, "counters", stored_counters)
            commit.replace("counters", counters.reset_counters(current_counters))
    return store.latest()


def merge_amount_stats(profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Update each profile's count, mean and standard deviation, and add ``new_transactions``.

    Stored statistics are ignored unless all three are valid. When the count is 1, the standard
    deviation is treated as 0 regardless of the stored value.
    """
    count = F.col("total_transactions")
    mean = finite("avg_amount")
    stddev = F.when(count == 1, 0.0).otherwise(finite("std_amount"))
    stored_moments = moments(count, mean, stddev * stddev * (count - 1))
    prior_moments = F.when(all_not_null(mean, stddev), stored_moments).alias("earlier")
    batch_stats = (
        transactions.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(aggregate_moments(finite("amount")).alias("added"))
    )
    merged_moments = merge_moments(F.col("earlier"), F.col("added"))
    updated_stats = {
        "new_transactions": null_to_zero("added.n"),
        "total_transactions": null_to_zero("both.n"),
        "avg_amount": F.col("both.mean"),
        "std_amount": F.when(
            F.isnotnull("both"), null_to_zero(sample_stddev(F.col("both")))
        ),
    }
    joined = profiles.select(*PROFILE_FIELDS, prior_moments).join(
        batch_stats, "user_id", "full"
    )
    return (
        joined.withColumn("both", merged_moments)
        .withColumns(updated_stats)
        .drop("earlier", "added", "both")
    )


def load_amount_stats(
    stored_profiles: DataFrame,
    transactions: DataFrame,
    store: TableStore,
    load_name: str | None = None,
) -> Snapshot:
    """Idempotently merge a transaction batch into the stored profiles. Batches must not overlap."""
    load_name = load_name or f"amounts-{derive_load_name(transactions, 'seq')}"
    if not store.latest().has_applied(load_name):
        with store.commit(load_name) as commit:
            commit.replace(
                TABLE,
                merge_amount_stats(
                    _read_or_default(commit, TABLE, stored_profiles), transactions
                ),
            )
    return store.latest()


def profile_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into the stored profiles, reset the counters, and return the profiles.

    Returns one row per user, marked as inserted, updated or kept. This job runs before screening
    starts.
    """
    tables = ("stored_profiles", "profile_updates", "stored_counters")
    inputs = [read_table(spark, data_dir, table) for table in tables]
    return load_profiles(
        *inputs, TableStore(spark, new_scratch_path(spark, "profiles"))
    ).read(TABLE)


def profile_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge all transactions into the stored amount statistics.

    Returns one row per user. This keeps profiles current without rescanning older transactions.
    """
    stored_profiles = read_table(spark, data_dir, "stored_profiles")
    store = TableStore(spark, new_scratch_path(spark, "profiles"))
    merged = load_amount_stats(
        stored_profiles, read_transactions(spark, data_dir), store
    ).read(TABLE)
    return merged.select(
        "user_id",
        "new_transactions",
        "total_transactions",
        "avg_amount",
        F.when(F.col("total_transactions") > 1, F.col("std_amount")).alias(
            "std_amount"
        ),
    )


def _read_or_default(snapshot: Snapshot, table: str, default: DataFrame) -> DataFrame:
    return snapshot.read(table) if snapshot.has_table(table) else default
