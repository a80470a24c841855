"""Profile version history (SCD Type 2) and point-in-time lookups for transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import all_not_null, null_to_zero
from riskgate.operators.habits import amount_z, profile_versions
from riskgate.operators.running import (
    last_before,
    next_value,
    rows_before,
    with_running_aggregates,
)
from riskgate.operators.selection import first_per_group
from riskgate.schemas import PROFILE_VALUES
from riskgate.session import materialize
from riskgate.sources.tables import read_table, read_transactions

# Sort order for equal timestamps: stored profile, then updates, then transactions.
STORED, UPDATE, TRANSACTION = range(3)


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Assign version numbers and validity periods to each user's profiles, dropping no-op updates."""
    dated_versions = versions.dropna(subset="created_at")
    partition_by = ["user_id"]
    order_by = ["created_at"]
    deduplicated = first_per_group(
        dated_versions, [*partition_by, *order_by], [F.desc("update_seq")]
    )
    values = F.struct(*PROFILE_VALUES)
    with_previous = with_running_aggregates(
        deduplicated,
        partition_by,
        order_by,
        {"previous": last_before(values)},
        shaped_like=dated_versions,
    )
    changes = materialize(
        with_previous.where(~values.eqNullSafe(F.col("previous"))).drop("previous")
    )
    aggregates = {"earlier": rows_before(), "valid_to": next_value("created_at")}
    return with_running_aggregates(changes, partition_by, order_by, aggregates).select(
        "user_id",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        F.col("created_at").alias("valid_from"),
        "valid_to",
        *PROFILE_VALUES,
    )


def compare_with_profile_as_of(
    transactions: DataFrame, versions: DataFrame
) -> DataFrame:
    """Compare each transaction with the user's latest profile at or before its event time.

    The as-of join unions profiles and transactions into one timeline per user and forward-fills the
    profile, so a transaction never matches more than one version.
    """
    profile = F.struct(
        "created_at", "avg_amount", "std_amount", "usual_country", "usual_device"
    )
    profiles = versions.dropna(subset="created_at").select(
        "user_id",
        F.col("created_at").alias("event_time"),
        F.when(F.isnull("update_seq"), STORED).otherwise(UPDATE).alias("kind"),
        null_to_zero("update_seq").alias("seq"),
        profile.alias("made"),
    )
    events = transactions.select(
        "user_id", "event_time", "seq", "amount", "country", "device_fingerprint"
    ).withColumn("kind", F.lit(TRANSACTION))
    has_join_keys = all_not_null("user_id", "event_time")

    timeline = events.where(has_join_keys).unionByName(
        profiles, allowMissingColumns=True
    )
    order_by = ["event_time", "kind", "seq"]
    forward_filled = with_running_aggregates(
        timeline, ["user_id"], order_by, {"profile": last_before("made")}
    )
    enriched = forward_filled.where(F.col("kind") == TRANSACTION)
    all_events = enriched.unionByName(
        events.where(~has_join_keys), allowMissingColumns=True
    )
    return all_events.select(*events.columns, "profile.*").select(
        "seq",
        F.col("created_at").alias("profile_time"),
        amount_z().alias("amount_z"),
        (F.col("country") != F.col("usual_country")).alias("unusual_country"),
        (F.col("device_fingerprint") != F.col("usual_device")).alias("unusual_device"),
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from the stored profiles and their updates.

    Returns one row per user and version, so past decisions can be audited against the profile known
    at the time.
    """
    return build_validity_periods(_read_versions(spark, data_dir))


def profile_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every transaction with the profile in effect at its event time.

    Returns one row per delivery. Later profiles are never used, avoiding data leakage in training.
    """
    transactions = read_transactions(spark, data_dir)
    return compare_with_profile_as_of(transactions, _read_versions(spark, data_dir))


def _read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_profiles = read_table(spark, data_dir, "stored_profiles")
    return profile_versions(
        stored_profiles, read_table(spark, data_dir, "profile_updates")
    )
