"""Streaming jobs that read or maintain user behaviour profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import count_true
from riskgate.operators.habits import (
    profile_deviation_flags,
    profile_versions,
    with_category_list,
)
from riskgate.operators.selection import first_per_group
from riskgate.operators.skew import skew_join
from riskgate.sources.replay import stream_table
from riskgate.sources.store import Commit
from riskgate.sources.tables import read_table
from riskgate.streaming.runner import StreamJob, run_in_scratch

MIN_PROFILE_DEVIATIONS = 2


def find_deviations(
    transactions: DataFrame,
    profiles: DataFrame,
    min_broken: int = MIN_PROFILE_DEVIATIONS,
) -> StreamJob:
    """Build a job that appends rows with ``min_broken`` or more profile flags to ``deviations``."""
    profile_lookup = with_category_list(profiles)
    flags = profile_deviation_flags()

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        flags_df = (
            skew_join(batch, profile_lookup, ["user_id"], "seq")
            .select(
                "seq", "user_id", *(flag.alias(name) for name, flag in flags.items())
            )
            .withColumn("odd_flags", count_true(map(F.col, flags)))
        )
        commit.append("deviations", flags_df.where(F.col("odd_flags") >= min_broken))

    columns = (
        "seq",
        "user_id",
        "amount",
        "country",
        "device_fingerprint",
        "merchant_category",
    )
    return StreamJob("deviations", transactions.select(*columns), write_batch)


def keep_profiles_current(updates: DataFrame, stored: DataFrame) -> StreamJob:
    """Build a job that upserts updates into ``profiles``, seeding the table from ``stored``.

    Versions are ranked by creation time, not arrival, so a late update cannot replace a newer one.
    """
    newest_first = [F.desc("created_at"), F.desc("update_seq")]

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        if commit.has_table("profiles"):
            existing_df = commit.read_keys(
                "profiles", batch.select("user_id").distinct()
            )
        else:
            existing_df = stored
        latest_df = first_per_group(
            profile_versions(existing_df, batch), ["user_id"], newest_first
        )
        commit.upsert("profiles", latest_df, ["user_id"])

    return StreamJob("profiles", updates, write_batch)


def stream_profile_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed transactions that deviate from the user's profile in at least two ways.

    One row per finding, with deviation flags for amount, country, device and category.
    """
    transactions = stream_table(spark, data_dir, "bank_transactions")
    job = find_deviations(transactions, read_table(spark, data_dir, "stored_profiles"))
    return run_in_scratch(spark, job).read("deviations")


def stream_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest profile after applying the update stream.

    One row per user, with the sequence number of the source update.
    """
    updates = stream_table(spark, data_dir, "profile_updates")
    job = keep_profiles_current(updates, read_table(spark, data_dir, "stored_profiles"))
    return run_in_scratch(spark, job).read("profiles")
