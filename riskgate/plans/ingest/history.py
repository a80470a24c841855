"""A history table with the latest record for each transaction, partitioned by event day."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.times import utc_day
from riskgate.operators.arrivals import split_into_loads
from riskgate.session import run_concurrently, new_scratch_path
from riskgate.sources.store import Commit, TableStore, derive_load_name
from riskgate.sources.tables import read_transactions

TABLE = "history"


def upsert_load(load_df: DataFrame, store: TableStore, name: str | None = None) -> None:
    """Upsert a load of deliveries into ``history`` by transaction ID.

    All fields come from the delivery with the highest ``seq``. Rows with a null ID go to
    ``quarantine``. The upsert is idempotent: each load is identified by ``name``, or by its sequence
    numbers if unnamed. Different loads must not share deliveries.
    """
    name = name or derive_load_name(load_df, "seq")
    if not store.latest().has_applied(name):
        with store.commit(name) as commit:
            writes = [
                partial(
                    _upsert,
                    commit,
                    _as_history_rows(load_df.dropna(subset="transaction_id")),
                ),
                partial(
                    commit.append,
                    "quarantine",
                    load_df.where(F.isnull("transaction_id")),
                ),
            ]
            run_concurrently(store.spark, writes)


def transaction_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into an empty history table in three incremental loads.

    Returns the latest record for each transaction ID, so duplicates and corrections are not counted
    as new payments.
    """
    store = TableStore(spark, new_scratch_path(spark, "history"))
    for index, load_df in enumerate(
        split_into_loads(read_transactions(spark, data_dir), "seq", 3)
    ):
        upsert_load(load_df, store, name=f"load-{index}")
    return store.read(TABLE).select(
        "transaction_id",
        "first_seq",
        "last_seq",
        "deliveries",
        "user_id",
        "amount",
        "currency",
        "event_time",
        "event_day",
    )


def _as_history_rows(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumns(
        {
            "first_seq": F.col("seq"),
            "last_seq": F.col("seq"),
            "deliveries": F.lit(1).cast("long"),
            "event_day": utc_day("event_time"),
        }
    ).drop("seq")


def _upsert(commit: Commit, rows: DataFrame) -> None:
    """Upsert rows, rewriting only the day partitions that hold them or their previous versions."""
    days = None
    if commit.has_table(TABLE):
        ids = rows.select("transaction_id").distinct()
        existing = commit.read(TABLE).join(ids, "transaction_id", "left_semi")
        affected_days = (
            rows.select("event_day").union(existing.select("event_day")).distinct()
        )
        days = {
            day
            for (day,) in affected_days.select(
                F.col("event_day").cast("string")
            ).collect()
        }
        rows = rows.unionByName(commit.read(TABLE, days=days))

    metadata_aggs = {"first_seq": F.min, "last_seq": F.max, "deliveries": F.sum}
    data_columns = rows.drop("transaction_id", *metadata_aggs).columns
    merged = rows.groupBy("transaction_id").agg(
        *(aggregate(name).alias(name) for name, aggregate in metadata_aggs.items()),
        F.max_by(F.struct(*data_columns), "last_seq").alias("winner"),
    )
    latest = merged.select("transaction_id", *metadata_aggs, "winner.*")
    commit.replace_days(TABLE, latest, "event_day", days)
