"""Archiving the screening history by day and purging expired rows.

A run makes three commits and can be safely interrupted between them. First, it seals the history
tables by moving their contents to staging table names, a metadata-only step that lets screening
continue. Next, it merges the sealed rows into the archive, a separate store under the history
directory. Finally, it clears the sealed tables.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.times import utc_day
from riskgate.scoring.forest import ForestModel
from riskgate.session import run_concurrently, new_scratch_path
from riskgate.sources.replay import build_ordered_streams
from riskgate.sources.store import READER_GRACE_SECONDS, Commit, Snapshot, TableStore
from riskgate.sources.tables import empty_frame
from riskgate.streaming.runner import run_parts_sequentially
from riskgate.streaming.screening import screen_messages

RETENTION_DAYS = 30
# Arrival timestamp column of each table that grows with the stream.
ARRIVAL_TIME_COLUMNS = {
    "screened": "arrived_at",
    "quarantine": "broker_time",
    "alerts": "arrived_at",
}
SEALED_TABLE_NAMES = {table: f"sealed_{table}" for table in ARRIVAL_TIME_COLUMNS}
REMOVED_COUNTS_SCHEMA = (
    "arrival_day date, expired boolean, scored_removed long, rejected_removed long"
)

_SEALING = "retention-seal"
_RELEASING = "retention-release"


def archive_history(
    history: TableStore,
    keep_days: int = RETENTION_DAYS,
    grace_seconds: float = READER_GRACE_SECONDS,
) -> Snapshot:
    """Move history rows into the day-partitioned archive and return its latest snapshot.

    A partition expires once it is ``keep_days`` older than the latest one. It then retains only
    alerts and flagged rows, and ``removed`` records the purged row counts. Only partitions that
    receive rows or newly expire are rewritten. Feeds and totals are unchanged.

    Superseded directories are deleted after ``grace_seconds``, but only if this ``history``
    instance wrote them. ``unused_folders`` lists those from other runs, for cleanup by storage
    lifecycle rules.
    """
    archive = open_archive(history)
    _archive_sealed_tables(history, archive, keep_days)
    snapshot = history.latest()
    if any(map(snapshot.folders, ARRIVAL_TIME_COLUMNS)):
        history.apply(_SEALING, (snapshot.last_step(_SEALING) or 0) + 1, _seal_tables)
        _archive_sealed_tables(history, archive, keep_days)
    else:
        _extend(archive, {}, snapshot.last_step(_SEALING) or 0, keep_days)
    history.free_superseded(grace_seconds)
    return archive.latest()


def open_archive(history: TableStore) -> TableStore:
    """Open the archive store for the given history store."""
    return TableStore(history.spark, history.root.path_of("archive"))


def summarize_archive_by_day(archive: Snapshot) -> DataFrame:
    """Count the archive's retained and purged rows per arrival day."""
    summary = archive.read("removed", REMOVED_COUNTS_SCHEMA)
    for table, count_col in zip(
        ARRIVAL_TIME_COLUMNS, ("scored_kept", "rejected_kept", "alerts")
    ):
        retained_counts = (
            archive.read(table, "arrival_day date").groupBy("arrival_day").count()
        )
        summary = summary.join(
            retained_counts.toDF("arrival_day", count_col), "arrival_day", "left"
        )
    count_cols = [
        "scored_kept",
        "scored_removed",
        "rejected_kept",
        "rejected_removed",
        "alerts",
    ]
    return summary.fillna(0, count_cols).select("arrival_day", "expired", *count_cols)


def history_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the topic in three batches, archive the history, and summarize the archive by day.

    Returns one row per arrival day. Its retained and purged counts sum to that day's message count.
    """
    history = TableStore(spark, new_scratch_path(spark, "history"))
    streams = build_ordered_streams(
        spark, data_dir, "topic_messages", "msg_offset", min_batches=3
    )
    run_parts_sequentially(
        partial(screen_messages, scorer=ForestModel.load(spark, data_dir)),
        streams,
        history,
    )
    return summarize_archive_by_day(archive_history(history, grace_seconds=0))


def _seal_tables(commit: Commit) -> None:
    for table in filter(commit.has_table, ARRIVAL_TIME_COLUMNS):
        commit.empty(table, into=SEALED_TABLE_NAMES[table])


def _clear_sealed_tables(commit: Commit) -> None:
    for name in filter(commit.has_table, SEALED_TABLE_NAMES.values()):
        commit.empty(name)


def _archive_sealed_tables(
    history: TableStore, archive: TableStore, keep_days: int
) -> None:
    """Archive the most recently sealed tables, unless already archived, then clear them."""
    snapshot = history.latest()
    seal_step = snapshot.last_step(_SEALING)
    if seal_step is None or snapshot.has_applied(_RELEASING, seal_step):
        return
    sealed_names = {
        table: name
        for table, name in SEALED_TABLE_NAMES.items()
        if snapshot.has_table(name)
    }
    if not archive.latest().has_applied("archiving", seal_step):
        sealed_dfs = {
            table: snapshot.read(name) for table, name in sealed_names.items()
        }
        _extend(archive, sealed_dfs, seal_step, keep_days)
    history.apply(_RELEASING, seal_step, _clear_sealed_tables)


def _extend(
    archive: TableStore,
    sealed_dfs: dict[str, DataFrame],
    seal_step: int,
    keep_days: int,
) -> None:
    """Rewrite the day partitions that receive sealed rows or have newly expired, in one commit."""
    spark = archive.spark
    day_col = F.col("arrival_day")
    snapshot = archive.latest()
    incoming = {
        table: df.withColumn("arrival_day", utc_day(ARRIVAL_TIME_COLUMNS[table]))
        for table, df in sealed_dfs.items()
    }
    removed_counts = snapshot.read("removed", REMOVED_COUNTS_SCHEMA)
    expired_by_day = dict(removed_counts.select(day_col, "expired").collect())
    incoming_days_df = _union(
        spark, [df.select(day_col) for df in incoming.values()], "arrival_day date"
    )
    incoming_days = {day for (day,) in incoming_days_df.distinct().collect()}
    latest_day = max(incoming_days | expired_by_day.keys(), default=date.min)
    expiring_days = {
        day
        for day, was_expired in expired_by_day.items()
        if not was_expired and (latest_day - day).days >= keep_days
    }
    affected_days = [day.isoformat() for day in incoming_days | expiring_days]
    if not affected_days:
        return

    is_expired = F.datediff(F.lit(latest_day), day_col) >= keep_days
    purge_conditions = {
        "screened": is_expired & ~F.col("is_fraud"),
        "quarantine": is_expired,
        "alerts": F.lit(False),
    }
    with archive.commit("archiving", seal_step) as commit:

        def rewrite_partitions(table: str) -> DataFrame:
            frames = [incoming[table]] if table in incoming else []
            frames += (
                [snapshot.read(table, days=affected_days)]
                if snapshot.has_table(table)
                else []
            )
            df = reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), frames
            )
            commit.replace_days(
                table, df.where(~purge_conditions[table]), "arrival_day", affected_days
            )
            purge_flags = (
                purge_conditions[table] & F.lit(table == name)
                for name in ("screened", "quarantine")
            )
            return df.select(
                day_col, is_expired, *(flag.cast("long") for flag in purge_flags)
            )

        tables = [
            table
            for table in ARRIVAL_TIME_COLUMNS
            if table in incoming or snapshot.has_table(table)
        ]
        new_removals = run_concurrently(
            spark, [partial(rewrite_partitions, table) for table in tables]
        )
        by_day = _union(
            spark, [removed_counts, *new_removals], REMOVED_COUNTS_SCHEMA
        ).groupBy(day_col)
        totals = (
            F.sum(name).alias(name) for name in ("scored_removed", "rejected_removed")
        )
        commit.replace(
            "removed", by_day.agg(F.max("expired").alias("expired"), *totals)
        )


def _union(spark: SparkSession, frames: list[DataFrame], schema: str) -> DataFrame:
    return reduce(DataFrame.union, frames, empty_frame(spark, schema))
