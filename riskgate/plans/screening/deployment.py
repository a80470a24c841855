"""End-to-end deployment: load profiles, reset the totals, then screen on one or both paths."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import floor_div
from riskgate.functions.times import DAY
from riskgate.operators.arrivals import (
    arrival_range,
    received_between,
    split_into_loads,
)
from riskgate.operators.counters import TOTALS, read_totals
from riskgate.operators.verdicts import (
    MODEL_ALERT,
    SCORE_THRESHOLD,
    DirectPolicy,
    StreamPolicy,
)
from riskgate.plans.monitoring.dashboard import refresh, watch_dashboard
from riskgate.plans.profiles.loading import load_profiles
from riskgate.plans.screening.direct import screen_transactions
from riskgate.scoring.forest import ForestModel, load_or_rules_only
from riskgate.session import run_concurrently, materialize, new_scratch_path
from riskgate.sources.replay import Inbox, stream_files
from riskgate.sources.screening_tables import FEEDS_BY_TIME
from riskgate.sources.serving import (
    ALERT_LIST,
    LIVE_LIST,
    FolderServingStore,
    ServingStore,
)
from riskgate.sources.store import Snapshot, TableStore
from riskgate.sources.tables import (
    literal_rows,
    read_table,
    read_transactions,
    table_path,
)
from riskgate.sources.topics import open_topic
from riskgate.streaming.runner import (
    run_streams_concurrently,
    running_streams,
    wait_until_idle,
)
from riskgate.streaming.screening import screen_messages, screen_topic

WATCH_PERIOD = 14 * DAY
PATHS = ["stream", "direct"]


def run_deployment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_dir: str,
    topic: str | None = None,
    threshold: float = SCORE_THRESHOLD,
    serving: ServingStore | None = None,
    trigger_interval: str | None = None,
) -> Snapshot:
    """Run the direct path, plus the stream path if a topic is given, writing to one store.

    Each stage records its progress in the store, so reruns are idempotent: they process only new
    data and never reset the totals or duplicate or delete either path's records. If
    ``trigger_interval`` is set, the paths run continuously.
    """
    store = TableStore(spark, output_dir)
    input_tables = ("stored_profiles", "profile_updates", "stored_counters")
    profile_snapshot = load_profiles(
        *(read_table(spark, data_dir, table) for table in input_tables), store
    )
    if serving:
        serving.publish_profiles(profile_snapshot.read("profiles"))

    model = (ForestModel.load if topic else load_or_rules_only)(spark, model_dir)
    input_path = table_path(data_dir, "bank_transactions")
    transactions = stream_files(spark, input_path, "bank_transactions", spread=True)
    outputs = FEEDS_BY_TIME, serving
    jobs = [screen_transactions(transactions, model, DirectPolicy(threshold), *outputs)]
    if topic:
        stream = open_topic(topic).stream(spark)
        jobs.append(screen_messages(stream, model, StreamPolicy(threshold), *outputs))
    return run_streams_concurrently(jobs, store, trigger_interval)


def compute_totals_by_path(snapshot: Snapshot) -> DataFrame:
    """Count the rows in the shared history and feeds per source path, with an ``all`` rollup."""
    table = F.col("table")
    combined = literal_rows(
        snapshot.spark, F.explode(F.lit(PATHS)).alias("source_path")
    )
    for name in ("screened", "recent_live", "recent_alerts"):
        tagged = snapshot.read(name).withColumn("table", F.lit(name))
        combined = combined.unionByName(tagged, allowMissingColumns=True)
    totals = combined.rollup("source_path").agg(
        F.count_if(table == "screened").alias("total_transactions"),
        F.count_if((table == "screened") & F.col("is_fraud")).alias("total_frauds"),
        F.count_if(table == "recent_live").alias("in_live_feed"),
        F.count_if(table == "recent_alerts").alias("in_alert_feed"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return totals.fillna({"source_path": "all"})


def combined_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the deployment with both paths and return each path's counts in the shared outputs.

    Returns one row per path plus a combined row, to reconcile the shared feeds and totals.
    """
    output_dir = new_scratch_path(spark, "deployment")
    topic = table_path(data_dir, "topic_messages")
    return compute_totals_by_path(
        run_deployment(spark, data_dir, output_dir, model_dir=data_dir, topic=topic)
    )


def concurrent_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both paths concurrently, three batches each, sharing one history and one serving store.

    Returns one row per record, with its positions in the published lists and the published totals,
    to verify that neither writer lost or overwrote an update.
    """
    work_dir = new_scratch_path(spark, "concurrent-paths")
    model = ForestModel.load(spark, data_dir)
    serving = FolderServingStore(spark, f"{work_dir}/serving")

    def run_path(build_job, table: str, order_col: str) -> None:
        inbox = Inbox(spark, table)
        job = build_job(inbox.stream(), model, feeds=FEEDS_BY_TIME, serving=serving)
        with running_streams([job], TableStore(spark, f"{work_dir}/history")) as (
            query,
        ):
            for batch in split_into_loads(
                read_table(spark, data_dir, table), order_col, 3
            ):
                inbox.deliver(batch)
                wait_until_idle(query)

    run_stream_path = partial(run_path, screen_messages, "topic_messages", "msg_offset")
    run_direct_path = partial(run_path, screen_transactions, "bank_transactions", "seq")
    run_concurrently(spark, [run_stream_path, run_direct_path])

    join_keys = ["source_path", "arrival_no"]
    alert_type = F.when(F.col("is_fraud"), F.coalesce("fraud_type", F.lit(MODEL_ALERT)))
    history = TableStore(spark, f"{work_dir}/history").read("screened")
    records = history.select(
        *join_keys, "transaction_id", alert_type.alias("alert_type")
    )
    for name, index_col in ((LIVE_LIST, "live_index"), (ALERT_LIST, "alert_index")):
        # Published lists are capped in size, so they are safe to broadcast.
        entries = (
            serving.entries()
            .where(F.col("list_name") == name)
            .select(*join_keys, "list_index")
        )
        records = records.join(
            F.broadcast(entries.toDF(*join_keys, index_col)), join_keys, "left"
        )
    totals = read_totals(serving.dashboard_inputs(spark).counters).first()
    return records.withColumns(
        {name: F.lit(totals[name]).cast("long") for name in TOTALS}
    )


def dashboard_watch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen two-week batches on the direct path, refreshing the dashboard after each one.

    Returns one KPI row from before anything is published and one after each non-empty period.
    """
    work_dir = new_scratch_path(spark, "dashboard-watch")
    inbox = Inbox(spark, "bank_transactions")
    serving = FolderServingStore(spark, f"{work_dir}/serving")
    job = screen_transactions(
        inbox.stream(), load_or_rules_only(spark, data_dir), serving=serving
    )
    fraud_types = read_table(spark, data_dir, "fraud_types")
    refreshes = watch_dashboard(
        serving,
        fraud_types,
        TableStore(spark, f"{work_dir}/dashboard"),
        pause_seconds=0,
    )

    transactions = read_transactions(spark, data_dir)
    first_arrival, _ = arrival_range(transactions)
    period_index = floor_div(F.unix_micros("received_at") - first_arrival, WATCH_PERIOD)
    period_starts = (
        transactions.select(first_arrival + period_index * WATCH_PERIOD)
        .distinct()
        .collect()
    )
    kpi_dfs = [materialize(_read_kpis(next(refreshes)))]
    with running_streams([job], TableStore(spark, f"{work_dir}/screening")) as (query,):
        for (start,) in sorted(period_starts):
            inbox.deliver(
                transactions.where(received_between(start, start + WATCH_PERIOD))
            )
            wait_until_idle(query)
            kpi_dfs.append(materialize(_read_kpis(next(refreshes))))
    numbered_dfs = (
        df.select(F.lit(n).alias("refresh_no"), "*") for n, df in enumerate(kpi_dfs)
    )
    return reduce(DataFrame.union, numbered_dfs)


def served_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the topic, refresh the dashboard from the serving store, and return its KPIs.

    Returns a single row showing what an operator sees once the stream has caught up.
    """
    work_dir = new_scratch_path(spark, "served-dashboard")
    serving = FolderServingStore(spark, f"{work_dir}/serving")
    topic = table_path(data_dir, "topic_messages")
    screen_topic(
        spark, topic, f"{work_dir}/screening", model_dir=data_dir, serving=serving
    )
    fraud_types = read_table(spark, data_dir, "fraud_types")
    dashboard = refresh(
        *serving.dashboard_inputs(spark),
        fraud_types,
        TableStore(spark, f"{work_dir}/dashboard"),
    )
    return _read_kpis(dashboard)


def _read_kpis(dashboard: Snapshot) -> DataFrame:
    return dashboard.read("headline").drop("last_update", "started_at", "cards")
