"""Command-line interface with one subcommand per scheduled or long-running job.

Each subcommand is a function below. Its parameters become CLI options, configured in ``OPTIONS``.
Parameters without a default are required.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from riskgate.catalog import all_queries
from riskgate.functions.rules import RULE_CODES
from riskgate.operators.ranks import compute_ranking_metrics
from riskgate.operators.verdicts import SCORE_THRESHOLD, StreamPolicy
from riskgate.plans.ingest import history
from riskgate.plans.models import retraining
from riskgate.plans.monitoring import dashboard
from riskgate.plans.monitoring.panels import AlertFilter
from riskgate.plans.profiles import loading
from riskgate.plans.screening import backfill, deployment, direct, publishing, retention
from riskgate.scoring.forest import ForestModel
from riskgate.scoring.registry import ModelRegistry
from riskgate.session import build_session, scratch_space
from riskgate.sources.screening_tables import FEEDS_BY_NUMBER, FEEDS_BY_TIME
from riskgate.sources.serving import ServingStore, open_serving_store
from riskgate.sources.store import TableStore
from riskgate.sources.tables import read_with_schema, read_table
from riskgate.sources.topics import FolderTopic, open_topic
from riskgate.streaming.file_drops import ingest_drops
from riskgate.streaming.model_swap import screen_with_registry
from riskgate.streaming.screening import get_feed_config, screen_topic

OPTIONS = {
    "query": {
        "help": "a name from list-queries",
        "choices": all_queries(),
        "metavar": "NAME",
    },
    "data": {"help": "the folder of input tables"},
    "transactions": {"help": "Parquet data laid out as bank_transactions"},
    "topic": {"help": "kafka://host:port/name, or a folder of Parquet messages"},
    "messages": {"help": "Parquet data laid out as topic_messages"},
    "drops": {
        "help": "the folder that receives arrival_day=YYYY-MM-DD folders of JSON lines"
    },
    "model": {"help": "the folder of forest_trees and encoder_classes"},
    "registry": {"help": "the folder of promoted model versions"},
    "output": {"help": "the folder of results"},
    "table": {"help": "the name of a table in the output folder"},
    "serving": {
        "help": "redis://host:port, or a folder, that holds the dashboard's lists"
    },
    "threshold": {"help": "the score that raises an alert", "type": float},
    "every": {
        "help": "keep running, with a step every such interval, like '2 seconds'"
    },
    "shared": {
        "help": "the other path writes to this output too",
        "action": "store_true",
    },
    "ledger": {
        "help": "the folder that records what a broker was sent, for reruns to skip"
    },
    "keep_days": {
        "help": "for how many days to keep unflagged and rejected rows",
        "type": int,
    },
    "types": {"help": "the alert types to keep; none for all", "nargs": "*"},
    "min_score": {"help": "the lowest score to keep", "type": float},
    "days": {
        "help": "the first and last arrival day",
        "nargs": 2,
        "type": date.fromisoformat,
    },
}


def list_queries() -> None:
    """List the built-in queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def run(spark, query, data, output=None) -> None:
    """Run a built-in query and write the result as Parquet or show the first rows."""
    result_df = all_queries()[query](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def show(spark, output, table) -> None:
    """Show the first rows of a job's output table."""
    TableStore(spark, output).read(table).show(truncate=False)


def screen_stream(
    spark,
    topic,
    model,
    output,
    serving=None,
    threshold=SCORE_THRESHOLD,
    every=None,
    shared=False,
) -> None:
    """Screen messages from a topic, resuming where the last run stopped."""
    feed_config = FEEDS_BY_TIME if shared else None
    screen_topic(
        spark,
        topic,
        output,
        model,
        threshold,
        _open_optional_serving_store(spark, serving),
        feed_config,
        every,
    )


def screen_swappable(
    spark,
    topic,
    registry,
    output,
    serving=None,
    threshold=SCORE_THRESHOLD,
    every=None,
    shared=False,
) -> None:
    """Screen a topic, scoring each micro-batch with the registry's latest promoted model."""
    source = open_topic(topic)
    model_registry = ModelRegistry(spark, registry)
    sink_args = (
        FEEDS_BY_TIME if shared else get_feed_config(source)
    ), _open_optional_serving_store(spark, serving)
    job = screen_with_registry(
        source.stream(spark), model_registry, StreamPolicy(threshold), *sink_args
    )
    job.run(output, every)


def screen_direct(
    spark,
    transactions,
    model,
    output,
    serving=None,
    threshold=SCORE_THRESHOLD,
    every=None,
    shared=False,
) -> None:
    """Screen typed transaction files that have arrived since the last run."""
    store = _open_optional_serving_store(spark, serving)
    feed_config = FEEDS_BY_TIME if shared else FEEDS_BY_NUMBER
    direct.screen_table(
        spark, transactions, output, model, threshold, store, feed_config, every
    )


def publish(spark, transactions, model, topic, ledger=None) -> None:
    """Score and publish transactions that have not yet been sent to the topic."""
    transactions_df = read_with_schema(spark, transactions, "bank_transactions")
    publishing.publish_transactions(transactions_df, topic, model, ledger)


def load_profiles(spark, data, output) -> None:
    """Upsert profile updates into the stored profiles, then reset the totals."""
    table_names = ("stored_profiles", "profile_updates", "stored_counters")
    input_dfs = [read_table(spark, data, table) for table in table_names]
    loading.load_profiles(*input_dfs, TableStore(spark, output))


def deploy(
    spark,
    data,
    model,
    output,
    topic=None,
    serving=None,
    threshold=SCORE_THRESHOLD,
    every=None,
) -> None:
    """Load profiles, then run direct screening and, given a topic, concurrent stream screening."""
    store = _open_optional_serving_store(spark, serving)
    deployment.run_deployment(
        spark, data, output, model, topic, threshold, store, every
    )


def refresh_dashboard(
    spark,
    data,
    output,
    serving=None,
    types=RULE_CODES,
    min_score=SCORE_THRESHOLD,
    every=None,
) -> None:
    """Refresh the dashboard tables from a serving store if given, otherwise from stored feeds."""
    fraud_types_df = read_table(spark, data, "fraud_types")
    alert_filter = AlertFilter(tuple(types), min_score)
    source = _open_optional_serving_store(spark, serving) or dashboard.StoredFeeds(data)
    interval_seconds = pd.Timedelta(every or 0).total_seconds()
    for _ in dashboard.watch_dashboard(
        source,
        fraud_types_df,
        TableStore(spark, output),
        alert_filter,
        interval_seconds,
    ):
        if not every:
            break


def archive_history(spark, output, keep_days=retention.RETENTION_DAYS) -> None:
    """Archive screening history by day, drop expired detail rows, and print unused directories."""
    store = TableStore(spark, output)
    retention.archive_history(store, keep_days)
    print(
        *store.unused_folders(),
        *retention.open_archive(store).unused_folders(),
        sep="\n",
    )


def export_alerts(
    spark, data, output, types=RULE_CODES, min_score=SCORE_THRESHOLD
) -> None:
    """Export the stored alerts as CSV and print the export directory."""
    alerts_df = read_table(spark, data, "alert_feed")
    print(
        dashboard.export_alerts(alerts_df, output, AlertFilter(tuple(types), min_score))
    )


def train(spark, transactions, model) -> None:
    """Train and save a forest model, then show its ranking metrics for the last two weeks."""
    scored_df = retraining.train_and_validate(
        read_with_schema(spark, transactions, "bank_transactions"), model
    )
    validation_df = scored_df.where("scorable").withColumn(
        "score", F.col("fraud_score")
    )
    compute_ranking_metrics(validation_df.dropna(subset="label_is_fraud"), []).show()


def promote(spark, model, registry) -> None:
    """Promote a saved model for streams that watch the registry, and print its version."""
    print(ModelRegistry(spark, registry).promote(ForestModel.load(spark, model)))


def ingest_files(spark, drops, output, every=None) -> None:
    """Ingest JSON transaction files that have arrived since the last run."""
    ingest_drops(spark, drops).run(output, every)


def merge_history(spark, transactions, output) -> None:
    """Upsert a batch of incoming records into the history of current transactions."""
    history.upsert_load(
        read_with_schema(spark, transactions, "bank_transactions"),
        TableStore(spark, output),
    )


def backfill_alerts(
    spark, messages, model, output, days=None, threshold=SCORE_THRESHOLD
) -> None:
    """Backfill rule alerts missed by model-only screening, optionally within a date range."""
    messages_df = FolderTopic(messages).read(spark)
    forest = ForestModel.load(spark, model)
    backfill.backfill(
        messages_df, forest, TableStore(spark, output), days, StreamPolicy(threshold)
    )


COMMANDS = (
    list_queries,
    run,
    show,
    screen_stream,
    screen_swappable,
    screen_direct,
    publish,
    load_profiles,
    deploy,
    refresh_dashboard,
    archive_history,
    export_alerts,
    train,
    promote,
    ingest_files,
    merge_history,
    backfill_alerts,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the subcommand, creating a Spark session if needed."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskgate").setLevel(logging.INFO)
    if "spark" not in inspect.signature(command).parameters:
        return command(**options)
    spark = spark or build_session()
    with scratch_space(spark):
        command(spark, **options)


def _open_optional_serving_store(
    spark: SparkSession, address: str | None
) -> ServingStore | None:
    return open_serving_store(spark, address) if address else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskgate", description="Screen payments for fraud on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name != "spark":
                subparser.add_argument(
                    f"--{_to_kebab_case(name)}",
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                    **OPTIONS[name],
                )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
