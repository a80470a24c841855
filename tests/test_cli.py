"""End-to-end tests that chain CLI commands as an operator would."""

from concurrent.futures import ThreadPoolExecutor, wait
from types import SimpleNamespace

import pytest

from riskgate.catalog import all_queries
from riskgate.cli import main
from riskgate.plans.monitoring import dashboard
from riskgate.sources.store import TableStore
from tests.compare import column, collect_rows
from tests.rows import at, deliver, transaction, write_tables


@pytest.fixture
def riskgate(spark):
    return lambda line: main(line.split(), spark)


def test_train_publish_screen_and_monitor(spark, riskgate, tmp_path):
    rows = [
        transaction(n, amount=8_000 if n % 2 else 20, label_is_fraud=n % 2 == 1)
        for n in range(200)
    ]
    latest_row = transaction(200, amount=20, received_at=at(days=20))
    data_dir = write_tables(tmp_path, bank_transactions=[*rows, latest_row])
    source = f"--transactions {data_dir}/bank_transactions.parquet"
    model = f"--model {data_dir}/model"
    topic = f"--topic {data_dir}/topic"
    serving = f"--serving {data_dir}/serving"

    riskgate(f"train {source} {model}")
    riskgate(f"publish {source} {model} {topic}")
    riskgate(
        f"screen-stream {topic} {model} {serving} --output {data_dir}/screened --threshold 0.5"
    )
    riskgate(
        f"refresh-dashboard --data {data_dir} {serving} --output {data_dir}/out --min-score 0 --types"
    )

    (headline,) = collect_rows(TableStore(spark, f"{data_dir}/out").read("headline"))
    assert (headline["total_transactions"], headline["total_frauds"]) == (201, 100)
    assert (headline["alerts_matching"], headline["live_read"]) == (100, 50)


@pytest.mark.parametrize(
    ("line", "table"),
    [
        (
            "screen-direct --transactions {0}/bank_transactions.parquet --model {0}",
            "alerts",
        ),
        ("merge-history --transactions {0}/bank_transactions.parquet", "history"),
        ("load-profiles --data {0}", "profiles"),
        ("deploy --data {0} --model {0} --serving {1}/serving", "recent_live"),
        (
            "backfill-alerts --messages {0}/topic_messages.parquet --model {0} "
            "--days 2024-03-10 2024-03-11",
            "missed_alerts",
        ),
    ],
)
def test_show_prints_table_written_by_job(
    riskgate, awkward_dir, tmp_path, capsys, line, table
):
    riskgate(f"{line.format(awkward_dir, tmp_path)} --output {tmp_path}/output")
    riskgate(f"show --output {tmp_path}/output --table {table}")
    assert "hot" in capsys.readouterr().out


def test_screen_swappable_uses_promoted_model(spark, riskgate, awkward_dir, tmp_path):
    registry = f"--registry {tmp_path}/models"
    topic = f"{awkward_dir}/topic_messages.parquet"
    riskgate(f"promote --model {awkward_dir} {registry}")
    outputs = f"--output {tmp_path}/output --serving {tmp_path}/serving"
    riskgate(f"screen-swappable --topic {topic} {registry} {outputs}")
    assert not TableStore(spark, f"{tmp_path}/serving").read("lists").isEmpty()
    screened = TableStore(spark, f"{tmp_path}/output").read("screened")
    assert set(column(screened, "model_version")) == {1}


def test_dashboard_refreshes_until_interrupted(
    spark, riskgate, empty_dir, tmp_path, monkeypatch
):
    sleep_calls = []

    def fake_sleep(seconds: float) -> None:
        sleep_calls.append(seconds)
        if len(sleep_calls) == 2:
            raise InterruptedError

    monkeypatch.setattr(dashboard, "time", SimpleNamespace(sleep=fake_sleep))
    with pytest.raises(InterruptedError):
        riskgate(
            f"refresh-dashboard --data {empty_dir} --output {tmp_path} --every 500ms"
        )
    assert (
        sleep_calls == [0.5, 0.5]
        and TableStore(spark, str(tmp_path)).latest().version == 2
    )


def test_screen_direct_runs_until_stopped(spark, empty_dir, tmp_path):
    session = spark.newSession()
    serving = TableStore(spark, f"{tmp_path}/serving")
    line = f"screen-direct --transactions {tmp_path}/inbox --model {empty_dir}"
    line += f" --output {tmp_path}/output"
    argv = [
        *line.split(),
        "--serving",
        serving.root.path,
        "--every",
        "100 milliseconds",
    ]
    (tmp_path / "inbox").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(main, argv, session)
        for version, seqs in enumerate([(1, 2, 5), (3, 4)], start=1):
            rows = [
                transaction(seq, amount=20_000 if seq in (3, 4) else 9) for seq in seqs
            ]
            deliver(tmp_path / "inbox", rows)
            while serving.latest().version < version and not wait([future], 0.1).done:
                pass
        for query in session.streams.active:
            query.processAllAvailable()
            query.stop()
        future.result()
    assert column(
        serving.read("lists").where("list_name = 'fraud:alerts'"), "arrival_no"
    ) == [3, 4]


def test_queries_can_be_listed_and_run(spark, riskgate, awkward_dir, tmp_path, capsys):
    riskgate("list-queries")
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    riskgate(
        f"run --query rule_overlap --data {awkward_dir} --output {tmp_path}/result"
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 21


def test_reports_missing_required_option(riskgate, capsys):
    with pytest.raises(SystemExit):
        riskgate("screen-stream --topic t --output o")
    assert "required: --model" in capsys.readouterr().err
