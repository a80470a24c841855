"""Tests for history archival: expiry, partition rewrites and recovery from an interrupted run."""

from pathlib import Path

import pytest

from riskgate.plans.screening import retention
from riskgate.plans.screening.retention import archive_history, summarize_archive_by_day
from riskgate.sources.store import TableStore
from riskgate.sources.topics import FolderTopic
from riskgate.streaming.screening import screen_messages
from tests.compare import column
from tests.rows import at, deliver, make_message


@pytest.fixture
def screen_days(spark, tmp_path, store, model):
    """A function that screens three synthetic messages per given day: clean, flagged, malformed."""

    def screen(*days: int) -> None:
        variants = [{}, {"amount": 950}, {"raw": b"{"}]
        batch = [
            make_message(10 * day + i, received_at=at(days=day), **overrides)
            for day in days
            for i, overrides in enumerate(variants)
        ]
        deliver(tmp_path / "topic", batch, "topic_messages")
        screen_messages(
            FolderTopic(str(tmp_path / "topic")).stream(spark), model
        ).catch_up(store)

    return screen


def collect_archive_stats(archive) -> list[tuple]:
    return [row[1:] for row in sorted(summarize_archive_by_day(archive).collect())]


def test_archive_expires_old_days_and_rewrites_only_changed_partitions(
    store, screen_days
):
    expired = (True, 1, 1, 0, 1, 1)
    retained = (False, 2, 0, 1, 0, 1)
    screen_days(0, 1, 30)
    initial_snapshot = store.latest()
    first_archive = archive_history(store, grace_seconds=0)
    assert collect_archive_stats(first_archive) == [expired, retained, retained]
    assert not any(map(store.root.exists, initial_snapshot.folders("screened")))
    assert archive_history(store).version == first_archive.version
    for table in ("counters", "recent_live", "recent_alerts"):
        assert store.latest().folders(table) == initial_snapshot.folders(table)

    screen_days(31)
    second_archive = archive_history(store)
    assert collect_archive_stats(second_archive) == [
        expired,
        expired,
        retained,
        retained,
    ]
    assert column(second_archive.read("screened"), "arrival_no") == [
        1,
        11,
        300,
        301,
        310,
        311,
    ]
    unchanged = set(first_archive.folders("screened")) & set(
        second_archive.folders("screened")
    )
    assert sorted(folder[-5:] for folder in unchanged) == ["03-10", "04-09"]
    assert dict(store.read("counters").collect())["total_transactions"] == "8"


def test_interrupted_run_loses_no_data_and_orphan_files_are_listed_not_deleted(
    spark, store, screen_days, monkeypatch
):
    def simulate_failure(*_) -> None:
        raise RuntimeError("A stop made up for the test.")

    screen_days(0)
    (original_folder,) = store.latest().folders("screened")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made up"):
        patch.setattr(retention, "_extend", simulate_failure)
        archive_history(store)
    screen_days(1)

    reopened_store = TableStore(spark, store.root.path)
    archive = archive_history(reopened_store, grace_seconds=0)
    assert column(archive.read("screened"), "arrival_no") == [0, 1, 10, 11]
    orphan_paths = reopened_store.unused_folders(min_age_seconds=0)
    assert not reopened_store.unused_folders()
    assert store.root.path_of(original_folder) in orphan_paths and all(
        Path(path).exists() for path in orphan_paths
    )
    assert not set(orphan_paths) & set(
        map(store.root.path_of, store.latest().all_folders())
    )
