"""A store for a job's output tables, with atomic multi-table commits.

Each write goes to a new Parquet folder. A versioned commit file, written last, lists the folders
that make up each table and the last step applied by each writer. Readers use the latest commit, so
they never see partial writes, and replayed steps are detected. Data is never overwritten, and a
store only deletes superseded folders that it wrote itself.
"""

import copy
import json
import time
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager, suppress
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskgate.operators.selection import first_per_group
from riskgate.operators.skew import broadcast_if_small
from riskgate.session import Result
from riskgate.sources.files import Folder
from riskgate.sources.tables import empty_frame

# Compact a table's latest folders once it has more than this many upsert or small append folders.
MAX_CHANGE_FOLDERS = 16
SMALL_FOLDER_BYTES = 2**27

# How long superseded folders are retained for readers of older snapshots.
READER_GRACE_SECONDS = 3600

# Partition dates as YYYY-MM-DD; None selects rows with a null date.
Days = Collection[str | None]

_VERSION = "_version"
_NO_DAY = "none"


class Snapshot:
    """A view of the tables as of a single commit."""

    def __init__(self, spark: SparkSession, root: Folder, version: int, state: dict):
        self.spark = spark
        self.version = version
        self._root = root
        self._state = state

    def has_table(self, table: str) -> bool:
        """Return whether the table has ever been written."""
        return table in self._state["tables"]

    def last_step(self, writer: str) -> int | None:
        """Return the writer's last committed step, or None if there is none."""
        return self._state["steps"].get(writer)

    def has_applied(self, writer: str, step: int = 0) -> bool:
        """Return whether the writer has committed this step or a later one."""
        last_step = self.last_step(writer)
        return last_step is not None and step <= last_step

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders, relative to the store root."""
        return self._state["tables"][table]["folders"] if self.has_table(table) else []

    def all_folders(self) -> set[str]:
        """Return the data folders of all tables."""
        return {
            folder for table in self._state["tables"] for folder in self.folders(table)
        }

    def read(
        self,
        table: str,
        fallback_schema: StructType | str | None = None,
        days: Days | None = None,
    ) -> DataFrame:
        """Read a table, or only the given ``days`` of a date-partitioned table.

        If the table was never written, return an empty DataFrame with ``fallback_schema``, or raise
        ``LookupError`` if no schema is given.
        """
        if not self.has_table(table):
            if fallback_schema is None:
                raise LookupError(
                    f"No table {table!r} has been committed in {self._root.path}"
                )
            return empty_frame(self.spark, fallback_schema)
        return self._rows(
            table, [name for name in self.folders(table) if _matches_days(name, days)]
        )

    def read_keys(self, table: str, keys: DataFrame) -> DataFrame:
        """Read upserted rows by key. Small key sets are broadcast to avoid shuffling other rows."""
        return self._rows(table, self.folders(table), broadcast_if_small(keys))

    def _rows(
        self, table: str, folders: Sequence[str], keys: DataFrame | None = None
    ) -> DataFrame:
        metadata = self._state["tables"][table]
        df = self._scan(StructType.fromJson(metadata["schema"]), folders)
        if keys is not None:
            df = df.join(keys, metadata["keys"], "left_semi")
        if metadata["keys"] and len(folders) > 1:
            df = first_per_group(df, metadata["keys"], [F.desc(_VERSION)])
        return df.drop(_VERSION)

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self._root.path_of, folders))


class Commit(Snapshot):
    """A pending version of the tables. Its writes are visible only to itself until published."""

    def __init__(
        self, base: Snapshot, writer: str, earlier_try: "Commit | None" = None
    ):
        super().__init__(
            base.spark, base._root, base.version + 1, copy.deepcopy(base._state)
        )
        self.writer = writer
        self.written: list[str] = earlier_try.written if earlier_try else []
        self._results = earlier_try._results if earlier_try else {}
        self._calls = Counter()

    def once(self, name: str, func: Callable[[], Result]) -> Result:
        """Run ``func`` and cache the result for retries. It must not use other writers' tables."""
        self._calls[name] += 1
        cache_key = name, self._calls[name]
        if cache_key not in self._results:
            self._results[cache_key] = func()
        return self._results[cache_key]

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as stored. Retries reuse the written files."""
        folder = self.once(f"append to {table}", lambda: self._write(table, df))
        self._register(table, self._widened(table, df), [*self.folders(table), folder])
        self._merge_newest(table)
        return self._scan(df.schema, [folder])

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents and return the new rows as stored."""
        return self._add(table, df, [])

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by ``keys``, which must be unique within ``df``."""
        self._add(table, df, self.folders(table), keys)
        self._merge_newest(table, keys)

    def replace_days(
        self, table: str, df: DataFrame, day_col: str, days: Days | None
    ) -> None:
        """Replace the ``day_col`` partitions in ``days`` (all if None). Rows must belong to them."""
        partition_col = f"{day_col}_folder"
        output_df = df.withColumn(
            partition_col, F.coalesce(F.col(day_col).cast("string"), F.lit(_NO_DAY))
        )
        folder = self._new_folder(table)
        writer = output_df.hint("rebalance", partition_col).write.partitionBy(
            partition_col
        )
        writer.parquet(self._root.path_of(folder))
        retained_folders = [
            name for name in self.folders(table) if not _matches_days(name, days)
        ]
        new_folders = [f"{folder}/{name}" for name in self._root.names(folder)]
        self.written += new_folders
        self._register(table, df.schema, retained_folders + new_folders)

    def empty(self, table: str, into: str | None = None) -> None:
        """Truncate a table, optionally moving its rows to table ``into``. Only metadata changes."""
        tables = self._state["tables"]
        if into:
            tables[into] = tables[table]
        tables[table] = tables[table] | {"folders": []}

    def mark(self, writer: str, step: int) -> None:
        """Record the writer's last applied step in this commit."""
        self._state["steps"][writer] = step

    def to_json(self) -> str:
        """Serialize the state as JSON for the commit file."""
        return json.dumps(self._state)

    def _add(
        self, table: str, df: DataFrame, kept: list[str], keys: Sequence[str] = ()
    ) -> DataFrame:
        if keys:
            df = df.withColumn(_VERSION, F.lit(len(kept)))
        folder = self._write(table, df)
        self._register(table, df.schema, [*kept, folder], keys)
        return self._scan(df.schema, [folder])

    def _write(self, table: str, df: DataFrame) -> str:
        folder = self._new_folder(table)
        df.write.parquet(self._root.path_of(folder))
        self.written.append(folder)
        return folder

    def _widened(self, table: str, df: DataFrame) -> StructType:
        """Merge the DataFrame's schema with any extra columns other writers added to the table."""
        schema = (
            self._state["tables"][table]["schema"]
            if self.has_table(table)
            else {"fields": []}
        )
        extra_fields = (
            f for f in StructType.fromJson(schema) if f.name not in df.columns
        )
        return StructType([*df.schema, *extra_fields])

    def _merge_newest(self, table: str, keys: Sequence[str] = ()) -> None:
        """Compact the latest folders to limit the folder count in long-running streams.

        An older folder that is larger than all newer ones combined is not rewritten, as long as at
        least two folders remain to compact.
        """
        folders = self.folders(table)
        if len(folders) <= MAX_CHANGE_FOLDERS:
            return
        sizes_newest_first = map(self._root.size, reversed(folders))
        sizes = list(
            takewhile(
                lambda size: keys or size < SMALL_FOLDER_BYTES, sizes_newest_first
            )
        )
        if len(sizes) > MAX_CHANGE_FOLDERS:
            while len(sizes) > 2 and sizes[-1] > sum(sizes[:-1]):
                sizes.pop()
            retained_folders = folders[: -len(sizes)]
            df = self._rows(table, folders[-len(sizes) :])
            self._add(
                table, df if keys else df.hint("rebalance"), retained_folders, keys
            )

    def _new_folder(self, table: str) -> str:
        return f"{table}/{self.version:08d}-{uuid.uuid4().hex[:12]}"

    def _register(
        self,
        table: str,
        schema: StructType,
        folders: list[str],
        keys: Sequence[str] = (),
    ) -> None:
        metadata = {
            "schema": schema.jsonValue(),
            "folders": folders,
            "keys": list(keys),
        }
        self._state["tables"][table] = metadata


class TableStore:
    """A folder of versioned output tables. When commits race, exactly one gets the next version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)
        self._commits = Folder(spark, self.root.path_of("_commits"))
        self._version = 0
        # Maps each folder written by this instance to when it was first seen to be superseded.
        self._own_folders: dict[str, float | None] = {}

    def latest(self) -> Snapshot:
        """Return the latest snapshot. Versions are contiguous, which allows exponential search."""
        version, stride = self._version, 1
        while stride:
            if self._commits.exists(_commit_file_name(version + stride)):
                version, stride = version + stride, 2 * stride
            else:
                stride //= 2
        self._version, state = version, {"tables": {}, "steps": {}}
        if version:
            state = json.loads(self._commits.read_text(_commit_file_name(version)))
        return Snapshot(self.spark, self.root, version, state)

    def read(
        self, table: str, fallback_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.latest().read(table, fallback_schema)

    @contextmanager
    def commit(self, writer: str, step: int = 0) -> Iterator[Commit]:
        """Atomically commit a block's writes as a writer's step. Commit nothing if the block fails.

        Raises ``FileExistsError`` if another writer has committed in the meantime.
        """
        commit = Commit(self.latest(), writer)
        yield commit
        self._publish(commit, step)

    def apply(
        self, writer: str, step: int, write_func: Callable[[Commit], object]
    ) -> bool:
        """Commit a writer's step with optimistic concurrency. Return False if already applied.

        If another writer commits first, ``write_func`` is retried on top of that commit. Appended
        rows are written only once, so they must not depend on other writers' tables.
        """
        commit = None
        while not (base := self.latest()).has_applied(writer, step):
            commit = Commit(base, writer, earlier_try=commit)
            write_func(commit)
            with suppress(FileExistsError):
                self._publish(commit, step)
                return True
        return False

    def free_superseded(self, grace_seconds: float = READER_GRACE_SECONDS) -> None:
        """Delete folders this instance wrote that have been unreferenced for the grace period."""
        own_folders = self._own_folders.copy()
        now = time.monotonic()
        for folder in own_folders.keys() - self.latest().all_folders():
            superseded_at = self._own_folders[folder] = own_folders[folder] or now
            if now - superseded_at >= grace_seconds:
                self.root.remove(folder)
                self._own_folders.pop(folder, None)

    def unused_folders(self, min_age_seconds: float = 24 * 3600) -> list[str]:
        """List unreferenced folder paths, excluding recent ones a pending commit may still use."""
        snapshot = self.latest()
        cutoff = time.time() - min_age_seconds
        paths = []
        in_use = snapshot.all_folders()
        for table in filter(snapshot.has_table, self.root.names()):
            for folder in (f"{table}/{name}" for name in self.root.names(table)):
                marker = f"{folder}/_SUCCESS"
                if self.root.exists(marker) and self.root.modified_at(marker) <= cutoff:
                    partitions = {
                        f"{folder}/{name}"
                        for name in self.root.names(folder)
                        if "=" in name
                    }
                    paths += map(
                        self.root.path_of, sorted((partitions or {folder}) - in_use)
                    )
        return paths

    def _publish(self, commit: Commit, step: int) -> None:
        commit.mark(commit.writer, step)
        self._commits.create_text(_commit_file_name(commit.version), commit.to_json())
        self._own_folders.update(dict.fromkeys(commit.written))
        self.free_superseded()


def derive_load_name(df: DataFrame, arrival_col: str) -> str:
    """Derive a deterministic name from a load's arrival numbers to detect duplicate loads."""
    digest = df.agg(
        F.count("*"), F.bit_xor(F.xxhash64(arrival_col)), F.sum(F.hash(arrival_col))
    ).first()
    return "load:{}:{}:{}".format(*digest)


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _matches_days(folder: str, days: Days | None) -> bool:
    if days is None:
        return True
    partition_value = folder.rpartition("=")[2]
    return (None if partition_value == _NO_DAY else partition_value) in days
