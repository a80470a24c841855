"""Incremental, reversible removal of lines that many documents share.

A line's key is the line with ASCII whitespace trimmed and A to Z lowercased. The index stores it as
a 128-bit hash in the columns ``high`` and ``low``. Exact tables record which documents reference
each key and its document frequency. Keys that reach the threshold are also added to sharded cuckoo
filters, which let a task skip almost all remaining lines without a shuffle. When a deletion takes a
key below the threshold, it is removed from its filter and its lines are no longer dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgate.llm.corpus import left_join_null_safe, read_corpus_table
from riskgate.llm.cuckoo import CuckooFilter, ShardedFilter
from riskgate.llm.texts import as_bytes, chunk_batches, text_or_empty, expand_runs
from riskgate.operators.skew import broadcast_if_small, broadcast_or_skew_join
from riskgate.session import MAX_BROADCAST_BYTES, materialize, get_size_setting
from riskgate.sources.tables import empty_frame, literal_rows

LINE_KEY_COLUMNS = ["high", "low"]
TABLE_SCHEMAS = {
    "references": "doc_id long, high long, low long",
    "counts": "high long, low long, documents long",
    "filters": "shard int, content binary",
}


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of lines. Updates return a new index and leave this one usable.

    Documents are identified by ``doc_id``: rows with the same id, including null, count as a single
    document. Blank lines have no key, so null texts, empty texts and empty input add nothing.

    A small update scans the tables but neither shuffles nor rewrites them. Each update grows their
    query plans, so ``save`` and ``load`` the index every few updates to truncate the lineage.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_documents: int
    shards: int

    @classmethod
    def empty(
        cls, spark: SparkSession, min_documents: int = 10, shards: int = 256
    ) -> "LineIndex":
        """Create an empty index that drops lines found in at least ``min_documents`` documents.

        Each filter is updated by a single task, so allow one shard per few million keys that reach
        the threshold.
        """
        return cls(
            *(empty_frame(spark, ddl) for ddl in TABLE_SCHEMAS.values()),
            min_documents,
            shards,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index written by ``save``."""
        tables = (
            spark.read.schema(ddl).parquet(f"{path}/{name}")
            for name, ddl in TABLE_SCHEMAS.items()
        )
        return cls(*tables, *spark.read.parquet(f"{path}/settings").first())

    def save(self, path: str) -> None:
        """Write the index to a new directory, settings last so a partial write cannot be loaded."""
        for name in TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = literal_rows(
            self.counts.sparkSession, F.lit(self.min_documents), F.lit(self.shards)
        )
        settings.toDF("min_documents", "shards").write.parquet(f"{path}/settings")

    def insert(self, documents: DataFrame) -> "LineIndex":
        """Add the documents' lines to the index. Inserts are idempotent."""
        texts = documents.select(F.col("doc_id").cast("long"), text_or_empty())
        incoming_refs = texts.mapInArrow(
            _iter_line_references, TABLE_SCHEMAS["references"]
        )
        ref_struct = F.struct("*").alias("reference")
        existing_refs = self.references
        if not existing_refs.isEmpty():
            existing_refs = _join_on_doc_id(
                existing_refs, _materialize_doc_ids(documents), "left_semi"
            )
        new_refs = (
            incoming_refs.select(ref_struct)
            .distinct()
            .join(existing_refs.select(ref_struct), "reference", "left_anti")
        )
        added_refs = materialize(new_refs.select("reference.*"))
        return self._recounted(self.references.unionByName(added_refs), added_refs, +1)

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Remove documents from the index by ``doc_id``. Unknown ids are ignored."""
        deleted_ids = _materialize_doc_ids(doc_ids)
        removed_refs = materialize(
            _join_on_doc_id(self.references, deleted_ids, "left_semi")
        )
        return self._recounted(
            _join_on_doc_id(self.references, deleted_ids, "left_anti"), removed_refs, -1
        )

    def strip(self, documents: DataFrame) -> DataFrame:
        """Remove every line whose key has reached the threshold from each row's ``text``.

        ``n_lines`` is the original line count and ``n_dropped`` the number removed; both replace
        existing columns of the same name. A null text counts as one empty line and is returned as
        an empty string. The result is exact: every filter hit is verified against the count table.
        """
        join_keys = {"doc_id": F.col("doc_id"), "digest": F.xxhash64("text")}
        keyed_texts = documents.select(
            *(value.alias(name) for name, value in join_keys.items()), text_or_empty()
        )
        common_keys = self.counts.where(
            F.col("documents") >= self.min_documents
        ).select(LINE_KEY_COLUMNS)
        # Alias the line positions to the output column that replaces them to avoid name collisions.
        dropped_lines = (
            broadcast_or_skew_join(
                materialize(self._suspects(keyed_texts)),
                common_keys,
                LINE_KEY_COLUMNS,
                "doc_id",
            )
            .groupBy(*join_keys)
            .agg(F.flatten(F.collect_set("places")).alias("n_dropped"))
        )
        positions = F.col("n_dropped")
        text = text_or_empty()
        n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
        return left_join_null_safe(documents, dropped_lines, join_keys).withColumns(
            {
                "text": F.when(F.isnull(positions), text).otherwise(
                    _remove_lines(text, positions)
                ),
                "n_lines": n_newlines.cast("long") + 1,
                "n_dropped": F.coalesce(F.array_size(positions), F.lit(0)).cast("long"),
            }
        )

    def _recounted(
        self, references: DataFrame, changed_refs: DataFrame, sign: int
    ) -> "LineIndex":
        """Apply changed references to the counts; update filters for keys crossing the threshold."""
        deltas = materialize(
            changed_refs.groupBy(LINE_KEY_COLUMNS).agg(
                (F.count("*") * sign).alias("documents")
            )
        )
        changed_keys = broadcast_if_small(deltas.select(LINE_KEY_COLUMNS))
        counts = self.counts.withColumn("before", F.col("documents"))
        previous_counts = materialize(
            counts.join(changed_keys, LINE_KEY_COLUMNS, "left_semi").drop("documents")
        )
        merged = (
            deltas.join(previous_counts, LINE_KEY_COLUMNS, "left")
            .fillna(0, ["before"])
            .withColumn("documents", F.col("before") + F.col("documents"))
            .unionByName(counts.join(changed_keys, LINE_KEY_COLUMNS, "left_anti"))
        )
        was_common, is_common = (
            F.col(name) >= self.min_documents for name in ("before", "documents")
        )
        shard = F.pmod("high", F.lit(self.shards)).cast("int").alias("shard")
        members = merged.where(was_common | is_common).select(
            shard, "low", was_common.alias("was_in"), is_common.alias("is_in")
        )
        by_shard = members.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        return replace(
            self,
            references=references,
            counts=merged.where("documents > 0").drop("before"),
            filters=materialize(
                by_shard.applyInArrow(_update_filter, TABLE_SCHEMAS["filters"])
            ),
        )

    def _suspects(self, df: DataFrame) -> DataFrame:
        """Return zero-based line positions (``places``) per row and key that may be in the filters.

        Tasks receive as many filters as fit within the broadcast limit. All lines in the remaining
        shards are treated as candidates.
        """
        max_bytes = get_size_setting(df.sparkSession, MAX_BROADCAST_BYTES)
        sizes = self.filters.select("shard", F.octet_length("content").alias("size"))
        cumulative_sizes = sizes.select(
            "shard", F.sum("size").over(Window.orderBy("shard"))
        ).collect()
        last_shard = max(
            (shard for shard, total in cumulative_sizes if total <= max_bytes),
            default=-1,
        )
        task_filters = self.filters.select(
            "shard", F.when(F.col("shard") <= last_shard, F.col("content"))
        )
        filters = ShardedFilter(dict(task_filters.collect()), self.shards)
        shards = self.shards
        schema = (
            df.drop("text").schema.toDDL() + ", high long, low long, places array<int>"
        )

        def probe_filters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_batches(batches):
                lines = _hash_lines(chunk["text"])
                high = lines["high"].to_numpy()
                low = lines["low"].to_numpy()
                hits = lines.filter(filters.may_hold(high % shards, low))
                grouped_hits = hits.group_by(
                    ["row", *LINE_KEY_COLUMNS], use_threads=False
                )
                candidates = grouped_hits.aggregate([("place", "list")])
                doc_keys = pa.table(chunk.drop_columns("text")).take(candidates["row"])
                columns = [
                    *doc_keys.columns,
                    candidates["high"],
                    candidates["low"],
                    candidates["place_list"],
                ]
                yield from pa.table(
                    columns, [*doc_keys.column_names, *LINE_KEY_COLUMNS, "places"]
                ).to_batches()

        return df.mapInArrow(probe_filters, schema)


def drop_common_lines(documents: DataFrame, min_documents: int = 10) -> DataFrame:
    """Index the documents and remove lines found in at least ``min_documents`` of them."""
    return (
        LineIndex.empty(documents.sparkSession, min_documents)
        .insert(documents)
        .strip(documents)
    )


def stripped_line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines found in ten or more documents, and hash the remaining text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2("text", 256).alias("kept_sha256")
    return drop_common_lines(documents).select("doc_id", "n_lines", "n_dropped", digest)


def _materialize_doc_ids(documents: DataFrame) -> DataFrame:
    ids = documents.select(F.col("doc_id").cast("long").alias("listed")).distinct()
    return broadcast_if_small(materialize(ids))


def _join_on_doc_id(references: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return references.join(ids, F.col("doc_id").eqNullSafe(F.col("listed")), how)


def _remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at the given positions, in time linear in the text length."""

    def join_remaining_lines(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(kept_positions, lambda i: F.get(lines, i)), "\n"
        )

    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def _hash_lines(texts: pa.Array) -> pa.Table:
    """Return the ``row``, position (``place``) and hashed key of every non-blank line."""
    lines_by_doc = [text.lower().split(b"\n") for text in as_bytes(texts)]
    keys = [line.strip() for lines in lines_by_doc for line in lines]
    digests = b"".join(map(xxhash.xxh3_128_digest, filter(None, keys)))
    high, low = np.frombuffer(digests, ">i8").astype(np.int64).reshape(-1, 2).T
    has_key = np.fromiter(map(bool, keys), bool, len(keys))
    row_idx, positions = expand_runs(np.array([len(lines) for lines in lines_by_doc]))
    positions = positions.astype(np.int32)
    return pa.table(
        {"row": row_idx[has_key], "place": positions[has_key], "high": high, "low": low}
    )


def _iter_line_references(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        lines = _hash_lines(chunk["text"])
        doc_ids = chunk["doc_id"].take(lines["row"].to_numpy())
        yield from lines.select(LINE_KEY_COLUMNS).add_column(
            0, "doc_id", doc_ids
        ).to_batches()


def _update_filter(key: tuple, members: pa.Table, stored: pa.Table) -> pa.Table:
    """Remove and add the keys that crossed the threshold; rebuild the filter if it overflows."""
    hashes, was_common, is_common = (
        members.sort_by("low").drop_columns("shard").to_pydict().values()
    )
    can_reuse = len(stored) > 0
    if can_reuse:
        cuckoo_filter = CuckooFilter(stored["content"][0].as_py())
        for value, is_member in zip(hashes, is_common):
            if not is_member:
                cuckoo_filter.remove(value)
        can_reuse = all(
            cuckoo_filter.add(value)
            for value, was_member in zip(hashes, was_common)
            if not was_member
        )
    if not can_reuse:
        cuckoo_filter = CuckooFilter.of(list(compress(hashes, is_common)))
    return pa.table({"shard": pa.array(key), "content": [cuckoo_filter.to_bytes()]})
