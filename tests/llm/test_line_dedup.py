"""Tests for cuckoo filters, line deduplication and line index inserts and deletes."""

import random
from collections import defaultdict

import numpy as np
import pytest

from riskgate.llm.cuckoo import CuckooFilter, ShardedFilter
from riskgate.llm.line_dedup import LineIndex, drop_common_lines, stripped_line_digests
from riskgate.session import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS
from riskgate.sqltext import load_sql
from tests.compare import assert_same_rows, collect_rows, run_duckdb_query
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    table,
    add_conflicting_columns,
)


def reference_line_dedup(
    indexed: list[tuple], rows: list[tuple], min_documents: int
) -> list[dict]:
    docs_by_line = defaultdict(set)
    for doc_id, text in indexed:
        for key in filter(
            None, map(bytes.strip, (text or "").encode().lower().split(b"\n"))
        ):
            docs_by_line[key].add(doc_id)
    deduplicated = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(docs_by_line[line.encode().lower().strip()]) < min_documents
        ]
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(kept_lines)}
        deduplicated.append({"doc_id": doc_id, "text": "\n".join(kept_lines), **counts})
    return deduplicated


def collect_result_rows(df) -> list[dict]:
    return collect_rows(df.select("doc_id", "text", "n_lines", "n_dropped"))


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    members, removed, non_members = np.random.default_rng(13).integers(
        -(2**63), 2**63, (3, 20_000)
    )
    cuckoo = CuckooFilter.of([*members.tolist(), *removed.tolist()])
    for value in removed.tolist():
        cuckoo.remove(value)
    sharded = ShardedFilter({1: cuckoo.to_bytes(), 2: None}, shards=3)

    def hit_rate(shard: int, values: np.ndarray) -> float:
        return sharded.may_hold(np.full(len(values), shard), values).mean()

    assert (hit_rate(1, members), hit_rate(0, members), hit_rate(2, non_members)) == (
        1,
        0,
        1,
    )
    assert max(hit_rate(1, removed), hit_rate(1, non_members)) < 0.001


@pytest.mark.parametrize("broadcast_bytes", [2**25, 20])
def test_edge_cases_match_reference_regardless_of_broadcast_limit(
    spark, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES, broadcast_bytes)
    session.conf.set(MIN_SLICE_ROWS, 1)
    rng = random.Random(14)
    lines = ["", " ", "Hot", "\thot\r", "É", "é", *map(str, range(60))]
    texts = ["\n".join(rng.choices(lines, k=4)) for _ in range(50)]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *texts, "hot\nown\n" * 150_000])]
    rows += [(-1, "twin")] * 4 + [
        (-1, "hot\ntwin"),
        (None, "hot\nnobody"),
        (None, "nobody"),
    ]
    documents = add_conflicting_columns(
        table(session, rows, TEXT_SCHEMA), "n_dropped", "places", "digest", "high"
    )
    deduplicated = drop_common_lines(documents, 3)
    assert_same_rows(
        collect_result_rows(deduplicated), reference_line_dedup(rows, rows, 3)
    )
    assert set(deduplicated.columns) == {*documents.columns, "n_lines"}


def test_index_matches_full_rebuild_after_inserts_and_deletes(spark, tmp_path):
    shared_text = "\n".join(f"line {i}" for i in range(200))
    first_batch = [(1, "a\nb\nc"), (2, "a\nb"), (3, f"a\n{shared_text}")]
    second_batch = [(2, "a\nb"), (4, f"c\n{shared_text}")]
    rows = [*first_batch, second_batch[1]]
    documents = table(spark, rows, TEXT_SCHEMA)

    initial = LineIndex.empty(spark, min_documents=2, shards=2).insert(
        table(spark, first_batch, TEXT_SCHEMA)
    )
    initial.insert(table(spark, second_batch, TEXT_SCHEMA)).save(f"{tmp_path}/index")
    after_insert = LineIndex.load(spark, f"{tmp_path}/index")
    after_delete = after_insert.delete(
        table(spark, [(4,), (4,), (99,), (None,)], "doc_id long")
    )

    assert_same_rows(
        collect_result_rows(after_insert.strip(documents)),
        reference_line_dedup(rows, rows, 2),
    )
    assert_same_rows(
        collect_result_rows(after_delete.strip(documents)),
        reference_line_dedup(first_batch, rows, 2),
    )
    assert_same_rows(collect_rows(after_delete.counts), collect_rows(initial.counts))
    filter_bytes = b"".join(
        row["content"] for row in collect_rows(after_delete.filters)
    )
    assert np.count_nonzero(np.frombuffer(filter_bytes, np.uint16)) == 2


def test_sample_digests_match_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, load_sql("stripped_line_digests"))
    assert_same_rows(collect_rows(stripped_line_digests(spark, sample_dir)), expected)
