"""Tests that each corpus pipeline stage is applied to the previous stage's output."""

import random
from collections import Counter

import corpus_pipeline
from riskgate.llm.tokenizing import PieceModel
from riskgate.session import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    table,
    add_conflicting_columns,
)


def write_labels(spark, data_dir, labels: list[tuple]) -> str:
    table(spark, labels, LABEL_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(17)
    clean_texts = [prose(rng, 90) for _ in range(100)]
    footer = prose(rng, 12)
    texts = [
        f"{text}\n{footer}" if doc_id < 10 else text
        for doc_id, text in enumerate(clean_texts)
    ]
    texts += [
        clean_texts[0],
        clean_texts[50] + " more",
        clean_texts[60].replace(" ", " $$ "),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], 0) for doc_id, text in enumerate(texts)
    ]
    data_dir = write_labels(
        spark, tmp_path, [(doc_id, 1) for doc_id in range(100)] + [(102, 0)]
    )

    docs = table(spark, [*rows, rows[20]], DOCUMENT_SCHEMA)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(
            stage(spark, add_conflicting_columns(docs, "kept", "rate"), data_dir)
        )
        stage_outputs.append(collect_rows(docs))
    filtered, stripped, deduplicated, mixed, encoded = stage_outputs

    assert all(
        list(output[0]) == corpus_pipeline.DOCUMENT_COLUMNS
        for output in stage_outputs[:-1]
    )
    assert sorted(row["doc_id"] for row in filtered) == sorted([*range(102), 20])
    assert (
        all(row["n_chars"] == len(row["text"]) for row in stripped)
        and len(stripped) == 103
    )
    assert sorted((row["doc_id"], row["text"]) for row in deduplicated) == list(
        enumerate(clean_texts)
    )
    assert Counter(
        row["doc_id"] for row in mixed if row["source"] == "a"
    ) == dict.fromkeys(range(0, 100, 2), 2)
    assert all(row["round_trips"] for row in encoded)
    assert_same_rows(
        collect_rows(PieceModel.load().decode(docs).select(*mixed[0])), mixed
    )


def test_each_stage_handles_nulls_and_edge_cases_in_isolation(spark, tmp_path):
    data_dir = write_labels(spark, tmp_path, [(None, None)])
    docs = table(
        spark,
        [(), *enumerate([*EDGE_CASE_TEXTS, prose(random.Random(18), 30_000)])],
        DOCUMENT_SCHEMA,
    )
    counts = [
        stage(spark, docs, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[:3] == [1, 12, 9] and 12 <= counts[3] <= 24 and counts[4] == 12


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    encoded = corpus_pipeline.run(spark, write_labels(spark, tmp_path, []))
    assert encoded.isEmpty() and "token_ids" in encoded.columns
