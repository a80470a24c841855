"""Tests for quality signals and the false rejection bound of the calibrated rules."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from riskgate.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from riskgate.llm.quality_rules import (
    RiskPolicy,
    calibrate,
    choose_level,
    document_verdicts,
    apply_quality_rules,
    filter_quality_documents,
    with_quality_signals,
)
from riskgate.sqltext import load_sql
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    column,
    collect_rows,
    run_duckdb_query,
)
from tests.llm.samples import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    create_text_df,
    prose,
    table,
    add_conflicting_columns,
)

STRATIFIED_SCHEMA = "doc_id long, text string, lang string"


def reference_quality_signals(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols, capitals = (
        len(re.findall(pattern, text)) for pattern in ("[#*$%&|<>]", "[A-Z]")
    )
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbols,
        duplicate_lines,
        len(repeated),
        len(lines),
        capitals,
    )


def test_signals_match_reference_on_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "a a a a", "a b", "c a b c", prose(rng, 400_000, "ab#É")]
    texts += [
        "".join(rng.choices("ab A\n\r|", k=rng.randrange(40))) for _ in range(300)
    ]
    signals_df = with_quality_signals(
        add_conflicting_columns(create_text_df(spark, texts), "n_words")
    )
    actual = {row.doc_id: row[-7:] for row in signals_df.collect()}
    assert actual == {
        doc_id: reference_quality_signals(text or "")
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize(
    ("count", "trials"), [(0, 0), (0, 59), (3, 40), (30, 40), (9, 9)]
)
def test_binomial_cdf_and_upper_bound_are_exact(count, trials):
    def reference_cdf(rate: float) -> float:
        terms = (
            math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
            for n in range(count + 1)
        )
        return sum(terms)

    assert binomial_cdf(count, trials, 0.3) == pytest.approx(reference_cdf(0.3))
    bound = clopper_pearson_upper_bound(count, trials, 0.05)
    assert (
        bound == 1 if count == trials else reference_cdf(bound) == pytest.approx(0.05)
    )


def test_choose_level_bounds_false_rejection_at_given_confidence():
    # Level n rejects 1.3 * n percent of good documents and a growing share of the far more common bad ones.
    policy = RiskPolicy(levels=8)
    rng = np.random.default_rng(2)
    levels = []
    for good_counts in rng.multinomial(400, [0.013] * 8 + [1 - 0.013 * 8], size=300):
        label_counts = pd.DataFrame(
            {"group": "", "passed": range(9), "good": good_counts, "bad": 100}
        )
        levels.append(choose_level(label_counts, policy, error=0.05).level[0])
    assert np.mean(0.013 * np.array(levels) > policy.max_false_rejection) <= 0.05
    assert np.median(levels) == 2


def test_calibrates_thresholds_per_stratum(spark):
    rng, rows, labels = random.Random(3), [], []
    # Symbols indicate low quality in prose but not in code. Two strata have too few labels unless pooled.
    for stratum, num_good in {"prose": 150, "code": 150, "rare": 50, None: 50}.items():
        for i in range(num_good + 10):
            has_symbols = stratum == "code" or i >= num_good
            text = prose(rng, 60).replace(" ", "## " if has_symbols else " ")
            labels.append((len(rows), int(i < num_good)))
            rows.append((len(rows), text, stratum))
    signals_df = with_quality_signals(table(spark, rows, STRATIFIED_SCHEMA)).cache()
    labels = table(
        spark, [*labels, *labels, (None, 0), (0, None), (1, 7), (2, 0)], LABEL_SCHEMA
    )

    def count_rejections(policy: RiskPolicy) -> dict:
        calibration = calibrate(signals_df, labels, policy)
        verdicts = collect_rows(apply_quality_rules(signals_df, calibration, policy))
        assert max(row["risk_bound"] for row in verdicts) <= policy.max_false_rejection
        return Counter(row["lang"] for row in verdicts if not row["kept"])

    assert count_rejections(RiskPolicy()) == {"prose": 10, "rare": 10, None: 10}
    assert count_rejections(RiskPolicy(pool_sparse_strata=False)) == {"prose": 10}


def test_filter_applies_base_thresholds_without_labels_and_preserves_columns(cramped):
    distinct_words = [f"w{i}" for i in range(50)]
    texts = [
        distinct_words,
        distinct_words[1:],
        distinct_words + ["x"] * 50,
        distinct_words + ["x"] * 51,
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    rows += [rows[0], (None, rows[0][1]), *enumerate(EDGE_CASE_TEXTS, start=10)]
    documents = add_conflicting_columns(
        table(cramped, rows, STRATIFIED_SCHEMA), "kept", "level", "others", "n_words"
    )
    filtered_df = filter_quality_documents(documents, table(cramped, [], LABEL_SCHEMA))
    assert_same_rows(
        collect_rows(filtered_df),
        collect_rows(documents.where("doc_id IN (0, 2) OR doc_id IS NULL")),
    )


def test_filter_matches_verdicts_across_session_configs(spark, cramped, sample_dir):
    expected = sorted(
        column(document_verdicts(spark, sample_dir).where("kept"), "doc_id")
    )
    for session in (spark, cramped):
        documents, labels = (
            session.read.parquet(f"{sample_dir}/{name}.parquet")
            for name in ("documents", "labels")
        )
        assert (
            sorted(column(filter_quality_documents(documents, labels), "doc_id"))
            == expected
        )


def test_rejects_low_quality_and_keeps_high_quality_sample_documents(spark, sample_dir):
    verdicts = collect_by_key(document_verdicts(spark, sample_dir), "doc_id")
    expected = run_duckdb_query(sample_dir, load_sql("base_quality_signals"))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in verdicts.values()],
        expected,
    )

    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    high_quality, low_quality = (
        [
            verdicts[doc_id]
            for doc_id in column(labels.where(f"quality = {label}"), "doc_id")
        ]
        for label in (1, 0)
    )
    assert (
        np.mean([row["kept"] for row in high_quality if not row["base_failed"]]) >= 0.99
    )
    assert np.mean([row["kept"] for row in low_quality]) <= 0.05
