"""Tests for signatures against exact similarity and duplicate clusters against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from riskgate.llm.darts import dart_signatures
from riskgate.llm.near_dedup import NearDuplicateFinder, near_duplicate_classes
from riskgate.llm.similar_sets import SetLinker
from riskgate.llm.texts import splitmix64
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    create_text_df,
    prose,
    table,
    add_conflicting_columns,
)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_clusters(token_sets: dict, threshold: float) -> dict:
    inverted_index = defaultdict(list)
    for node, tokens in token_sets.items():
        for token in tokens:
            inverted_index[token].append(node)
    overlaps = Counter(
        pair for nodes in inverted_index.values() for pair in combinations(nodes, 2)
    )
    similar_pairs = [
        (left, right)
        for (left, right), count in overlaps.items()
        if count / (len(token_sets[left]) + len(token_sets[right]) - count) >= threshold
    ]
    return reference_connected_components(token_sets, similar_pairs)


def shingle_occurrences(text: str | None) -> set:
    words = (text or "").encode().split()
    counts = Counter(
        tuple(words[pos : pos + 5]) for pos in range(max(1, len(words) - 4))
    )
    return {(shingle, i) for shingle, count in counts.items() for i in range(count)}


@pytest.mark.parametrize("size", [1, 40, 5_000])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(size):
    weights = np.random.default_rng(size).uniform(0.2, 30, (2, size))
    elements = np.tile(splitmix64(np.arange(size)), 2)
    offsets = np.array([0, size, 2 * size])
    pairs = [
        dart_signatures(elements, weights.ravel(), offsets, 125, seed)
        for seed in range(40)
    ]
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean([left == right for left, right in pairs]) == pytest.approx(
        similarity, abs=0.025
    )

    reordered_signatures = dart_signatures(
        elements[:size][::-1], weights[0][::-1], offsets[:2], 125
    )
    assert (reordered_signatures[0] == pairs[0][0]).all()


def test_tiled_comparison_of_large_bucket_matches_brute_force(spark):
    rng, token_sets = random.Random(6), []
    for base_token in (0, 1_000):
        for _ in range(40):
            noise_tokens = {
                rng.randrange(10**4, 10**9) for _ in range(rng.randrange(9))
            }
            token_sets.append(set(range(base_token, base_token + 40)) | noise_tokens)
    token_sets += [set(range(start, start + 45)) for start in range(2_000, 2_150, 5)]
    rng.shuffle(token_sets)
    token_sets = dict(enumerate(token_sets))

    tokens_df = table(
        spark,
        [(n, [*tokens]) for n, tokens in token_sets.items()],
        "node long, tokens array<long>",
    )
    linker = SetLinker(0.8, slice_sets=8, anchors=2)
    members = linker.members(
        tokens_df.selectExpr("0 AS bucket", "node", "size(tokens) AS size")
    )
    actual = linker.components(
        members, tokens_df, known=table(spark, [], "a long, b long")
    )
    assert reference_connected_components(
        token_sets, actual.collect()
    ) == reference_duplicate_clusters(token_sets, 0.8)


def test_clusters_are_exact_at_threshold_and_for_edge_cases_and_long_texts(spark):
    rng = random.Random(7)
    words = prose(rng, 104).split()
    passage = prose(rng, 80)
    long_text = prose(rng, 200_000)
    # The first text has 100 shingles. The next two share 80 and 79 of them, respectively.
    texts = [" ".join(doc_words) for doc_words in (words, words[:84], words[21:])]
    texts += [
        long_text,
        long_text + " end",
        long_text[: len(long_text) // 2],
        "a b c d e " * 20,
        "a b c d e " * 10,
    ]
    texts += [f"{passage} {prose(rng, rng.randrange(30))}" for _ in range(60)]
    texts += EDGE_CASE_TEXTS * 2
    actual = (
        NearDuplicateFinder(slice_sets=16)
        .classes(create_text_df(spark, texts))
        .collect()
    )

    expected = reference_duplicate_clusters(
        dict(enumerate(map(shingle_occurrences, texts))), 0.8
    )
    sizes = Counter(expected.values())
    assert sorted(actual) == [
        (doc_id, cluster, sizes[cluster]) for doc_id, cluster in expected.items()
    ]
    assert [expected[doc_id] for doc_id in range(8)] == [0, 0, 2, 3, 3, 5, 6, 7]


def test_keeps_one_row_per_cluster_and_preserves_all_columns(spark):
    kept_rows = [(1, "same"), (4, "apart"), (None, "same"), (6, "first")]
    duplicate_rows = [
        (1, "same"),
        (2, "same"),
        (2, "same"),
        (3, " same "),
        (6, "second"),
    ]
    documents, expected = (
        add_conflicting_columns(
            table(spark, rows, TEXT_SCHEMA), "stays", "node", "class_id"
        )
        for rows in (kept_rows + duplicate_rows, kept_rows)
    )
    assert_same_rows(
        collect_rows(NearDuplicateFinder().keep_one_per_class(documents)),
        collect_rows(expected),
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    shingle_sets = {
        doc_id: shingle_occurrences(text) for doc_id, text in documents.collect()
    }
    actual = dict(
        near_duplicate_classes(spark, sample_dir).select("doc_id", "class_id").collect()
    )
    assert actual == reference_duplicate_clusters(shingle_sets, 0.8)
    assert len(set(actual.values())) < documents.select("text").distinct().count()
