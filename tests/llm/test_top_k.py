"""Tests for top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pytest

from riskgate.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from riskgate.llm.top_k import nearest_embeddings, quantize, top_inner_products
from riskgate.sqltext import load_sql
from tests.compare import assert_same_rows, collect_rows, run_duckdb_query
from tests.llm.samples import table, add_conflicting_columns

RNG = np.random.default_rng(10)
CLUSTER_CENTRES = RNG.integers(-999, 999, (30, 8))
POINTS = {
    "clustered": CLUSTER_CENTRES.repeat(100, axis=0) + RNG.integers(-9, 9, (3_000, 8)),
    "uniform": RNG.integers(-999, 999, (1_500, 64)),
    "tied": RNG.integers(-1, 2, (900, 2)),
    "beyond_doubles": 2**29 + RNG.integers(0, 3, (300, 4)),
    "few": RNG.integers(-5, 5, (4, 3)),
}


def reference_top_k(points: np.ndarray, query_ids, k: int) -> list[tuple]:
    matches = []
    for query_id in query_ids:
        scores = points @ points[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids[:k], 1)
        ]
    return matches


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = POINTS["clustered"].astype(float)
    tree = CoverTree.of(points)
    for node, (centre, radius) in enumerate(zip(tree.centres, tree.radii)):
        assert (
            np.linalg.norm(points[tree.points([node])] - centre, axis=1).max() <= radius
        )
        if len(children := tree.children([node])):
            centres = tree.centres[children]
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert (centres[0] == centre).all() and distances[
                distances > 0
            ].min() > radius / BASE
            assert sorted(tree.points(children)) == sorted(tree.points([node]))


@pytest.mark.parametrize("shape", POINTS)
def test_dual_tree_search_is_exact_and_prunes_clustered_data(shape):
    points = POINTS[shape]
    ids = np.arange(len(POINTS[shape]))
    search = DualTreeSearch(points, ids, points, ids, 10)
    actual = sorted(zip(*np.hstack(list(search.results()))))
    assert actual == sorted(
        (query_id, *match) for query_id, _, *match in reference_top_k(points, ids, 10)
    )
    assert shape != "clustered" or search.compared < 0.25 * len(points) ** 2


def test_block_merge_is_exact_with_many_duplicate_vectors(spark):
    points = RNG.integers(-3, 4, (300, 3))
    points[::3] = 3
    vectors = table(
        spark, enumerate(points.tolist()), "vec_id long, vector array<long>"
    )
    actual = top_inner_products(
        vectors.where("vec_id % 2 = 0"), vectors, 5, block_values=250
    )
    assert sorted(actual.collect()) == reference_top_k(points, range(0, 300, 2), 5)


def test_drops_invalid_rows_and_deduplicates_ids(spark):
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (1, [0.5]),
        (1, [9.0]),
        (2, []),
        (3, [0.0, 2.0, 7.0]),
    ]
    rows += [
        (None, [1.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
    ]
    embeddings = add_conflicting_columns(
        table(spark, rows, "vec_id long, vector array<float>"), "score", "rank"
    )
    vectors = embeddings.withColumn("vector", quantize("vector"))
    actual = top_inner_products(vectors.where("vec_id NOT IN (1, 2, 3)"), vectors)
    assert sorted(actual.collect()) == [
        (0, 1, 1, 1024 * 512),
        (0, 2, 2, 0),
        (0, 3, 3, -2048),
    ]
    assert top_inner_products(vectors, vectors.limit(0)).isEmpty()
    assert top_inner_products(vectors.limit(0), vectors).isEmpty()


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, load_sql("nearest_embeddings"))
    assert_same_rows(collect_rows(nearest_embeddings(spark, sample_dir)), expected)
