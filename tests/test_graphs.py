"""Tests for graph jobs on long chains, large stars and random graphs, checked by brute force."""

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from riskgate.operators.components import connected_components
from riskgate.operators.spreading import propagate_values, nearest_sources
from riskgate.plans.networks.communities import find_communities
from riskgate.session import LoopState
from tests.compare import collect_by_key, get_physical_plan, collect_rows
from tests.rows import create_df, create_df_from_tuples, transaction

EDGE_SCHEMA = "node string, via string"


def make_chain_edges(prefix: str, length: int) -> list[tuple[str, str]]:
    return [
        (f"{prefix}{n:04}", f"{prefix}-{n + offset}")
        for n in range(length)
        for offset in (0, 1)
    ]


def make_random_edges(num_nodes: int, max_edges: int) -> list[tuple[str, str]]:
    rng = random.Random(5)
    pairs = {
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(max_edges)
    }
    return [(f"n{node}", f"v{via}") for node, via in sorted(pairs)]


def compute_components(pairs) -> dict:
    members_by_key = defaultdict(set)
    for key, member in pairs:
        members_by_key[key].add(member)
    return members_by_key


def test_connected_components_of_chain_star_and_pairs_across_blocks(cramped):
    edges = [(n, n + 1) for n in range(400)] + [(1_000, 1_001 + n) for n in range(400)]
    edges += [(2_000 + 2 * n, 2_001 + 2 * n) for n in range(30)] + [
        (7, 7),
        (5_000, 5_000),
    ]
    random.Random(1).shuffle(edges)
    actual = connected_components(
        create_df_from_tuples(cramped, edges, "a long, b long")
    ).collect()
    components = sorted(
        map(
            sorted,
            compute_components((row.component, row.node) for row in actual).values(),
        )
    )
    pairs = [[2_000 + 2 * n, 2_001 + 2 * n] for n in range(30)]
    assert components == [list(range(401)), list(range(1_000, 1_401)), *pairs]
    assert len(actual) == 862


def test_node_ids_differing_only_after_nul_are_distinct(spark):
    edges_df = create_df_from_tuples(
        spark, [("a\0x", "b"), ("a\0y", "c")], "a string, b string"
    )
    sizes = Counter(row.component for row in connected_components(edges_df).collect())
    assert list(sizes.values()) == [2, 2]


def test_nearest_sources_traverses_long_chain_and_breaks_ties_by_lowest_id(spark):
    edges_df = create_df_from_tuples(
        spark, make_chain_edges("u", 3_001) + make_chain_edges("apart", 3), EDGE_SCHEMA
    )
    sources_df = create_df_from_tuples(
        spark, [("u3000",), ("u0000",), ("alone",)], "node string"
    )
    actual = {
        row.node: row[1:] for row in nearest_sources(edges_df, sources_df).collect()
    }
    expected = {
        f"u{n:04}": min((n, "u0000"), (3_000 - n, "u3000")) for n in range(3_001)
    }
    assert actual == expected | {"alone": (0, "alone")}


def test_nearest_sources_matches_edge_relaxation_on_large_and_small_components(cramped):
    edges = make_random_edges(150, 260) + make_chain_edges("c", 8)
    sources = ["n1", "n2", "n3", "c0000"]
    expected = {source: (0, source) for source in sources}
    for _ in edges:
        for neighbours in compute_components(
            (via, node) for node, via in edges
        ).values():
            if known_paths := [
                expected[node] for node in neighbours if node in expected
            ]:
                candidate = (min(known_paths)[0] + 1, min(known_paths)[1])
                expected |= {
                    node: min(expected.get(node, candidate), candidate)
                    for node in neighbours
                }

    sources_df = create_df_from_tuples(
        cramped, [(source,) for source in sources], "node string"
    )
    actual = collect_by_key(
        nearest_sources(create_df_from_tuples(cramped, edges, EDGE_SCHEMA), sources_df),
        "node",
    )
    assert {
        node: (row["hops"], row["source"]) for node, row in actual.items()
    } == expected


def test_propagation_matches_iterative_averaging_on_large_and_small_components(cramped):
    edges = make_random_edges(60, 110) + make_chain_edges("c", 5)
    vias_by_node = compute_components(edges)
    nodes_by_via = compute_components((via, node) for node, via in edges)
    values = initial_values = {
        node: len(node) % 3 / 2 + int(node[-1]) / 50 for node in vias_by_node
    }
    for _ in range(3):
        means = {
            via: fmean(values[node] for node in nodes)
            for via, nodes in nodes_by_via.items()
        }
        values = {
            n: initial_values[n] / 4
            + 0.75 * fmean(means[via] for via in vias_by_node[n])
            for n in initial_values
        }

    initial_df = create_df_from_tuples(
        cramped, [*initial_values.items(), ("alone", 0.3)], "node string, own double"
    )
    propagated = collect_by_key(
        propagate_values(
            create_df_from_tuples(cramped, edges, EDGE_SCHEMA), initial_df, 3, 0.25
        ),
        "node",
    )
    actual = {node: row["value"] for node, row in propagated.items()}
    assert actual == pytest.approx(values | {"alone": 0.3})


def test_detects_fraud_rings_despite_shared_carrier_ip(cramped):
    rings = [[f"gang{ring}-{member}" for member in range(6)] for ring in range(4)]
    events = [
        (user, f"{user[:5]}-{n}", f"{user[:5]}-ip")
        for user in sum(rings, [])
        for n in (1, 2)
    ]
    all_users = sum(rings, []) + [f"bystander-{i}" for i in range(150)]
    events += [(user, "Unknown_Device", "100.64.0.1") for user in [*all_users, None]]
    events += [("gang0-5", None, "cafe"), ("gang1-5", "", "cafe")]
    rows = [
        transaction(seq, user_id=user, device_fingerprint=device, ip_address=ip)
        for seq, (user, device, ip) in enumerate(events)
    ]
    rows[0]["label_is_fraud"] = True

    actual = collect_by_key(find_communities(create_df(cramped, rows)), "user_id")
    communities = compute_components(
        (row["community_id"], user) for user, row in actual.items()
    )
    assert communities.pop(None) == set(all_users[24:])
    assert communities == {ring[0]: set(ring) for ring in rings}
    assert (actual["gang0-3"]["fraud_users"], actual["gang1-3"]["fraud_users"]) == (
        1,
        0,
    )
    assert 0.5 < actual["gang0-5"]["attachment"] < actual["gang0-4"]["attachment"] < 1


def test_label_propagation_converges_without_broadcast(spark, monkeypatch):
    iteration_plans = []
    original_advance = LoopState.advance

    def spy_advance(loop, state):
        if "label" in state.columns:
            iteration_plans.append(get_physical_plan(state))
        return original_advance(loop, state)

    monkeypatch.setattr(LoopState, "advance", spy_advance)
    rows = [
        transaction(seq, user_id=user, device_fingerprint=device, ip_address=None)
        for seq, (user, device) in enumerate(make_chain_edges("u", 3))
    ]
    actual = collect_rows(find_communities(create_df(spark, rows)))
    assert [row["community_id"] for row in actual] == ["u0000"] * 3
    assert len(iteration_plans) > 1 and not any(
        "BroadcastExchange" in plan for plan in iteration_plans
    )


def test_communities_do_not_exceed_max_size(spark):
    rows = [
        transaction(seq, user_id=user, device_fingerprint=device, ip_address=None)
        for seq, (user, device) in enumerate(make_random_edges(40, 300))
    ]
    actual = collect_rows(find_communities(create_df(spark, rows), max_size=5))
    sizes = Counter(row["community_id"] for row in actual)
    assert len(actual) == 40 and None not in sizes
    assert all(2 <= size <= 5 for size in sizes.values())
    assert all(row["community_size"] == sizes[row["community_id"]] for row in actual)


def test_each_account_farm_forms_one_cluster_and_chain_labels_converge(spark):
    farms = {"a": (22, 1), "b": (25, 1), "c": (26, 1), "d": (60, 1), "e": (40, 5)}
    events = [
        (f"{farm}{user:02}", f"{farm}-{device}", None)
        for farm, (num_users, num_devices) in farms.items()
        for user in range(num_users)
        for device in range(num_devices)
    ]
    events += [(f"f{user:02}", None, "192.0.2.7") for user in range(12)]
    events += [(user, device, None) for user, device in make_chain_edges("g", 7)]
    rows = [
        transaction(seq, user_id=user, device_fingerprint=device, ip_address=ip)
        for seq, (user, device, ip) in enumerate(events)
    ]
    actual = collect_by_key(find_communities(create_df(spark, rows)), "user_id")
    assert actual.keys() == {user for user, _, _ in events}
    assert Counter(
        (row["cluster_id"], row["community_size"]) for row in actual.values()
    ) == {
        ("a00", 22): 22,
        ("b00", 25): 25,
        ("c00", 13): 26,
        ("d00", 20): 60,
        ("e00", 20): 40,
        ("f00", 12): 12,
        ("g0000", 7): 7,
    }
