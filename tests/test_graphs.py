"""Test graph algorithms against pure-Python reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tarry.operators import networks
from tarry.operators.components import connected_components
from tarry.plans import movement
from tarry.plans.movement_sql import MOVES
from tests.compare import run_duckdb_query, rows
from tests.tables import mac, make_visit_rows

EDGES_SCHEMA = "source bigint, target bigint, weight bigint"


def query_zone_flows(data_dir):
    return run_duckdb_query(
        f"WITH {MOVES} SELECT from_zone_id, to_zone_id, count(*) FROM moves GROUP BY ALL",
        data_dir,
    )


def reference_page_rank(nodes, edges, damping):
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        teleport_mass = sum(
            score * (1 - damping if out_weights[node] else 1)
            for node, score in scores.items()
        )
        next_scores = dict.fromkeys(nodes, teleport_mass / len(nodes))
        for source, target, weight in edges:
            next_scores[target] += (
                damping * scores[source] * weight / out_weights[source]
            )
        scores = next_scores
    return scores


def compute_community_weights(edges, membership):
    pair_weights, degree = Counter(), Counter()
    for source, target, weight in edges:
        pair_weights[frozenset([membership[source], membership[target]])] += weight
        degree[membership[source]] += weight
        degree[membership[target]] += weight
    return pair_weights, degree, sum(degree.values())


def reference_modularity(edges, membership):
    pair_weights, degree, total = compute_community_weights(edges, membership)
    return sum(
        2 * pair_weights[frozenset([community])] / total
        - (degree[community] / total) ** 2
        for community in degree
    )


def reference_greedy_communities(edges):
    membership = {node: node for edge in edges for node in edge[:2]}
    while True:
        pair_weights, degree, total = compute_community_weights(edges, membership)
        pairs = combinations(sorted(degree), 2)
        losses = [
            (degree[a] * degree[b] - pair_weights[frozenset([a, b])] * total, a, b)
            for a, b in pairs
        ]
        loss, target, source = min(losses, default=(0, None, None))
        if loss >= 0:
            return membership
        membership = {
            node: target if community == source else community
            for node, community in membership.items()
        }


def test_connected_components_handles_long_chains_and_isolates_groups(spark):
    edges = [(1, node, node + 1) for node in range(200) if node != 149] + [(2, 0, 200)]
    result_df = connected_components(
        spark.createDataFrame(edges, "day int, a int, b int"), ["day"]
    )
    components = {}
    for day, component, node in rows(result_df, "day", "component", "node"):
        components.setdefault((day, component), []).append(node)
    assert sorted(components.values()) == [
        list(range(150)),
        [0, 200],
        list(range(150, 201)),
    ]


def test_page_rank_handles_dangling_and_isolated_nodes(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 1), (1, 3, 20), (2, 3, 1)]
    nodes = spark.range(5).toDF("node")
    scores = networks.page_rank(nodes, spark.createDataFrame(edges, EDGES_SCHEMA))
    assert dict(rows(scores)) == pytest.approx(
        reference_page_rank(range(5), edges, 0.85), abs=1e-9
    )


def test_shortest_paths_respects_edge_weights_and_direction(spark):
    edges = spark.createDataFrame(
        [(1, 2, 1), (2, 1, 7), (2, 3, 1), (3, 4, 1), (1, 4, 9)], EDGES_SCHEMA
    )
    expected = [
        (1, 2, 1.0),
        (1, 3, 2.0),
        (1, 4, 3.0),
        (2, 1, 7.0),
        (2, 3, 1.0),
        (2, 4, 2.0),
        (3, 4, 1.0),
    ]
    assert rows(networks.shortest_paths(edges)) == expected


def test_detects_planted_communities(spark):
    rng = random.Random(5)
    internal_edges = [
        (a, b, rng.randrange(8, 12))
        for a, b in combinations(range(12), 2)
        if a // 4 == b // 4
    ]
    edges = spark.createDataFrame([*internal_edges, (3, 4, 1), (7, 8, 1)], EDGES_SCHEMA)
    actual = rows(networks.detect_communities(edges), "node", "community")
    assert actual == [(node, node // 4 * 4) for node in range(12)]


def test_zone_ranks_match_reference_page_rank(spark, data_dir):
    edges = query_zone_flows(data_dir)
    zones = [
        zone
        for (zone,) in run_duckdb_query(
            f"WITH {MOVES} SELECT DISTINCT zone_id FROM sound", data_dir
        )
    ]
    ranked = rows(movement.zone_flow_rank(spark, data_dir))
    assert {zone: score for zone, _, _, score in ranked} == pytest.approx(
        reference_page_rank(zones, edges, 0.85)
    )
    for zone, moves_in, moves_out, _ in ranked:
        assert moves_in == sum(weight for _, target, weight in edges if target == zone)
        assert moves_out == sum(weight for source, _, weight in edges if source == zone)


def test_zone_community_modularity_is_comparable_to_greedy_baseline(spark, data_dir):
    edges = query_zone_flows(data_dir)
    actual = rows(movement.zone_communities(spark, data_dir))
    membership = {zone: community for zone, _, community, _, _ in actual}
    assert all(
        membership[community] == community <= zone
        for zone, community in membership.items()
    )
    assert (
        reference_modularity(edges, membership)
        >= reference_modularity(edges, reference_greedy_communities(edges)) - 0.03
    )
    sizes = Counter(membership.values())
    modularity = pytest.approx(reference_modularity(edges, membership))
    assert actual == [
        (
            zone,
            sum(edge[2] for edge in edges if zone in edge[:2]),
            community,
            sizes[community],
            modularity,
        )
        for zone, community in sorted(membership.items())
    ]


def test_minimum_support_threshold_is_inclusive(spark, tables):
    visits = [
        (mac(device), zone, 0, 9)
        for zone, device_count in ((1, 350), (10, 7), (2, 6))
        for device in range(device_count)
    ]
    result_df = movement.frequent_zone_sets(
        spark, tables(visits=make_visit_rows(visits))
    )
    assert rows(result_df, "zone_set", "outing_count") == [
        ("1", 350),
        ("1,10", 7),
        ("10", 7),
    ]
