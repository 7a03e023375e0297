"""Tests that companion detection is exact and keeps shuffle volume low."""

import random

import pytest

from tarry.operators import companions
from tarry.operators.companions import CompanionRules, find_companion_groups
from tarry.plans.movement_sql import VISITOR_GROUPS
from tarry.sources.inputs import scan_table
from tests.compare import assert_matches_sql, rows
from tests.tables import mac, make_visit_rows


def test_prunes_pairs_with_one_shared_stop_before_shuffle(table, monkeypatch):
    shared_visits = [(mac(device), 1, 0, 60) for device in range(40)]
    starts = [
        (device, zone, device * 1_000 + zone * 30)
        for device in range(40)
        for zone in range(2, 22)
    ]
    disjoint_visits = [
        (mac(device), zone, start, start + 20) for device, zone, start in starts
    ]
    shuffled_pair_counts = []
    original_linked = companions._linked

    def spy_linked(pairs_df, rules):
        shuffled_pair_counts.append(pairs_df.count())
        return original_linked(pairs_df, rules)

    monkeypatch.setattr(companions, "_linked", spy_linked)
    assert find_companion_groups(
        table("visits", make_visit_rows(shared_visits + disjoint_visits))
    ).isEmpty()
    assert shuffled_pair_counts == [0]


def test_only_journeys_near_crowds_use_fallback_path(table, monkeypatch):
    crowd_visits = [
        (mac(device), zone, zone * 300, zone * 300 + 60)
        for device in range(8)
        for zone in (1, 2, 3)
    ]
    adjacent_visits = [
        (mac(8), zone, zone * 300 - 1, zone * 300 + 59) for zone in (1, 2, 3)
    ]
    pair_visits = [
        (mac(device), zone, zone * 300, zone * 300 + 60)
        for device in (9, 10)
        for zone in (4, 5, 6)
    ]
    fallback_macs = set()
    original_links_in_crowds = companions._links_in_crowds

    def spy_links_in_crowds(stops_df, *args):
        fallback_macs.update(rows(stops_df, "mac"))
        return original_links_in_crowds(stops_df, *args)

    monkeypatch.setattr(companions, "_links_in_crowds", spy_links_in_crowds)
    groups_df = find_companion_groups(
        table("visits", make_visit_rows(crowd_visits + adjacent_visits + pair_visits)),
        CompanionRules(crowd_size=5),
    )
    assert (
        rows(groups_df, "group_mac", "group_size")
        == [(mac(0), 9)] * 9 + [(mac(9), 2)] * 2
    )
    assert fallback_macs == {(mac(device),) for device in range(9)}


@pytest.mark.parametrize(
    "limits", [{}, {"_BLOCK_CELLS": 2, "_MAX_MARKED_STOPS": 4, "MAX_GROUP_ROWS": 20}]
)
def test_groups_match_brute_force_for_block_boundaries_and_long_journeys(
    spark, tables, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(companions, name, value)
    rng, visits = random.Random(11), []
    for group_id in range(150):
        devices = [
            mac(2 * group_id),
            mac(2 * group_id + 1),
            *[""] * (group_id % 3 == 0),
        ]
        for zone in range(rng.randrange(3, 7)):
            start = rng.randrange(20_000)
            visits += [
                (
                    device,
                    zone,
                    start + rng.randrange(25),
                    start + 50 + rng.randrange(25),
                )
                for device in devices
            ]
    data_dir = tables(visits=make_visit_rows(visits + visits[::7]))
    groups_df = find_companion_groups(scan_table(spark, data_dir, "visits"))
    assert 150 < assert_matches_sql(groups_df, VISITOR_GROUPS, data_dir) < 300
