"""Small test cases with hand-computed results, independent of the jobs' reference SQL."""

import json
from datetime import timedelta

import pytest

from tarry.plans import audience, crowding, loading, movement, sensors, tuning
from tests.compare import rows
from tests.tables import START, at, numbered, make_visit_message, make_visit_rows

SECONDS_PER_DAY = 86_400
TODAY = START.date()
MIDNIGHT_OFFSET_SECONDS = 14 * 3_600


@pytest.fixture
def run(spark, tables):
    return lambda job, stays: rows(job(spark, tables(visits=make_visit_rows(stays))))


def later(days):
    return TODAY + timedelta(days=days)


def test_overlaps_count_each_visit_pair_and_exclude_adjacent_visits(run):
    stays = [
        ("a", 1, 0, 100),
        ("a", 1, 0, 100),
        ("a", 2, 70, 200),
        ("a", 3, 200, 300),
        ("A", 2, 0, 100),
    ]
    stays += [("b", 2, 0, 50), ("b", 1, 10, 15), ("b", 3, 20, 20), ("b", 3, 40, 30)]
    assert run(sensors.overlapping_zone_visits, stays) == [(1, 2, 3, 2, 30.0 + 30 + 5)]


def test_peak_occupancy_includes_both_endpoints_and_overnight_visits(run):
    stays = [
        ("a", 1, 0, 50),
        ("a", 1, 10, 40),
        ("b", 1, 50, 60),
        ("c", 1, 60, MIDNIGHT_OFFSET_SECONDS + 10),
    ]
    stays += [("d", 1, MIDNIGHT_OFFSET_SECONDS + 10, MIDNIGHT_OFFSET_SECONDS + 20)]
    assert run(crowding.peak_occupancy, stays) == [
        (1, TODAY, 2, at(50)),
        (1, later(1), 2, at(MIDNIGHT_OFFSET_SECONDS + 10)),
    ]


def test_crowding_buckets_other_device_counts_by_powers_of_two(run):
    # Other devices present at each entry: 0, 0 (overlaps only its own device's visit), 1, 2, 3 and 4.
    stays = [
        ("a", 1, 0, 100),
        ("a", 1, 5, 25),
        ("b", 1, 10, 100),
        ("c", 1, 20, 100),
        ("d", 1, 30, 100),
    ]
    stays += [("e", 1, 100, 101)]
    assert run(crowding.dwell_by_crowding, stays) == [
        (1, 0, 2, 60.0),
        (1, 1, 1, 90.0),
        (1, 2, 2, 75.0),
        (1, 4, 1, 1.0),
    ]


def test_occupancy_is_sampled_at_minute_boundaries(run):
    stays = [
        ("a", 1, 0, 120),
        ("a", 1, 30, 70),
        ("b", 1, 61, 119),
        ("c", 1, 120, 120),
        ("d", 1, 180, 60),
    ]
    assert run(crowding.occupancy_by_minute, stays) == [
        (1, at(0), 1),
        (1, at(60), 1),
        (1, at(120), 2),
    ]


def test_rolling_seven_day_reach_covers_current_and_previous_six_days(run):
    stays = [
        (device, 1, day * SECONDS_PER_DAY, day * SECONDS_PER_DAY)
        for device, day in zip("aabbcd", [0, 0, 0, 6, 7, 13])
    ]
    expected = [
        (TODAY, 2, 2, 0, 2),
        (later(6), 1, 0, 1, 2),
        (later(7), 1, 1, 0, 2),
        (later(13), 1, 1, 0, 2),
    ]
    assert run(audience.daily_new_and_returning, stays) == expected


def test_zone_affinity_lift_includes_single_zone_device_days(run):
    stays = [
        ("a", 1, 0, 1),
        ("a", 2, 2, 3),
        ("a", 1, 4, 5),
        ("a", 1, SECONDS_PER_DAY, SECONDS_PER_DAY),
        ("b", 3, 0, 1),
        ("c", 3, 0, 1),
    ]
    assert run(movement.zone_affinity, stays) == [(1, 2, 1, 2, 1, 1 * 4 / (2 * 1))]


def test_journeys_break_ties_by_id_and_count_overlapping_time_once(run):
    stays = [
        ("a", 10, 0, 50),
        ("a", 2, 0, 20),
        ("a", 2, 40, 60),
        ("a", 10, 100, 110),
        ("a", 7, 300, 200),
    ]
    assert run(movement.device_journeys, stays) == [
        ("a", TODAY, at(0), at(110), 4, 2, "10>2>10", 70.0)
    ]


def test_top_routes_count_once_per_journey_and_break_ties_by_zone(run):
    journeys = {"a": [1, 2, 2, 1, 2, 1], "b": [2, 1, 2, 3]}
    stays = [
        (device, zone, step * 10, step * 10)
        for device, zones in journeys.items()
        for step, zone in enumerate(zones)
    ]
    assert run(movement.top_routes, stays) == [
        (1, 2, 1, 2, 2),
        (2, 1, 2, 1, 1),
        (3, 1, 2, 3, 1),
    ]


def test_groups_are_connected_components_of_devices_linked_in_three_distinct_zones(run):
    journeys = [
        ("b", 0, [1, 2, 3]),
        ("a", 15, [1, 2, 3]),
        ("c", 30, [1, 2, 3]),
        ("d", 46, [1, 2, 3]),
    ]
    journeys += [("x", 5_000, [1, 2, 1]), ("y", 5_000, [1, 2, 1])]
    stays = [
        (device, zone, start + step * 500, start + step * 500 + 99)
        for device, start, zones in journeys
        for step, zone in enumerate(zones)
    ]
    assert run(movement.visitor_groups, stays) == [
        (TODAY, device, "a", 3) for device in "abc"
    ]


def test_threshold_sweep_sessionizes_valid_sightings_per_threshold(spark, tables):
    bursts = [(0, -70, 5), (40, -85, 3), (80, -70, 5), (90, -75, 1)]
    probes = numbered(
        (1, "a", rssi, at(second), at(second))
        for second, rssi, count in bursts
        for _ in range(count)
    )
    results = {
        row[:2]: row[2:]
        for row in rows(tuning.threshold_sweep(spark, tables(probes=probes)))
    }
    assert len(results) == 15
    assert results[-85, 1] == (4, 1, 1, 90.0) and results[-85, 3] == (3, 1, 1, 80.0)
    assert results[-75, 1] == (3, 1, 1, 10.0) and results[-90, 5] == results[
        -70, 1
    ] == (2, 0, 0, None)


def test_gap_equal_to_timeout_splits_sessions(spark, tables):
    lines = numbered(
        (at(second), "((u'1', u'a'), -80.0, 3)")
        for second in (0.9, 30.1, 59, 179, 779, 779)
    )
    assert rows(tuning.timeout_sweep(spark, tables(sighting_lines=lines))) == [
        (30, 1, 4, 2, 29 / 2),
        (60, 1, 3, 2, 59 / 2),
        (120, 1, 3, 2, 59 / 2),
        (300, 1, 2, 2, 179 / 2),
        (600, 1, 2, 2, 179 / 2),
    ]


def test_delivery_lag_deduplicates_probes_and_uses_discrete_percentiles(spark, tables):
    probes = numbered((1, None, None, at(0), at(lag)) for lag in (-1, 2, 10, 10.000001))
    data_dir = tables(
        probes=[*probes, probes[3], probes[3], (9, None, "a", -60, at(0), at(99))]
    )
    assert rows(sensors.delivery_lag(spark, data_dir)) == [
        (1, 4, 1, 1, 2_000_000, 10_000_001, 10_000_001)
    ]


def test_buffer_overflow_drops_oldest_probes_and_keeps_highest_id_on_ties(
    spark, tables
):
    events = [
        ("lost", 0),
        ("back", 0),
        ("tied", 1),
        ("kept", 1),
        ("back", 3),
        ("flood", 2),
    ]
    probes = numbered(
        (1, device, -60, at(second), at(second)) for device, second in events
    )
    data_dir = tables(probes=probes + probes[-1:] * 28)
    assert rows(sensors.buffer_overflow_loss(spark, data_dir)) == [
        (1, TODAY, 34, 2, 1, 3, 2)
    ]


def test_triage_assigns_first_matching_status(spark, tables):
    new_message = make_visit_message("b", None, 0, 9)
    reformatted_message = json.dumps(
        {
            "note": 1,
            **dict(reversed(json.loads(new_message).items())),
            "tempoPermanencia": 9.0,
        },
        indent=1,
    )
    cases = [
        (new_message[:-1], "malformed"),
        (make_visit_message("m" * 46, 7, 0, 9), "mac_too_long"),
        (make_visit_message("m" * 45, 7, 0, 9), "unknown_zone"),
        *[(make_visit_message("a", 1, 0, 9), "already_stored")] * 2,
        (make_visit_message("A", 1, 0, 9), "new"),
        (new_message, "new"),
        (reformatted_message, "repeat"),
    ]
    messages = numbered((at(0), body) for body, _ in cases)
    data_dir = tables(
        visit_messages=messages,
        visits=make_visit_rows([("a", 1, 0, 9)]),
        zones=[(1, "North", None)],
    )
    assert rows(loading.triage_visit_messages(spark, data_dir)) == numbered(
        (status,) for _, status in cases
    )
