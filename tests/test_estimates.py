"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tarry.plans import audience, crowding, sensors, tuning
from tarry.plans.shared_sql import COMPLETE_PROBES, PARSED_SIGHTING_LINES, STORED_VISITS
from tests.compare import run_duckdb_query, rows
from tests.tables import at, mac, numbered, make_visit_rows, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with more distinct devices and visit durations than any of the sketches can retain."""
    visits = [
        (n, zone, n % 14 * 86_400)
        for zone in (1, 2)
        for n in range(zone * 20_000, zone * 20_000 + 40_000)
    ]
    probe_devices = [*range(10, 30_000), *[1] * 700, *[2] * 250]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        visits=make_visit_rows(
            (mac(n), zone, entry, entry + n * 7 % 9_001) for n, zone, entry in visits
        ),
        probes=numbered(
            (1, mac(device), -60, at(0), at(0)) for device in probe_devices
        ),
    )


@pytest.fixture(params=["awkward_dir", "sample_dir", "crowded_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def query_groups(query, data_dir):
    groups = defaultdict(list)
    for *key, value in run_duckdb_query(query, data_dir):
        groups[tuple(key)].append(value)
    return groups


def approx_device_count(devices):
    return pytest.approx(len(devices), rel=0.05, abs=2)


def test_weekly_and_cumulative_unique_devices_within_tolerance(
    spark, any_dir, output_dir
):
    weekly_macs = query_groups(
        f"WITH {STORED_VISITS} SELECT zone_id, week_start, mac FROM placed", any_dir
    )
    cumulative_macs, expected = defaultdict(set), []
    for (zone, week), macs in sorted(weekly_macs.items()):
        cumulative_macs[zone].update(macs)
        expected.append(
            (
                zone,
                week,
                len(macs),
                approx_device_count(set(macs)),
                approx_device_count(cumulative_macs[zone]),
            )
        )
    estimates_df = audience.approx_unique_devices(spark, any_dir, output_dir)
    assert rows(estimates_df) == expected
    assert all("daily_audiences" in file for file in estimates_df.inputFiles())


def test_audience_overlap_within_tolerance(spark, any_dir):
    macs_by_zone = query_groups(
        "SELECT zone_id, mac FROM visits WHERE zone_id IS NOT NULL", any_dir
    )
    audiences = sorted((zone, set(macs)) for (zone,), macs in macs_by_zone.items())
    assert rows(audience.approx_audience_overlap(spark, any_dir)) == [
        (
            zone_a,
            zone_b,
            approx_device_count(a | b),
            pytest.approx(len(a & b) / len(a | b), abs=0.05),
        )
        for (zone_a, a), (zone_b, b) in combinations(audiences, 2)
    ]


def test_dwell_quantiles_within_tolerance(spark, any_dir):
    weekly_durations = query_groups(
        f"WITH {STORED_VISITS} SELECT zone_id, week_start, elapsed FROM sound", any_dir
    )
    estimates = rows(crowding.approx_dwell_quantiles(spark, any_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(durations)) for key, durations in weekly_durations.items()
    )
    for zone, week, _, *quantiles in estimates:
        durations = np.array(weekly_durations[zone, week])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in durations
            assert (durations < estimate).mean() <= probability + 0.005
            assert (durations <= estimate).mean() >= probability - 0.005


def test_heavy_hitter_devices_within_tolerance(spark, any_dir):
    heavy_hitters = {
        row[:2]: row[2:] for row in rows(sensors.approx_chatty_devices(spark, any_dir))
    }
    for (zone,), macs in query_groups(
        f"WITH {COMPLETE_PROBES} SELECT zone_id, mac FROM complete", any_dir
    ).items():
        for device, count in Counter(macs).items():
            if (zone, device) in heavy_hitters:
                assert count >= 0.01 * len(macs)
                assert heavy_hitters.pop((zone, device)) == (
                    len(macs),
                    pytest.approx(count, abs=0.01 * len(macs)),
                )
            else:
                assert count < 0.02 * len(macs)
    assert not heavy_hitters


def test_learned_thresholds_minimize_within_class_variance(spark, data_dir):
    query = f"WITH {PARSED_SIGHTING_LINES} SELECT zone_id, mean_rssi FROM line_sightings WHERE probe_count >= 3"
    means_by_zone = {
        zone: np.array(means)
        for (zone,), means in query_groups(query, data_dir).items()
    }
    threshold_rows = rows(tuning.learn_presence_thresholds(spark, data_dir))
    assert sorted(row[0] for row in threshold_rows) == sorted(means_by_zone)
    for (
        zone,
        sighting_count,
        default_near_count,
        threshold,
        near_count,
    ) in threshold_rows:
        means = means_by_zone[zone]
        assert (sighting_count, default_near_count) == (
            len(means),
            (means >= -80).sum(),
        )
        costs = {
            cutoff: sum(
                group.var() * len(group)
                for group in (means[means >= cutoff], means[means < cutoff])
            )
            for cutoff in range(-95, -49)
            if means.min() < cutoff <= means.max()
        }
        if costs:
            assert costs[threshold] == pytest.approx(min(costs.values()))
            assert near_count == (means >= threshold).sum()
        else:
            assert (threshold, near_count) == (None, None)


def test_threshold_is_null_when_no_cutoff_splits_sightings(spark, tables):
    sightings = [
        (1, -70.25),
        (1, -70.75),
        (2, -40.0),
        (2, -50.0),
        (3, -96.0),
        (3, -120.0),
        (4, -95.0),
        (4, -95.5),
    ]
    lines = numbered(
        (at(0), f"((u'{zone}', u'aa'), {mean}, 3)") for zone, mean in sightings
    )
    thresholds_df = tuning.learn_presence_thresholds(
        spark, tables(sighting_lines=lines)
    )
    assert dict(rows(thresholds_df, "zone_id", "threshold")) == {
        1: None,
        2: None,
        3: None,
        4: -95,
    }
