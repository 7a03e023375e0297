"""Tests for the thresholds and boundary conditions used to sessionize probes into visits."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tarry import PresenceRules
from tarry.operators import sessions
from tarry.operators.spans import merge_spans
from tarry.plans import presence, tuning
from tests.compare import rows
from tests.tables import at, mac, numbered

STRONG_RSSI = [-60, -60, -60]

# (zone, device, burst start times in seconds, RSSI values of each burst)
BURSTS = [
    (1, 1, [0, 10, 30], [-70, -71, -72]),
    (1, 2, [0], STRONG_RSSI),
    (1, 3, [0, 10], [-79, -80, -81]),
    (1, 4, [0, 10], [-80, -80, -81]),
    (1, 5, [0, 20], [-50, -50]),
    (2, 6, [0, 50, 110, 120], STRONG_RSSI),
    (2, 1, [10, 30], [-75, -75, -75]),
    (2, 7, [50_380, 50_400], STRONG_RSSI),
]

EXPECTED_VISITS = [
    (1, mac(1), at(10), at(40), 30.0),
    (1, mac(3), at(10), at(20), 10.0),
    (2, mac(1), at(20), at(40), 20.0),
    (2, mac(6), at(10), at(60), 50.0),
    (2, mac(6), at(120), at(130), 10.0),
    (2, mac(7), at(50_390), at(50_410), 20.0),
]


@pytest.fixture
def burst_dir(tables):
    return tables(
        probes=numbered(
            (zone, mac(device), rssi, at(second + offset), at(second + offset))
            for zone, device, seconds, burst in BURSTS
            for second in seconds
            for offset, rssi in enumerate(burst)
        )
    )


def test_thresholds_are_inclusive_and_gap_equal_to_timeout_splits_visits(
    spark, burst_dir
):
    assert rows(presence.close_visits(spark, burst_dir)) == EXPECTED_VISITS


def test_funnel_counts_decrease_at_each_stage(spark, burst_dir):
    stages = [
        "probe_count",
        "sighting_count",
        "valid_count",
        "session_count",
        "visit_count",
    ]
    assert rows(tuning.presence_funnel(spark, burst_dir).agg(*map(F.sum, stages))) == [
        (52, 18, 14, 7, 6)
    ]


def test_min_count_of_one_accepts_two_probe_bursts(spark, burst_dir):
    visits_df = presence.close_visits(
        spark, burst_dir, rules=PresenceRules(min_count=1)
    )
    assert rows(visits_df) == sorted(
        [*EXPECTED_VISITS, (1, mac(5), at(10), at(30), 20.0)]
    )


def test_time_of_day_dwell_is_negative_across_midnight(spark, burst_dir):
    visits_df = presence.close_visits(
        spark, burst_dir, rules=PresenceRules(dwell_mode="time_of_day")
    )
    assert rows(visits_df) == [
        *EXPECTED_VISITS[:-1],
        (2, mac(7), at(50_390), at(50_410), -86_380.0),
    ]


@pytest.mark.parametrize(
    ("second", "closed"),
    [(79, []), (80, [EXPECTED_VISITS[1]]), (100, EXPECTED_VISITS[:3])],
)
def test_visit_closes_exactly_at_timeout(spark, burst_dir, second, closed):
    assert rows(presence.close_visits(spark, burst_dir, as_of=at(second))) == closed


def test_snapshot_lists_unexpired_sessions(spark, tables):
    sightings = [(1, 40), (2, 41), (3, 0), (3, 59), (3, 100.9), (3, 101), (4, 101)]
    lines = numbered(
        (at(second), f"((u'1', u'{mac(device)}'), -60.0, 3)")
        for device, second in sightings
    )
    snapshot_df = presence.active_devices(
        spark, tables(sighting_lines=lines), as_of=at(100)
    )
    assert rows(snapshot_df) == [
        (1, mac(3), at(0), at(100), 60),
        (1, mac(2), at(41), None, 1),
    ]


@pytest.mark.parametrize(
    "wrong", [{"window_seconds": 7}, {"timeout_seconds": 0}, {"dwell_mode": "other"}]
)
def test_invalid_rules_raise_value_error(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        PresenceRules(**wrong)


def reference_sessionize(spans, gap):
    sessions_by_key = defaultdict(list)
    for key, start, end in sorted(spans):
        if sessions_by_key[key] and start - sessions_by_key[key][-1][2] < gap:
            _, session_start, session_end, count = sessions_by_key[key].pop()
            sessions_by_key[key].append(
                (key, session_start, max(session_end, end), count + 1)
            )
        else:
            sessions_by_key[key].append((key, start, end, 1))
    return sorted(
        session for key_sessions in sessions_by_key.values() for session in key_sessions
    )


KEYED_INTERVALS = st.lists(
    st.tuples(st.integers(0, 2), st.integers(-150, 150), st.integers(0, 25)),
    min_size=40,
)


@given(intervals=KEYED_INTERVALS, gap=st.integers(1, 15))
def test_merge_spans_matches_reference_implementation(spark, intervals, gap):
    spans = [(key, start, start + length) for key, start, length in intervals]
    spans_df = spark.createDataFrame(
        spans, "key int, start bigint, end bigint"
    ).withColumn("count", lit(1))
    assert rows(
        merge_spans(spans_df, ["key"], gap, {"count": F.sum})
    ) == reference_sessionize(spans, gap)


@given(intervals=KEYED_INTERVALS, timeout=st.integers(1, 15))
def test_session_windows_match_reference_implementation(spark, intervals, timeout):
    sightings = [(zone, "aa", at(second)) for zone, second, _ in intervals]
    sightings_df = spark.createDataFrame(
        sightings, "zone_id bigint, mac string, seen_at timestamp_ntz"
    )
    expected = reference_sessionize(
        [(zone, second, second) for zone, second, _ in intervals], timeout
    )
    actual = rows(
        sessions.sessionize(sightings_df, timeout),
        "zone_id",
        "entered_at",
        "last_seen_at",
        "sighting_count",
    )
    assert actual == [
        (zone, at(start), at(end), count) for zone, start, end, count in expected
    ]
