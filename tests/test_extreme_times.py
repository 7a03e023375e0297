"""Tests that sentinel dates from unset clocks give correct results without work that scales with the date range."""

import json
from datetime import datetime
from itertools import product

import pytest

from tarry.plans import crowding, loading, movement, presence, reports, sensors, upkeep
from tarry.streaming import watches
from tests.compare import assert_matches_sql, rows, get_reference_sql
from tests.tables import at, numbered, write_tables

SENTINEL_TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(9999, 12, 31, 23, 59, 59),
]
TIMES = [*SENTINEL_TIMESTAMPS, at(0), at(90), at(500_000)]


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    intervals = list(product(TIMES, repeat=2))
    visits = [
        (device, entry_ts, exit_ts, 1.0, zone)
        for entry_ts, exit_ts in intervals
        for device, zone in product("ab", (1, 2))
    ]
    keys = ["mac", "momentoChegada", "momentoSaida", "tempoPermanencia", "idRecinto"]
    periods = [*intervals, (at(10), at(20)), (at(20), at(10)), (at(10**9), at(10**9))]
    return write_tables(
        tmp_path_factory.mktemp("extreme"),
        zones=[(1, "North", None), (2, "South", None)],
        visits=numbered(visits),
        visit_messages=numbered(
            (at(0), json.dumps(dict(zip(keys, visit)), default=str)) for visit in visits
        ),
        report_requests=numbered(
            (at(0), "/recintos", json.dumps({"inicio": str(start), "fim": str(end)}))
            for start, end in periods
        ),
    )


@pytest.mark.parametrize(
    "job",
    [
        crowding.peak_occupancy,
        sensors.overlapping_zone_visits,
        upkeep.stitch_split_visits,
        movement.device_journeys,
        reports.answer_report_requests,
        loading.load_visit_messages,
        watches.stream_zone_handovers,
    ],
)
def test_job_matches_reference_sql_with_extreme_timestamps(spark, extreme_dir, job):
    assert (
        assert_matches_sql(job(spark, extreme_dir), get_reference_sql(job), extreme_dir)
        > 0
    )


def test_truncates_timestamps_to_seconds_in_any_year(spark, tables):
    timestamps = [
        ts.replace(microsecond=999_999)
        for ts in (*SENTINEL_TIMESTAMPS, datetime(2600, 1, 1))
    ]
    data_dir = tables(
        sighting_lines=numbered((ts, "((u'1', u'aa'), -60.0, 3)") for ts in timestamps)
    )
    actual = rows(presence.parse_sighting_lines(spark, data_dir), "seen_at")
    assert actual == sorted((ts.replace(microsecond=0),) for ts in timestamps)
