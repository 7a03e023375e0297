"""Edge case tests for the four reports."""

import json
import random
import time
from pathlib import Path

import numpy as np
import pytest

from tarry.operators.periods import PERIOD_QUERY_KEYS, count_visits_in_periods
from tarry.plans import reports
from tests.compare import assert_same_rows, rows
from tests.tables import at, numbered, make_visit_rows

ZONES = [(1, "North", 1), (2, "North", 1), (3, "Sül", None), (4, "East", 1)]
STAYS = [(1, 0, 20), (1, 0, 21), (1, 10, 31), (2, 0, 20), (2, 10, 30), (None, 0, 10)]
VISITS = [
    *make_visit_rows(("aa", *stay) for stay in STAYS),
    (7, "aa", at(0), None, None, 3),
]
PERIOD = {"start": at(0), "end": at(30)}


@pytest.fixture
def park(tables):
    return tables(visits=VISITS, zones=ZONES)


def test_visits_per_zone_excludes_partial_overlaps_and_deduplicates_rows(spark, park):
    assert rows(reports.visits_per_zone(spark, park, **PERIOD)) == [("North", 2)]


@pytest.mark.parametrize(
    ("zone_id", "answer"), [(2, ("North", 2)), (4, (None, None)), (9, (None, None))]
)
def test_visits_in_zone_always_returns_one_row(spark, park, zone_id, answer):
    assert rows(reports.visits_in_zone(spark, park, zone_id, **PERIOD)) == [answer]


def test_avg_dwell_is_deduplicated_before_truncation(spark, park):
    assert rows(reports.avg_dwell_per_zone(spark, park)) == [
        ("North", 20),
        ("North", 20),
        ("Sül", None),
    ]


@pytest.mark.parametrize(
    ("zone_id", "answer"), [(1, ("North", 20)), (3, ("Sül", None)), (4, (None, None))]
)
def test_avg_dwell_in_zone_always_returns_one_row(spark, park, zone_id, answer):
    assert rows(reports.avg_dwell_in_zone(spark, park, zone_id)) == [answer]


def test_negative_avg_dwell_is_truncated_toward_zero(spark, tables):
    visits = numbered(("aa", None, None, dwell, 4) for dwell in (-20.0, -21.0, -21.0))
    assert rows(
        reports.avg_dwell_per_zone(spark, tables(visits=visits, zones=ZONES))
    ) == [("East", -20)]


@pytest.mark.parametrize(
    ("dwells", "mean"),
    [([20.9999999], 20), ([0.1] * 9 + [9.1], 1), ([1e15, 0.5, -1e15], 0)],
)
def test_avg_dwell_sums_fractions_exactly_and_never_rounds_up(
    spark, tables, dwells, mean
):
    visits = numbered(("aa", None, None, dwell, 4) for dwell in dwells)
    assert rows(
        reports.avg_dwell_in_zone(spark, tables(visits=visits, zones=ZONES), 4)
    ) == [("East", mean)]


def test_avg_dwell_is_independent_of_row_order(spark, tables):
    rng = random.Random(1)
    dwells = [rng.randrange(1000) / 10 for _ in range(500)]
    dwell_zone_pairs = [(dwell, 1) for dwell in dwells] + [
        (dwell, 2) for dwell in sorted(dwells)
    ]
    visits = numbered(
        ("aa", None, None, dwell, zone) for dwell, zone in dwell_zone_pairs
    )
    assert (
        len(rows(reports.avg_dwell_per_zone(spark, tables(visits=visits, zones=ZONES))))
        == 1
    )


def test_report_json_includes_null_fields_and_empty_reports(spark, park, output_dir):
    documents = dict(
        rows(reports.render_report_json(spark, park, output_dir, 4, at(50), at(60)))
    )
    north = '{"recinto":"North","permanencia":20}'
    assert documents == {
        "/recintos": '{"dados":[]}',
        "/recinto/tempo": '{"dados":[{"intervalo":null,"quantidade":null}]}',
        "/recintos/mediapermanencia": f'{{"dados":[{north},{north},{{"recinto":"Sül","permanencia":null}}]}}',
        "/recinto/mediapermanencia": '{"dados":[{"recinto":null,"permanencia":null}]}',
    }
    files = Path(output_dir, "documents").glob("report=*/*.txt")
    assert sorted(file.read_text("utf-8") for file in files) == sorted(
        f"{text}\n" for text in documents.values()
    )


def test_requests_are_answered_in_bulk_and_sql_injection_is_rejected(
    spark, tables, output_dir
):
    period = {"inicio": str(at(0)), "fim": str(at(30))}
    # Synthetic SQL injection attempt.
    injection = json.dumps({"recinto": "1 OR 1=1"})
    requests = [
        ("/recintos", json.dumps(period)),
        ("/recintos", json.dumps({"inicio": str(at(30)), "fim": str(at(0))})),
        ("/recinto/tempo", json.dumps(period | {"recinto": "2"})),
        (
            "/recinto/tempo",
            json.dumps({"recinto": 1, "inicio": str(at(11)), "fim": str(at(12))}),
        ),
        ("/recintos/mediapermanencia", None),
        ("/recinto/mediapermanencia", injection),
    ]
    data_dir = tables(
        visits=VISITS,
        zones=ZONES,
        report_requests=numbered((at(0), *request) for request in requests),
    )
    reports.answer_report_requests(spark, data_dir, output_dir)

    expected = [
        (1, "North", 2),
        (3, "North", 2),
        (4, None, None),
        (5, "North", 20),
        (5, "North", 20),
        (5, "Sül", None),
    ]
    assert_same_rows(
        rows(spark.read.parquet(f"{output_dir}/answers")),
        [(request_id, "ok", name, value) for request_id, name, value in expected]
        + [(6, "rejected", None, None)],
    )
    assert rows(
        spark.read.parquet(f"{output_dir}/rejected_requests"), "request_id", "body"
    ) == [(6, injection)]


def test_visit_counts_scale_to_many_short_periods_in_one_busy_hour(table):
    rng = np.random.default_rng(1)
    entries = rng.integers(0, 3_600, 200_000)
    exits = entries + rng.integers(-50, 1_200, len(entries))
    visits_df = table(
        "visits",
        make_visit_rows(
            ("aa", 1, *stay) for stay in zip(entries.tolist(), exits.tolist())
        ),
    )

    def time_period_queries(query_count):
        starts = rng.integers(0, 3_600, query_count)
        periods = set(
            zip(
                starts.tolist(), (starts + rng.integers(-20, 600, query_count)).tolist()
            )
        )
        periods_df = table(
            "visits", make_visit_rows(("", None, *period) for period in periods)
        )
        queries_df = periods_df.select("zone_id", "entered_at", "exited_at").toDF(
            *PERIOD_QUERY_KEYS
        )
        start_time = time.perf_counter()
        actual = rows(
            count_visits_in_periods(visits_df, queries_df),
            "start_at",
            "end_at",
            "visit_count",
        )
        elapsed = time.perf_counter() - start_time
        expected = [
            (at(start), at(end), np.count_nonzero((entries >= start) & (exits <= end)))
            for start, end in periods
        ]
        assert actual == sorted(row for row in expected if row[2])
        return elapsed

    baseline_seconds = time_period_queries(10)
    assert time_period_queries(16_000) <= 3 * baseline_seconds
