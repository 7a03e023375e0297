"""Test that models beat simple baselines on held-out data without target leakage."""

from collections import Counter

import numpy as np
import pytest

from tarry.models.head_count import calibrate, heard_people
from tarry.plans import predictions
from tarry.plans.movement_sql import MOVES
from tarry.plans.shared_sql import STORED_VISITS, seconds
from tarry.sources.inputs import scan_table
from tests.compare import assert_same_rows, run_duckdb_query, rows
from tests.tables import START, at, mac, make_visit_rows

SECONDS_PER_DAY = 86_400
BEFORE_CUTOFF_FILTER = f"entry_date < DATE '{predictions.DEFAULT_CUTOFF}'"
TOMORROW = at(SECONDS_PER_DAY).date()


def test_forecast_beats_per_zone_hourly_mean(spark, sample_dir):
    means_sql = f"WITH {STORED_VISITS} SELECT zone_id, count(*) / (28 * 24) FROM known WHERE {BEFORE_CUTOFF_FILTER}"
    means = dict(
        run_duckdb_query(
            f"{means_sql} AND entry_date >= DATE '2024-03-25' GROUP BY ALL", sample_dir
        )
    )
    hourly_sql = f"WITH {STORED_VISITS} SELECT zone_id, date_trunc('hour', entered_at), count(*) FROM known"
    forecast = rows(predictions.forecast_zone_footfall(spark, sample_dir))

    assert len(forecast) == len(run_duckdb_query("FROM zones", sample_dir)) * 168
    actuals = run_duckdb_query(
        f"{hourly_sql} WHERE NOT {BEFORE_CUTOFF_FILTER} GROUP BY ALL", sample_dir
    )
    assert_same_rows([row[:3] for row in forecast if row[2]], actuals)
    assert min(row[3] for row in forecast) >= 0
    error = sum((actual - predicted) ** 2 for _, _, actual, predicted in forecast)
    assert error <= 0.9 * sum(
        (actual - means.get(zone, 0)) ** 2 for zone, _, actual, _ in forecast
    )


def test_forecast_does_not_leak_future_data(spark, tables):
    def run_forecast(future_visits):
        data_dir = tables(
            visits=make_visit_rows([("aa", 1, 0, 9)] * 4 + future_visits),
            zones=[(1, "North", 1), (2, "South", 1)],
        )
        return rows(
            predictions.forecast_zone_footfall(spark, data_dir, TOMORROW, 1).drop(
                "actual_visits"
            )
        )

    predicted = run_forecast([])
    assert [row for row in predicted if row[2]] == [
        (1, at(SECONDS_PER_DAY), pytest.approx(4.0))
    ]
    assert (
        run_forecast([("bb", 2, SECONDS_PER_DAY, SECONDS_PER_DAY + 9)] * 50)
        == predicted
    )


def test_forecast_is_robust_to_a_single_spike(spark, tables):
    normal_visits = [
        ("aa", zone, -day * SECONDS_PER_DAY, 9 - day * SECONDS_PER_DAY)
        for zone in (1, 2)
        for day in range(21)
    ] * 10
    spike_visits = [("aa", 1, -6 * SECONDS_PER_DAY, 9 - 6 * SECONDS_PER_DAY)] * 2_000
    data_dir = tables(
        visits=make_visit_rows(normal_visits + spike_visits),
        zones=[(1, "North", 1), (2, "South", 1)],
    )
    forecast = rows(predictions.forecast_zone_footfall(spark, data_dir, TOMORROW, 1))
    assert [predicted for *_, predicted in forecast if predicted] == pytest.approx(
        [10, 10], rel=0.05
    )


def test_dwell_prediction_beats_the_median(spark, sample_dir):
    [(median,)] = run_duckdb_query(
        f"WITH {STORED_VISITS} SELECT median(elapsed) FROM sound WHERE {BEFORE_CUTOFF_FILTER}",
        sample_dir,
    )
    held_out_sql = f"WITH {STORED_VISITS} SELECT visit_id, zone_id, elapsed FROM sound WHERE NOT {BEFORE_CUTOFF_FILTER}"
    predicted = rows(predictions.predict_dwell(spark, sample_dir))
    assert_same_rows(
        [row[:3] for row in predicted], run_duckdb_query(held_out_sql, sample_dir)
    )
    assert sum(abs(row[2] - row[3]) for row in predicted) <= 0.97 * sum(
        abs(row[2] - median) for row in predicted
    )


def test_dwell_prediction_ignores_exit_time_and_handles_unseen_categories(
    spark, tables
):
    visits = [
        ("aa", 1, 0, 100),
        ("aa", 1, SECONDS_PER_DAY, SECONDS_PER_DAY + 5),
        ("aa", 1, SECONDS_PER_DAY, SECONDS_PER_DAY + 5_000),
        ("new", 9, 1.5 * SECONDS_PER_DAY, 2 * SECONDS_PER_DAY),
    ]
    predicted = predictions.predict_dwell(
        spark, tables(visits=make_visit_rows(visits)), TOMORROW
    )
    assert [
        seconds for (seconds,) in rows(predicted, "predicted_seconds")
    ] == pytest.approx([100] * 3)


def test_next_zone_accuracy_meets_most_frequent_successor_baseline(spark, data_dir):
    moves_sql = (
        f"WITH {MOVES} SELECT from_visit_id, from_zone_id, to_zone_id FROM moves WHERE"
    )
    counts = Counter(
        move[1:]
        for move in run_duckdb_query(f"{moves_sql} {BEFORE_CUTOFF_FILTER}", data_dir)
    )
    successor = dict(
        sorted(counts, key=lambda transition: (counts[transition], -transition[1]))
    )
    predicted = rows(predictions.predict_next_zone(spark, data_dir))

    assert_same_rows(
        [row[:3] for row in predicted],
        run_duckdb_query(f"{moves_sql} NOT {BEFORE_CUTOFF_FILTER}", data_dir),
    )
    assert all(prediction not in (None, zone) for _, zone, _, prediction in predicted)
    baseline = sum(actual == successor.get(zone) for _, zone, actual, _ in predicted)
    assert (
        sum(actual == prediction for _, _, actual, prediction in predicted) >= baseline
    )


@pytest.mark.parametrize(
    ("training_zones", "guess"),
    [([], None), ([1], None), ([1, 1, 5], 5), ([7, 7, 5], 7)],
)
def test_next_zone_falls_back_to_the_busiest_other_zone(
    spark, tables, training_zones, guess
):
    training_visits = [
        (mac(device), zone, 0, 9) for device, zone in enumerate(training_zones)
    ]
    data_dir = tables(
        visits=make_visit_rows(
            [
                *training_visits,
                ("aa", 1, SECONDS_PER_DAY, SECONDS_PER_DAY + 9),
                ("aa", 2, SECONDS_PER_DAY + 20, SECONDS_PER_DAY + 29),
            ]
        )
    )
    assert rows(
        predictions.predict_next_zone(spark, data_dir, TOMORROW), "predicted_zone_id"
    ) == [(guess,)]


def test_device_classifier_meets_macro_recall_threshold_on_held_out_data(
    spark, sample_dir
):
    devices = rows(predictions.classify_devices(spark, sample_dir))
    assert_same_rows(
        [row[:1] for row in devices],
        run_duckdb_query("SELECT DISTINCT mac FROM visits", sample_dir),
    )
    assert all(
        held_out == (label is not None and address[-1] in "0123")
        for address, label, held_out, _ in devices
    )
    recalls = [
        np.mean(
            [
                prediction == device_class
                for _, label, held_out, prediction in devices
                if held_out and label == device_class
            ]
        )
        for device_class in ("visitor", "staff", "fixed")
    ]
    assert np.mean(recalls) >= 0.75


def test_held_out_labels_are_excluded_from_training(spark, tables):
    visits = make_visit_rows([("a0", 1, 0, 9), ("a4", 1, 0, 900), ("", 1, 0, 9)])
    data_dir = tables(
        visits=visits, device_labels=[("a0", "fixed"), ("a4", "staff"), ("", "other")]
    )
    assert rows(predictions.classify_devices(spark, data_dir)) == [
        ("a0", "fixed", True, "staff"),
        ("a4", "staff", False, "staff"),
        ("", None, False, "staff"),
    ]


def test_segments_converge_and_beat_duration_quartile_baseline(spark, data_dir):
    outings_sql = f"""WITH {STORED_VISITS} SELECT mac, entry_date, count(DISTINCT zone_id), avg(elapsed),
        {seconds("min(entered_at)", "max(exited_at)")} FROM sound GROUP BY ALL"""
    segmented = rows(predictions.segment_visitors(spark, data_dir))
    assert_same_rows(
        [row[:5] for row in segmented], run_duckdb_query(outings_sql, data_dir)
    )

    log_features = np.log1p([row[2:5] for row in segmented])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = np.array([row[5] for row in segmented])
    clusters = [points[labels == label] for label in (1, 2, 3, 4)]
    sizes = list(map(len, clusters))
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0

    distances = [
        ((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters
    ]
    assert (np.argmin(distances, axis=0) + 1 == labels).mean() >= 0.98
    quartiles = np.array_split(points[points[:, 2].argsort()], 4)
    inertia, baseline = (
        sum(group.var(axis=0).sum() * len(group) for group in groups)
        for groups in (clusters, quartiles)
    )
    assert inertia <= baseline


@pytest.mark.parametrize(
    ("lengths", "sizes"),
    [([], []), ([60] * 5, [5]), ([60] * 300 + [61, 62, 9_000], [300, 1, 1, 1])],
)
def test_segment_count_is_limited_by_distinct_feature_vectors(
    spark, tables, lengths, sizes
):
    data_dir = tables(
        visits=make_visit_rows(
            (mac(device), 1, 0, duration) for device, duration in enumerate(lengths)
        )
    )
    counts = predictions.segment_visitors(spark, data_dir).groupBy("segment").count()
    assert rows(counts) == list(enumerate(sizes, start=1))


def test_head_count_recovers_a_known_number_of_people(spark, tables):
    def make_zone_visits(device, start):
        return [
            (device, zone, start + zone * 200, start + zone * 200 + 100)
            for zone in (1, 2, 3)
        ]

    visitor_visits = [
        visit
        for person in range(5)
        for visit in make_zone_visits(mac(0xA0 + person), person * 60)
    ]
    second_device_visits = make_zone_visits(mac(0xB0), 1)
    mac_variant_visits = [(f" {mac(0xA1).upper()}", 1, 5_000, 5_050)]
    overlapping_visits = [(mac(0xA2), 4, 340, 400)]
    staff_start_times = [day * SECONDS_PER_DAY - 4 * 3600 for day in range(-9, 1)]
    staff_visits = [
        (mac(device), 1, start, start + 2_000)
        for device in (0xC0, 0xC1)
        for start in staff_start_times
    ]
    data_dir = tables(
        visits=make_visit_rows(
            visitor_visits
            + second_device_visits
            + mac_variant_visits
            + overlapping_visits
            + staff_visits
        ),
        zones=[(zone, f"Zone {zone}", None) for zone in (1, 2, 3, 4)],
        device_labels=[
            (mac(0xA0), "visitor"),
            (mac(0xA2), "visitor"),
            (mac(0xC0), "staff"),
        ],
    )
    counts = predictions.estimate_head_count(spark, data_dir, detection_rate=0.5)
    start_date_counts = counts.where(counts.entry_date == START.date())
    assert rows(
        start_date_counts,
        "zone_id",
        "device_count",
        "visitor_devices",
        "estimated_people",
    ) == [
        (1, 9, 6, 10.0),
        (2, 6, 6, 10.0),
        (3, 6, 6, 10.0),
        (4, 1, 0, 0.0),
    ]


@pytest.mark.parametrize("shift", [0, 9])
def test_head_count_merges_device_pairs_but_not_large_groups_at_any_time_offset(
    spark, tables, shift
):
    starts = [member % 8 for member in range(30)] + [1_000, 1_001] + [2_000, 2_009]
    visits = [
        (
            mac(device),
            zone,
            shift + start + zone * 200,
            shift + start + zone * 200 + 100,
        )
        for device, start in enumerate(starts)
        for zone in (1, 2, 3)
    ]
    data_dir = tables(
        visits=make_visit_rows(visits),
        zones=[(zone, f"Zone {zone}", None) for zone in (1, 2, 3)],
    )
    assert (
        rows(predictions.estimate_head_count(spark, data_dir), "estimated_people")
        == [(30.0 + 1 + 2,)] * 3
    )


def test_counts_devices_by_raw_mac_and_visitors_by_normalized_mac(table):
    max_mac = "ff:ff:ff:ff:ff:ff"
    raw_macs = [
        "00:00:00:00:00:00",
        max_mac,
        max_mac.upper(),
        max_mac.replace(":", "-"),
        "",
        "ff",
    ]
    visits = table(
        "visits", make_visit_rows((raw_mac, 1, 0, 60) for raw_mac in raw_macs * 2)
    )
    assert rows(
        heard_people(visits, table("device_labels", [])),
        "device_count",
        "visitor_devices",
    ) == [(6, 2)]


def test_calibrated_head_counts_beat_device_counts_on_held_out_days(spark, sample_dir):
    table_names = "visits", "device_labels", "head_counts"
    visits, labels, head_counts = (
        scan_table(spark, sample_dir, name) for name in table_names
    )
    estimates = calibrate(
        heard_people(visits, labels),
        head_counts.where(head_counts.counted_at < predictions.DEFAULT_CUTOFF),
    )
    daily_sql = (
        "SELECT zone_id, counted_at::DATE AS entry_date, sum(people) FROM head_counts"
    )
    actuals = {
        row[:2]: row[2] or 0
        for row in run_duckdb_query(
            f"{daily_sql} WHERE NOT {BEFORE_CUTOFF_FILTER} GROUP BY ALL", sample_dir
        )
    }
    estimate_rows = rows(
        estimates, "zone_id", "entry_date", "estimated_people", "device_count"
    )
    matched_rows = [row for row in estimate_rows if row[:2] in actuals]
    error, baseline = (
        sum((row[column] - actuals[row[:2]]) ** 2 for row in matched_rows)
        for column in (2, 3)
    )
    assert matched_rows and error <= 0.9 * baseline
