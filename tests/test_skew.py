"""Tests that force the skew-handling code paths on small tables and check that results are unchanged."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from tarry.operators import frames, grids, journeys, overlaps
from tarry.operators.companions import CompanionRules, find_companion_groups
from tarry.operators.ids import assign_ids
from tarry.operators.skew import distinct_rows, detect_hot_keys
from tarry.plans import (
    footfall,
    footfall_sql,
    movement,
    movement_sql,
    sensors,
    sensors_sql,
)
from tarry.session import fallback_settings
from tarry.sources.inputs import scan_table
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.tables import at, mac, numbered, make_visit_rows


def test_detects_hot_keys_only_in_skewed_data(spark):
    uniform_df = spark.range(3_000).select(col("id").alias("key"))
    assert detect_hot_keys(uniform_df, ["key"], max_rows=100) is None
    skewed_df = uniform_df.withColumn("key", greatest("key", lit(1_000)))
    assert (
        skewed_df.where(detect_hot_keys(skewed_df, ["key"], max_rows=100)).count()
        == 1_001
    )


@pytest.mark.parametrize("max_rows", [100, 10_000])
def test_distinct_rows_deduplicates_hot_keys_and_preserves_nulls(spark, max_rows):
    key = greatest(col("id") % 1_500, lit(1_000))
    duplicates_df = spark.range(3_000).select(
        key.alias("key"), when(key % 2 == 1, "odd").alias("kind")
    )
    expected = [
        (number, "odd" if number % 2 else None) for number in range(1_000, 1_500)
    ]
    assert_same_rows(rows(distinct_rows(duplicates_df, max_rows)), expected)
    assert distinct_rows(duplicates_df.limit(0), max_rows).isEmpty()


@pytest.mark.parametrize("max_rows", [0, 100, 10_000])
def test_buffer_overflow_loss_is_independent_of_skew_threshold(
    spark, tables, monkeypatch, max_rows
):
    monkeypatch.setattr(frames, "MAX_GROUP_ROWS", max_rows)
    # Synthetic probes, each included twice: two full buffers with tied timestamps, a small flush, and nulls.
    large_flush = [(1, mac(device), -60, at(device % 2), at(9)) for device in range(90)]
    medium_flush = [(2, mac(device), -60, at(0), at(9)) for device in range(16)]
    small_flush = [(1, mac(0), -60, at(3), at(9)), (1, "", -60, at(3), at(9))]
    with_nulls = [
        (None, "aa", -60, at(2), at(9)),
        (1, None, -60, at(2), at(9)),
        (1, "aa", None, at(2), at(9)),
    ]
    data_dir = tables(
        probes=numbered(large_flush + medium_flush + small_flush + with_nulls) * 2
    )
    losses_df = sensors.buffer_overflow_loss(spark, data_dir)
    assert (
        assert_matches_sql(losses_df, sensors_sql.BUFFER_OVERFLOW_LOSS, data_dir) == 2
    )
    assert sensors.buffer_overflow_loss(spark, tables()).isEmpty()


def test_oversized_flush_is_ranked_across_multiple_partitions(
    spark, table, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_GROUP_ROWS", 100)
    skewed_df = table("probes", numbered([(1, "aa", -60, at(0), at(0))] * 20_000))
    with fallback_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = frames.rank_in_flush(skewed_df, "probe_id", 2)
        partition_sizes = Counter(
            partition
            for partition, _ in ranked_df.select(
                spark_partition_id(), "recency"
            ).collect()
        )
    assert partition_sizes.total() == 20_000 and max(partition_sizes.values()) < 10_000
    assert rows(ranked_df.dropna(), "recency", "probe_id") == [(1, 20_000), (2, 19_999)]


@pytest.mark.parametrize("max_rows", [0, 4, 10_000])
def test_zone_overlaps_are_independent_of_skew_threshold(table, monkeypatch, max_rows):
    monkeypatch.setattr(overlaps, "MAX_GROUP_ROWS", max_rows)
    # Synthetic visits. The long one also overlaps a non-consecutive visit, and shares only an endpoint with the last.
    nested = [
        ("aa", *stay)
        for stay in [
            (1, 0, 9_000),
            (2, 10, 20),
            (2, 30, 30),
            (3, 3_590, 3_610),
            (2, 9_000, 9_009),
        ]
    ]
    null_mac = [(None, 4, 0, 10), (None, 5, 5, 20)]
    duplicates = make_visit_rows([("", 1, 0, 5), ("", 2, 0, 7)]) * 2
    invalid = numbered(
        [
            ("", at(0), at(9), 9.0, None),
            ("", None, at(9), None, 3),
            ("", at(9), at(0), -9.0, 3),
        ]
    )
    overlaps_df = overlaps.zone_overlaps(
        table("visits", make_visit_rows(nested + null_mac) + duplicates + invalid)
    )
    assert rows(overlaps_df) == [
        (1, 2, 5, 2, 10.0 + 4 * 5),
        (1, 3, 1, 1, 20.0),
        (4, 5, 1, 0, 5.0),
    ]
    assert overlaps.zone_overlaps(table("visits", [])).isEmpty()


def test_duplicate_visits_with_tied_timestamps_are_split_into_bounded_slices(table):
    duplicates = [
        (visit_id << 14, *row)
        for visit_id, *row in make_visit_rows([("", 1, 0, 60)] * 200)
    ]
    sliced = journeys.order_journeys(table("visits", duplicates), max_rows=10)
    assert (
        sliced.rows.groupBy(sliced.partition).count().agg(F.max("count")).first()[0]
        <= 10
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (movement.device_journeys, movement_sql.DEVICE_JOURNEYS),
        (movement.zone_transitions, movement_sql.ZONE_TRANSITIONS),
        (movement.top_routes, movement_sql.TOP_ROUTES),
    ],
    ids=["journeys", "transitions", "routes"],
)
def test_sliced_journeys_match_reference_sql(
    spark, awkward_dir, monkeypatch, job, statement
):
    sliced = journeys.order_journeys(
        scan_table(spark, awkward_dir, "visits"), max_rows=2
    )
    assert sliced.sliced
    monkeypatch.setattr(journeys, "order_journeys", lambda _: sliced)
    assert_matches_sql(job(spark, awkward_dir), statement, awkward_dir)


@pytest.mark.parametrize("crowd_size", [0, 6])
def test_companion_groups_in_crowds_match_all_pairs_reference(
    spark, tables, crowd_size
):
    rng = random.Random(3)

    def make_stay(device, zone, second, jitter):
        return (
            mac(device),
            zone,
            second + rng.randrange(jitter),
            second + 300 + rng.randrange(jitter),
        )

    dense_crowd = [
        make_stay(device, zone, zone * 1_000, 12)
        for device in range(120)
        for zone in (1, 2)
    ]
    medium_crowd = [make_stay(device, 3, 3_000, 40) for device in range(30)]
    sparse_crowd = [make_stay(device, 4, 4_000, 250) for device in range(25, 120)]
    shared_mac = [
        make_stay(999, zone, zone * 1_000, 200) for zone in (1, 2, 4) for _ in range(40)
    ]
    data_dir = tables(
        visits=make_visit_rows(dense_crowd + medium_crowd + sparse_crowd + shared_mac)
    )
    groups_df = find_companion_groups(
        scan_table(spark, data_dir, "visits"), CompanionRules(crowd_size=crowd_size)
    )
    assert (
        30 < assert_matches_sql(groups_df, movement_sql.VISITOR_GROUPS, data_dir) < 120
    )


def test_ids_are_contiguous_when_hot_key_spans_range_partitions(spark):
    unsorted_df = spark.range(1_000).select(
        lit("same").alias("hot"), (col("id") * 7 % 1_000).alias("rank")
    )
    with fallback_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with_ids_df = assign_ids(unsorted_df, "new_id", ["hot", "rank"], after=2**40)
    assert rows(with_ids_df, "rank", "new_id") == [
        (rank, 2**40 + rank + 1) for rank in range(1_000)
    ]


def test_zone_grids_are_complete_when_zones_span_multiple_blocks(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(grids, "ZONES_PER_BLOCK", 3)
    assert_matches_sql(
        footfall.weekly_zone_trend(spark, awkward_dir),
        footfall_sql.WEEKLY_ZONE_TREND,
        awkward_dir,
    )
