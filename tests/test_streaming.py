"""Tests for streaming jobs under micro-batching, out-of-order data, restarts and crashes."""

import os
import random
from datetime import timezone

import pytest
from pyspark.sql.functions import spark_partition_id

from tarry import schemas
from tarry.operators.messages import parse_probe_lines
from tarry.operators.sessions import probes_to_visits
from tarry.sources.folders import materialize
from tarry.sources.history import History
from tarry.sources.table import Table
from tarry.streaming import StreamOptions, boards, intake, live, watches
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows, rows, get_reference_sql
from tests.landing import LandingDirectory, crashing_at
from tests.tables import at, make_visit_message

# (job, input feed, an output table that the job writes late in each micro-batch)
JOBS = [
    (live.stream_probe_lines_to_sightings, "probe_lines", "published_lines"),
    (live.stream_sightings_to_visit_messages, "sighting_lines", "published_messages"),
    (live.stream_probe_lines_to_stored_visits, "probe_lines", "visits"),
    (intake.read_probe_stream, "probe_lines", "parsed_probes"),
    (intake.read_sighting_stream, "sighting_lines", "parsed_sightings"),
    (intake.stream_dedupe_probes, "probes", "probe_archive"),
    (intake.stream_on_time_sightings, "probes", "sightings"),
    (boards.stream_live_occupancy, "sighting_lines", "device_counts"),
    (boards.stream_busiest_zones, "probe_lines", "busiest_zones"),
    (boards.stream_daily_zone_summary, "visit_messages", "daily_zone_summary"),
    (watches.stream_long_stay_alerts, "sighting_lines", "long_stay_alerts"),
    (watches.stream_sensor_silences, "probes", "sensor_silences"),
    (watches.stream_zone_handovers, "visit_messages", "visit_ends"),
]

# Per-feed factories that build a row from a device and a time offset in seconds.
ROW_FACTORIES = {
    "probes": lambda device, second: (1, device, -60, at(second), at(second)),
    "probe_lines": lambda device, second: (at(second), f"1 {device} -60"),
    "sighting_lines": lambda device, second: (
        at(second),
        f"((u'1', u'{device}'), -60.0, 3)",
    ),
    "visit_messages": lambda device, second: (
        at(second),
        make_visit_message(device, 1, second, second + 5),
    ),
}


@pytest.fixture
def eager_compaction(monkeypatch):
    monkeypatch.setattr("tarry.sources.table.MAX_PARTS_PER_DATE", 1)
    monkeypatch.setattr("tarry.sources.table.MARKERS_PER_SUMMARY", 2)


@pytest.mark.usefixtures("eager_compaction")
@pytest.mark.parametrize(
    ("job", "feed", "last_table"), JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_matches_reference_sql_despite_reordering_restarts_and_crashes(
    spark, awkward_dir, tmp_path, output_dir, job, feed, last_table
):
    shuffled = generate_edge_case_tables()[feed]
    random.Random(7).shuffle(shuffled)
    landing = LandingDirectory(tmp_path, feed, max_files_per_batch=1)
    landing.land(shuffled[0::3])
    job(spark, awkward_dir, output_dir, landing.options)

    landing.land(shuffled[1::3])
    landing.land(shuffled[2::3])
    for after_commit in (False, True):
        with crashing_at(last_table, after_commit):
            job(spark, awkward_dir, output_dir, landing.finishing)
    assert_matches_sql(
        job(spark, awkward_dir, output_dir, landing.finishing),
        get_reference_sql(job),
        awkward_dir,
    )


@pytest.mark.usefixtures("eager_compaction")
def test_downstream_consumer_reads_exactly_once_despite_crashes_and_compaction(
    spark, tmp_path, output_dir
):
    landing = LandingDirectory(tmp_path, "probes")
    consumer_dir = str(tmp_path / "follower")
    consumer_options = StreamOptions(source=f"{output_dir}/probe_archive")
    for probe_id in (1, 2):
        landing.land([(probe_id, *ROW_FACTORIES["probes"]("aa", probe_id))])
        with crashing_at("probe_archive", after_commit=False):
            intake.stream_dedupe_probes(spark, "", output_dir, landing.options)
        intake.stream_dedupe_probes(spark, "", output_dir, landing.options)
        assert rows(
            intake.stream_on_time_sightings(spark, "", consumer_dir, consumer_options),
            "probe_count",
        ) == [(probe_id,)]
    assert History(
        spark, consumer_options.source, schemas.PROBES, "ts"
    ).replaced_paths()


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (intake.stream_dedupe_probes, "probes"),
        (boards.stream_live_occupancy, "sighting_lines"),
        (boards.stream_busiest_zones, "probe_lines"),
        (watches.stream_long_stay_alerts, "sighting_lines"),
        (watches.stream_zone_handovers, "visit_messages"),
    ],
)
def test_per_batch_io_stays_bounded_as_history_grows(
    spark, tables, tmp_path, output_dir, monkeypatch, job, feed
):
    landing = LandingDirectory(tmp_path, feed, max_files_per_batch=1)
    num_batches = 7
    for batch in range(num_batches):
        events = [(f"d{device}", batch * 1_200 + device) for device in range(20)] + [
            ("straggler", batch // 2 * 1_200)
        ]
        landing.land(
            [(next(landing.ids), *ROW_FACTORIES[feed](*event)) for event in events]
        )

    read_counts = []
    write_counts = []
    original_near = History.near
    original_replace = Table.replace

    def spy_near(history, *args):
        result_df = original_near(history, *args)
        read_counts.append(result_df.count())
        return result_df

    def spy_replace(table, new_df, *args):
        write_counts.append(new_df.count())
        original_replace(table, new_df, *args)

    monkeypatch.setattr(History, "near", spy_near)
    monkeypatch.setattr(Table, "replace", spy_replace)
    job(spark, tables(zones=[(1, "North", None)]), output_dir, landing.options)
    for counts in (read_counts, write_counts):
        calls_per_batch = len(counts) // num_batches
        rows_per_batch = [
            sum(counts[i : i + calls_per_batch])
            for i in range(0, len(counts), calls_per_batch)
        ]
        assert 0 < max(rows_per_batch[3:]) <= 1.25 * max(rows_per_batch[:3])


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (intake.stream_dedupe_probes, "probes"),
        (watches.stream_long_stay_alerts, "sighting_lines"),
    ],
)
def test_large_batch_is_deduplicated_in_bounded_partitions(
    spark, tmp_path, output_dir, monkeypatch, job, feed
):
    landing = LandingDirectory(tmp_path, feed)
    partition_sizes = []
    landing.land(
        [(row_id, *ROW_FACTORIES[feed](f"d{row_id}", 0)) for row_id in range(1_000)] * 2
    )

    def spy_materialize(batch_df, *args, **kwargs):
        partition_sizes.extend(
            size for _, size in batch_df.groupBy(spark_partition_id()).count().collect()
        )
        return materialize(batch_df, *args, **kwargs)

    monkeypatch.setattr("tarry.operators.skew.ROWS_PER_TASK", 100)
    monkeypatch.setattr("tarry.streaming.runner.materialize", spy_materialize)
    job(spark, "", output_dir, landing.options)
    assert sum(partition_sizes) == 1_000 and max(partition_sizes) <= 100


def test_duplicates_with_nulls_are_archived_once_after_empty_first_batch(
    spark, tmp_path, output_dir
):
    landing = LandingDirectory(tmp_path, "probes")
    # Synthetic probes: two that differ only by ID, one with null fields and one with an empty MAC address.
    initial = [
        (1, 1, "aa", -60, at(0), at(1)),
        (2, 1, "aa", -60, at(0), at(1)),
        (3, None, None, None, at(0), at(1)),
    ]
    late = (4, 1, "", None, at(0), at(9_000))
    for batch, expected in [
        ([], []),
        (initial * 2, initial),
        ([*initial, late, late], [*initial, late]),
    ]:
        landing.land(batch)
        assert_same_rows(
            rows(intake.stream_dedupe_probes(spark, "", output_dir, landing.options)),
            expected,
        )


def test_alert_is_emitted_immediately_and_corrected_by_late_data(
    spark, tmp_path, output_dir
):
    landing = LandingDirectory(tmp_path, "sighting_lines")

    def run_alert_job(*seconds):
        landing.land_sightings(*seconds)
        return rows(
            watches.stream_long_stay_alerts(spark, "", output_dir, landing.options),
            "entered_at",
            "alert_at",
        )

    assert run_alert_job(*range(0, 300, 50)) == []
    assert run_alert_job(305) == [(at(0), at(305))]
    assert run_alert_job(*range(400, 2_000, 50)) == [
        (at(0), at(305)),
        (at(400), at(700)),
    ]
    assert run_alert_job(350) == [(at(0), at(305))]
    assert run_alert_job(2_000) == [(at(0), at(305))]
    assert run_alert_job(-55) == [(at(-55), at(250))]


def test_late_probe_shortens_or_removes_sensor_silence(spark, tmp_path, output_dir):
    landing = LandingDirectory(tmp_path, "probes")

    def run_silence_job(*events):
        landing.land(
            [
                (next(landing.ids), zone, None, None, at(second), at(second))
                for zone, second in events
            ]
        )
        return rows(
            watches.stream_sensor_silences(spark, "", output_dir, landing.options)
        )

    assert run_silence_job((1, 0), (1, 2_000), (2, 1_100)) == [
        (1, at(0), at(2_000), 2_000.0),
        (2, at(1_100), None, 900.0),
    ]
    assert run_silence_job((1, 899.5), (2, 1_101)) == [
        (1, at(899.5), at(2_000), 1_100.5)
    ]
    assert run_silence_job((1, 1_500)) == []


def test_text_source_uses_file_modification_time_as_timestamp(
    spark, tmp_path, output_dir
):
    file = tmp_path / "sensor [2]" / "flush.txt"
    file.parent.mkdir()
    file.write_text("2 aa -70\n2 bb -71\n")
    mtime = at(7).replace(tzinfo=timezone.utc).timestamp()
    os.utime(file, (mtime, mtime))
    options = StreamOptions(source=str(file.parent), source_format="text")
    probes_df = intake.read_probe_stream(spark, "", output_dir, options)
    assert rows(probes_df, "mac", "ts") == [("aa", at(7)), ("bb", at(7))]


def test_accepts_streaming_dataframe_as_source(spark, tmp_path, output_dir):
    landing = LandingDirectory(tmp_path, "sighting_lines")
    landing.land_sightings(0, 0.5)
    source_df = spark.readStream.schema(schemas.LINES).parquet(str(landing.folder))
    visits_df = live.stream_sightings_to_visit_messages(
        spark, "", output_dir, StreamOptions(source=source_df)
    )
    assert rows(visits_df) == [(1, "aa", at(0), at(0), 0.0)]


def test_session_operators_support_watermarked_streams(spark, tmp_path, output_dir):
    landing = LandingDirectory(tmp_path, "probe_lines")
    landing.land_bursts("aa", 0, 50, 110, 1_000)
    lines_df = spark.readStream.schema(schemas.LINES).parquet(str(landing.folder))
    probes_df = parse_probe_lines(
        lines_df.withColumn("ts", lines_df.ts.cast("timestamp")).withWatermark(
            "ts", "10 seconds"
        )
    )
    writer = probes_to_visits(probes_df).writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.trigger(availableNow=True).start(output_dir).awaitTermination()
    assert rows(spark.read.parquet(output_dir), "mac", "dwell_seconds") == [
        ("aa", 50.0)
    ]
