"""Test when the streaming pipeline publishes output and that it never drops late data."""

import random
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from tarry.plans import loading_sql, presence_sql, privacy, reports
from tarry.sources.quarantine import MessageQuarantine
from tarry.sources.store import VisitStore
from tarry.streaming import StreamOptions, live
from tarry.streaming.closing import mark_complete
from tests.awkward import generate_edge_case_tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    rows,
    get_reference_sql,
)
from tests.landing import LandingDirectory, crashing_at
from tests.tables import START, at, make_visit_message

SECONDS_PER_DAY = 86_400
PRE_EPOCH_OFFSET_SECONDS = (datetime(1969, 12, 31, 23, 59, 30) - START).total_seconds()
ZONES = [(1, "North", None)]
LINE_JOBS = [
    (live.stream_probe_lines_to_sightings, "probe_lines", "published_lines"),
    (live.stream_sightings_to_visit_messages, "sighting_lines", "published_messages"),
    (live.stream_probe_lines_to_stored_visits, "probe_lines", "visits"),
]


def published(spark, path):
    return sorted(row.value for row in spark.read.text(str(path)).collect())


@pytest.mark.parametrize(("job", "feed", "output"), LINE_JOBS)
def test_late_lines_correct_the_result_after_a_finish_run(
    spark, awkward_dir, tmp_path, output_dir, job, feed, output
):
    shuffled = generate_edge_case_tables()[feed]
    random.Random(3).shuffle(shuffled)
    landing = LandingDirectory(tmp_path, feed)
    chunk_size = len(shuffled) // 10
    landing.land(shuffled[2 * chunk_size :])
    job(spark, awkward_dir, output_dir, landing.finishing)
    landing.land(shuffled[:chunk_size])
    with crashing_at(output, after_commit=False):
        job(spark, awkward_dir, output_dir, landing.finishing)
    landing.land(shuffled[chunk_size : 2 * chunk_size])
    assert_matches_sql(
        job(spark, awkward_dir, output_dir, landing.finishing),
        get_reference_sql(job),
        awkward_dir,
    )


@pytest.mark.parametrize(("job", "feed"), [job[:2] for job in LINE_JOBS])
def test_default_options_accept_pre_epoch_late_and_new_lines(
    spark, tables, tmp_path, output_dir, job, feed
):
    landing = LandingDirectory(tmp_path, feed)
    data_dir = tables(zones=ZONES)
    landing.folder = Path(data_dir, "all", f"{feed}.parquet")
    landing.folder.mkdir(parents=True)
    (landing.folder.parent / "zones.parquet").symlink_to(
        Path(data_dir, "zones.parquet")
    )
    input_dir = str(landing.folder.parent)
    write_input = (
        landing.land_sightings
        if feed == "sighting_lines"
        else partial(landing.land_bursts, "aa")
    )
    arrivals = [
        (0, SECONDS_PER_DAY),
        (20, PRE_EPOCH_OFFSET_SECONDS, PRE_EPOCH_OFFSET_SECONDS + 40),
        (2 * SECONDS_PER_DAY, 2 * SECONDS_PER_DAY + 10),
    ]
    for seconds, mode in zip(arrivals, ["catch_up", "finish", "finish"]):
        write_input(*seconds)
        result_df = job(spark, input_dir, output_dir, StreamOptions(mode))
    assert assert_matches_sql(result_df, get_reference_sql(job), input_dir) in (3, 7)
    assert not list(
        Path(output_dir).glob("[cw]*_*/batch=*")
    ), "nothing that was out had to be corrected or withdrawn"


def test_visit_job_consumes_sighting_job_output(spark, awkward_dir, tmp_path):
    live.stream_probe_lines_to_sightings(spark, awkward_dir, str(tmp_path / "counted"))
    downstream_options = StreamOptions(source=str(tmp_path / "counted" / "sightings"))
    visits = live.stream_sightings_to_visit_messages(
        spark, "", str(tmp_path / "tracked"), downstream_options
    )
    assert_matches_sql(visits, presence_sql.PROBE_LINES_TO_VISITS, awkward_dir)


def test_pipeline_delivers_exactly_once_across_crashes_and_restarts(
    spark, tables, tmp_path
):
    data_dir = tables(zones=ZONES)
    landing = LandingDirectory(tmp_path, "probe_lines")
    sightings_dir, messages_dir, store_dir = (
        str(tmp_path / name) for name in ("counted", "tracked", "store")
    )
    sighting_options = StreamOptions(source=f"{sightings_dir}/sightings")
    message_options = StreamOptions(
        source=f"{messages_dir}/published_messages", source_format="text"
    )
    stages = [
        (
            live.stream_probe_lines_to_sightings,
            sightings_dir,
            landing.finishing,
            ["sightings", "published_lines"],
        ),
        (
            live.stream_sightings_to_visit_messages,
            messages_dir,
            sighting_options,
            ["published_messages"],
        ),
        (
            live.stream_visit_messages_to_store,
            store_dir,
            message_options,
            ["loaded_messages"],
        ),
    ]
    landing.land_bursts("aa", 0, 20)
    landing.land_bursts("passer-by", 0)
    for job, output, options, crash_points in stages:
        for name in crash_points:
            with crashing_at(name, after_commit=False):
                job(spark, data_dir, output, options)
        job(spark, data_dir, output, options)
    assert len(published(spark, f"{sightings_dir}/published_lines")) == 3
    assert rows(reports.avg_dwell_per_zone(spark, store_dir)) == [("North", 20)]

    landing.land_bursts("bb", SECONDS_PER_DAY, SECONDS_PER_DAY + 40)
    for job, output, options, _ in stages:
        stored_df = job(spark, data_dir, output, options)
    assert rows(stored_df, "message_id", "visit_id", "mac") == [
        (None, 1, "aa"),
        (None, 2, "bb"),
    ]
    assert rows(reports.avg_dwell_per_zone(spark, store_dir)) == [("North", 30)]


def run_streaming_pipeline(spark, data_dir, base_dir, landing):
    sightings_dir, messages_dir, store_dir = (
        str(base_dir / name) for name in ("counted", "tracked", "store")
    )
    live.stream_probe_lines_to_sightings(
        spark, data_dir, sightings_dir, landing.finishing
    )
    published_df = live.stream_sightings_to_visit_messages(
        spark, "", messages_dir, StreamOptions(source=f"{sightings_dir}/sightings")
    )
    message_options = StreamOptions(
        source=f"{messages_dir}/published_messages", source_format="text"
    )
    return published_df, live.stream_visit_messages_to_store(
        spark, data_dir, store_dir, message_options
    )


def test_pipeline_converges_to_batch_result_with_late_data(
    spark, awkward_dir, tmp_path
):
    shuffled = generate_edge_case_tables()["probe_lines"]
    landing = LandingDirectory(tmp_path, "probe_lines")
    random.Random(5).shuffle(shuffled)
    for batch in (shuffled[len(shuffled) // 4 :], shuffled[: len(shuffled) // 4]):
        landing.land(batch)
        published_df, stored_df = run_streaming_pipeline(
            spark, awkward_dir, tmp_path, landing
        )
    assert published(spark, tmp_path / "tracked" / "withdrawn_messages")
    assert_matches_sql(published_df, presence_sql.PROBE_LINES_TO_VISITS, awkward_dir)
    valid_visits_sql = f"""
        SELECT * FROM ({presence_sql.PROBE_LINES_TO_VISITS})
        WHERE zone_id IN (SELECT zone_id FROM zones) AND length(mac) <= 45"""
    assert (
        assert_matches_sql(
            stored_df.select(published_df.columns), valid_visits_sql, awkward_dir
        )
        > 0
    )


def test_corrections_delete_and_restore_a_stored_visit(spark, tables, tmp_path):
    data_dir = tables(zones=ZONES)
    landing = LandingDirectory(tmp_path, "probe_lines")

    def run_and_collect_dwell_times():
        return [
            rows(visits, "dwell_seconds")
            for visits in run_streaming_pipeline(spark, data_dir, tmp_path, landing)
        ]

    landing.land_bursts("aa", 0, 20)
    assert run_and_collect_dwell_times() == [[(20.0,)]] * 2
    landing.land_lines(*[(21, "1 aa -120")] * 3)
    with crashing_at("withdrawals", after_commit=True):
        run_and_collect_dwell_times()
    assert run_and_collect_dwell_times() == [[], []]
    landing.land_lines(*[(22, "1 aa -20")] * 3)
    assert run_and_collect_dwell_times() == [[(20.0,)]] * 2


def test_early_withdrawal_is_deferred_and_removes_one_duplicate(
    spark, tables, tmp_path, output_dir
):
    data_dir = tables(zones=ZONES, visits=[(1, "aa", at(0), at(9), 9.0, 1)])
    options = StreamOptions(
        source=str(tmp_path / "published_messages"), source_format="text"
    )

    def ingest_and_collect_visit_ids(subdir, copies):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "0.txt").write_text(
            f"{make_visit_message('aa', 1, 0, 9)}\n" * copies
        )
        live.stream_visit_messages_to_store(spark, data_dir, output_dir, options)
        return rows(VisitStore(spark, output_dir).visits.read(), "visit_id")

    assert ingest_and_collect_visit_ids("withdrawn_messages", 1) == [(1,)]
    assert ingest_and_collect_visit_ids("published_messages", 2) == [(1,), (3,)]


def test_visits_are_stored_after_allowed_lateness_elapses(
    spark, tables, tmp_path, output_dir
):
    data_dir = tables(zones=ZONES)
    landing = LandingDirectory(tmp_path, "probe_lines", lateness_seconds=30)

    def run_and_collect_visits():
        live.stream_probe_lines_to_stored_visits(
            spark, data_dir, output_dir, landing.options
        )
        return rows(
            VisitStore(spark, output_dir).visits.read(),
            "visit_id",
            "mac",
            "dwell_seconds",
        )

    landing.land_bursts("aa", 0)
    landing.land_lines(
        (21, "1 aa -60"), (22, "1 aa -60"), *[(0, "9 lost -60"), (10, "9 lost -60")] * 3
    )
    assert run_and_collect_visits() == []

    landing.land_lines((23, "1 aa -60"))
    landing.land_bursts("bb", 200, 210)
    assert run_and_collect_visits() == [(1, "aa", 20.0)]

    mark_complete(spark, output_dir, through=at(280))
    assert run_and_collect_visits() == [(1, "aa", 20.0), (2, "bb", 10.0)]
    assert rows(
        VisitStore(spark, output_dir).unknown_zone_visits.read(), "zone_id", "mac"
    ) == [(9, "lost")]

    # Late low-RSSI probes pull two sightings below the threshold, invalidating their visits.
    landing.land_lines(*[(24, "1 aa -120"), (1, "9 lost -120")] * 3)
    assert run_and_collect_visits() == [(2, "bb", 10.0)]
    assert rows(VisitStore(spark, output_dir).unknown_zone_visits.read()) == []


def test_every_line_is_counted_or_rejected_without_republishing_sightings(
    spark, tmp_path, output_dir, capsys
):
    landing = LandingDirectory(tmp_path, "probe_lines", lateness_seconds=20)

    def run_and_collect_counts(options):
        return rows(
            live.stream_probe_lines_to_sightings(spark, "", output_dir, options),
            "seen_at",
            "probe_count",
        )

    landing.land_lines((1, "1 aa -60"), (5, "not a probe"))
    assert run_and_collect_counts(landing.options) == []
    assert not list(Path(output_dir).glob("published_lines/*"))

    landing.land_lines((2, "1 aa -61"), (40, "1 aa -40"))
    assert run_and_collect_counts(landing.options) == [(at(10), 2)]
    assert "((u'1', u'aa'), -60.5, 2)" in capsys.readouterr().err

    landing.land_lines((3, "1 aa -62"), (19.9, "1 aa -19"), (20, "1 aa -20"))
    assert run_and_collect_counts(landing.finishing) == [
        (at(10), 3),
        (at(20), 1),
        (at(30), 1),
        (at(50), 1),
    ]
    aggregates = ["-19.0, 1", "-20.0, 1", "-40.0, 1", "-60.5, 2"]
    assert published(spark, f"{output_dir}/published_lines") == [
        f"((u'1', u'aa'), {aggregate})" for aggregate in aggregates
    ]
    assert rows(
        spark.read.parquet(f"{output_dir}/corrected_sightings"), "seen_at", "mean_rssi"
    ) == [(at(10), -61.0)]
    assert rows(
        spark.read.parquet(f"{output_dir}/rejected_lines"), "value", "reason"
    ) == [("not a probe", "bad_zone")]


def test_backlog_is_published_incrementally_without_dropping_late_lines(
    spark, tmp_path, output_dir
):
    landing = LandingDirectory(
        tmp_path, "probe_lines", max_bytes_per_batch=1, lateness_seconds=0
    )
    for seconds in ([0], [1_000], [2_000], [3_000, 1], [4_000], [9_000]):
        landing.land_bursts("aa", *seconds)
    sightings = live.stream_probe_lines_to_sightings(
        spark, "", output_dir, landing.finishing
    )
    assert rows(sightings, "seen_at", "probe_count")[:2] == [
        (at(10), 6),
        (at(1_010), 3),
    ]
    assert len(list(Path(output_dir, "published_lines").iterdir())) > 1


def test_late_line_merging_two_visits_withdraws_both(spark, tmp_path, output_dir):
    landing = LandingDirectory(tmp_path, "sighting_lines", lateness_seconds=0)

    def ingest_and_collect_dwell_times(*seconds):
        landing.land_sightings(*seconds)
        return rows(
            live.stream_sightings_to_visit_messages(
                spark, "", output_dir, landing.options
            ),
            "dwell_seconds",
        )

    assert ingest_and_collect_dwell_times(*range(0, 501, 50), 600, 610.9) == [(500.0,)]
    assert ingest_and_collect_dwell_times(670) == [(10.0,), (500.0,)]
    assert ingest_and_collect_dwell_times(550, 605) == [(610.0,)]
    assert ingest_and_collect_dwell_times(100) == [(610.0,)]
    assert [
        len(published(spark, f"{output_dir}/{name}_messages"))
        for name in ("published", "withdrawn")
    ] == [3, 2]


def test_streaming_message_ingestion_matches_batch_load(
    spark, awkward_dir, tmp_path, output_dir
):
    messages = generate_edge_case_tables()["visit_messages"]
    landing = LandingDirectory(tmp_path, "visit_messages", max_files_per_batch=1)
    for batch in (messages[0::2] + messages[:9], messages[1::2]):
        landing.land(batch)
    with crashing_at("loaded_messages", after_commit=True):
        live.stream_visit_messages_to_store(
            spark, awkward_dir, output_dir, landing.finishing
        )
    appended = rows(
        live.stream_visit_messages_to_store(
            spark, awkward_dir, output_dir, landing.finishing
        )
    )

    [(last_id,)] = run_duckdb_query("SELECT max(visit_id) FROM visits", awkward_dir)
    expected = [
        row
        for row in run_duckdb_query(loading_sql.LOAD_VISIT_MESSAGES, awkward_dir)
        if row[0] > last_id
    ]
    assert_same_rows([row[2:] for row in appended], [row[1:-1] for row in expected])
    assert {row[1] for row in appended} == {row[0] for row in expected}
    quarantined = rows(
        MessageQuarantine(spark, output_dir).read(), "message_id", "body"
    )
    assert sorted(row[0] for row in [*appended, *quarantined]) == sorted(
        row[0] for row in messages
    )
    assert set(quarantined) <= {(message_id, body) for message_id, _, body in messages}


def test_redelivered_message_is_deduplicated_after_its_visit_expires(
    spark, tables, tmp_path, output_dir
):
    data_dir = tables(zones=ZONES)
    landing = LandingDirectory(tmp_path, "visit_messages")
    body = make_visit_message("aa", 1, 0, 9)
    landing.land([(1, at(9), body)])
    live.stream_visit_messages_to_store(spark, data_dir, output_dir, landing.finishing)
    privacy.expire_old_visits(spark, output_dir, output_dir, [at(SECONDS_PER_DAY)])
    landing.land([(1, at(99), body), (2, at(99), body)])
    stored_df = live.stream_visit_messages_to_store(
        spark, data_dir, output_dir, landing.finishing
    )
    assert rows(stored_df, "message_id") == [(2,)]
