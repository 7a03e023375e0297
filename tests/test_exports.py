"""Tests for export job retries and incremental daily summaries."""

from pathlib import Path

import pytest

from tarry.plans import audience, loading, radio, reports, sharing, upkeep
from tests.compare import assert_matches_sql, rows, get_reference_sql
from tests.landing import crashing_at
from tests.tables import at, numbered, make_visit_message, make_visit_rows

SECONDS_PER_DAY = 86_400


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (radio.frames_to_probe_lines, "published"),
        (radio.frames_to_zone_report, "visits"),
        (upkeep.orphan_visits, "orphan_visits"),
        (reports.answer_report_requests, "answers"),
        (reports.render_report_json, "documents"),
    ],
)
def test_job_recovers_from_crashes_before_and_after_commit(
    spark, awkward_dir, output_dir, job, output
):
    for after_commit in (False, True):
        assert not Path(output_dir, output).exists()
        with crashing_at(output, after_commit):
            job(spark, awkward_dir, output_dir)
    assert_matches_sql(
        job(spark, awkward_dir, output_dir), get_reference_sql(job), awkward_dir
    )


def test_single_export_is_never_overwritten(spark, awkward_dir, output_dir):
    sharing.write_probe_lines(spark, awkward_dir, output_dir)
    with pytest.raises(FileExistsError):
        sharing.write_probe_lines(spark, awkward_dir, output_dir)


def test_incremental_audience_update_skips_older_partitions(
    spark, tables, tmp_path, output_dir
):
    messages = numbered(
        [
            (at(0), make_visit_message("c", 1, SECONDS_PER_DAY, SECONDS_PER_DAY)),
            (
                at(0),
                make_visit_message("a", 1, 2 * SECONDS_PER_DAY, 2 * SECONDS_PER_DAY),
            ),
        ]
    )
    existing_visits = make_visit_rows(
        [("a", 1, 0, 0), ("b", 1, SECONDS_PER_DAY, SECONDS_PER_DAY)]
    )
    data_dir = tables(
        visits=existing_visits, zones=[(1, "North", None)], visit_messages=messages
    )
    store_dir = str(tmp_path / "store")
    loading.create_visit_store(spark, data_dir, store_dir)
    assert rows(
        audience.approx_unique_devices(spark, store_dir, output_dir),
        "visit_count",
        "week_devices",
    ) == [(2, 2)]

    loading.load_visit_messages(spark, data_dir, store_dir)
    [first_day_file] = Path(store_dir).glob("visits/*/entry_date=2024-01-01/*.parquet")
    first_day_file.write_text("corrupted on purpose, so that reading it would fail")
    assert rows(
        audience.approx_unique_devices(spark, store_dir, output_dir),
        "visit_count",
        "week_devices",
    ) == [(4, 3)]
