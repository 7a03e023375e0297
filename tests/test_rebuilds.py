"""Test the incremental daily job and the repair job for late-arriving probes."""

from datetime import date, datetime

import pytest

from tarry.plans import presence, rebuilds
from tarry.schemas import VISIT_VALUE_COLUMNS
from tarry.sources.table import Table
from tests.compare import rows
from tests.tables import at, numbered

MIDNIGHT = datetime(2024, 1, 2)
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def heard(device, start, end):
    """Build one probe row per second, producing sightings from ``start`` to ``end`` seconds after midnight."""
    return [
        (1, device, -60, at(second, MIDNIGHT), at(second, MIDNIGHT))
        for second in range(start - 10, end)
    ]


def test_visit_is_emitted_by_first_run_after_session_timeout(spark, tables):
    data_dir = tables(
        probes=numbered(heard("closed", -90, -60) + heard("open", -90, -50))
    )
    visits = rebuilds.incremental_daily_visits(spark, data_dir)
    assert rows(visits, "mac", "run_date") == [("closed", FIRST), ("open", SECOND)]


def test_open_sessions_carry_over_and_rerun_overwrites_only_its_run_date(
    spark, tables, output_dir
):
    probes = heard("early", -500, -400) + heard("across", 0, 10)

    def run_daily_job(run_date, probe_rows):
        visits = rebuilds.incremental_daily_visits(
            spark, tables(probes=numbered(probe_rows)), output_dir, run_date
        )
        return rows(visits, "mac", "dwell_seconds", "run_date")

    early_visit = ("early", 100.0, FIRST)
    carried_over_visit = ("across", 10.0, SECOND)
    assert run_daily_job(FIRST, probes) == [early_visit]
    assert run_daily_job(SECOND, probes) == [carried_over_visit, early_visit]
    updated_probes = probes + heard("ignored", -900, -800) + heard("new", 100, 120)
    assert run_daily_job(SECOND, updated_probes) == [
        carried_over_visit,
        early_visit,
        ("new", 20.0, SECOND),
    ]


def test_skipping_a_day_with_open_sessions_raises(spark, tables, output_dir):
    data_dir = tables(probes=numbered(heard("open", -30, -10)))
    rebuilds.incremental_daily_visits(spark, data_dir, output_dir, FIRST)
    with pytest.raises(ValueError, match=f"Run {SECOND} before"):
        rebuilds.incremental_daily_visits(spark, data_dir, output_dir, date(2024, 1, 3))


def test_repair_matches_full_rebuild_and_is_idempotent(spark, awkward_dir, output_dir):
    changes = rebuilds.repair_visits_for_late_probes(spark, awkward_dir, output_dir)
    assert set(rows(changes, "action")) == {("insert",), ("update",), ("delete",)}
    assert (
        rows(rebuilds.repair_visits_for_late_probes(spark, awkward_dir, output_dir))
        == []
    )

    repaired_df = Table(
        spark, f"{output_dir}/live_visits", rebuilds.LIVE_VISITS, "entry_date"
    ).read()
    assert rows(repaired_df, *VISIT_VALUE_COLUMNS) == rows(
        presence.close_visits(spark, awkward_dir)
    )
