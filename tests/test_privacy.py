"""Test device erasure and visit retention."""

from pathlib import Path

import pytest

from tarry.plans import loading, privacy, reports
from tarry.sources.inputs import scan_table
from tests.compare import rows
from tests.landing import crashing_at
from tests.tables import at, make_capture, mac, numbered

SECONDS_PER_DAY = 86_400
GONE = mac(0xAB)
STAFF = mac(0xCD)
OTHER = mac(0xEF)


@pytest.fixture
def feeds(tables):
    # The malformed lines are synthetic test data.
    lines = [
        f"1 {GONE} -60",
        f"x00:{GONE.upper()}{STAFF}",
        f"1 {OTHER} {GONE[:-1]}",
        None,
    ]
    return tables(
        visits=numbered(
            (device, None, None, None, 1)
            for device in (f" {GONE.replace(':', '-', 2)} ", OTHER)
        ),
        probes=[(1, 1, STAFF, -60, at(0), at(0))] * 2
        + [(2, 1, None, -60, at(0), at(0))],
        probe_lines=numbered((at(0), line) for line in lines),
        visit_messages=numbered(
            [(at(0), f'{{"mac": "{GONE}"'), (at(0), GONE.replace(":", "\\u003a"))]
        ),
        frames=numbered(
            (1, at(0), frame)
            for frame in (
                make_capture(sender=0xAB)[:28],
                make_capture(sender=0xAB)[:27],
                None,
            )
        ),
        device_labels=[
            (STAFF.upper(), "staff"),
            (OTHER, "Staff"),
            (f"{OTHER} ", "staff"),
        ],
    )


def test_erasure_removes_all_mac_variants_and_preserves_other_rows(
    spark, feeds, output_dir
):
    assert rows(privacy.erase_devices(spark, feeds, output_dir, [GONE, "02:00"])) == [
        ("frames", 1, 2, 1),
        ("probe_lines", 2, 2, 2),
        ("probes", 2, 1, 1),
        ("sighting_lines", 0, 0, 0),
        ("visit_messages", 1, 1, 1),
        ("visits", 1, 1, 1),
    ]
    assert (
        rows(scan_table(spark, output_dir, "probe_lines"))
        == rows(scan_table(spark, feeds, "probe_lines"))[2:]
    )


def test_erasure_is_idempotent_and_rejects_stale_output(spark, feeds, output_dir):
    report = rows(privacy.erase_devices(spark, feeds, output_dir, [GONE]))
    files = set(Path(output_dir).rglob("*"))
    assert rows(privacy.erase_devices(spark, feeds, output_dir, [GONE])) == report
    assert set(Path(output_dir).rglob("*")) == files
    with pytest.raises(FileExistsError, match="holds some of these devices"):
        privacy.erase_devices(spark, feeds, output_dir, [OTHER])


def test_expiry_preserves_mean_dwell_across_crashes_and_reruns(
    spark, tables, output_dir
):
    visits = [
        ("a", at(0), at(10), 10.5, 1),
        ("a", None, at(SECONDS_PER_DAY), -86_000.0, 1),
        ("b", at(SECONDS_PER_DAY), at(2 * SECONDS_PER_DAY), 86_400.0, 1),
        ("c", at(3 * SECONDS_PER_DAY), at(0), None, 1),
        ("c", None, None, 1.5, 1),
        ("d", at(0), None, None, None),
    ]
    loading.create_visit_store(
        spark, tables(visits=numbered(visits), zones=[(1, "North", None)]), output_dir
    )
    assert rows(reports.avg_dwell_per_zone(spark, output_dir)) == [("North", 103)]
    with crashing_at("expired_totals", after_commit=True):
        privacy.expire_old_visits(
            spark, output_dir, output_dir, [at(9 * SECONDS_PER_DAY)]
        )
    with crashing_at("visits", after_commit=True):
        privacy.expire_old_visits(
            spark,
            output_dir,
            output_dir,
            [at(SECONDS_PER_DAY), at(2 * SECONDS_PER_DAY)],
        )

    for _ in range(2):
        summary_df = privacy.expire_old_visits(
            spark,
            output_dir,
            output_dir,
            [at(SECONDS_PER_DAY), at(2 * SECONDS_PER_DAY)],
        )
        assert rows(summary_df) == [(1, 3, 2, 2, 2, 103), (None, 0, 0, 1, 1, None)]
    assert rows(scan_table(spark, output_dir, "visits"), "visit_id") == [
        (3,),
        (4,),
        (5,),
    ]
    assert rows(reports.avg_dwell_per_zone(spark, output_dir)) == [("North", 103)]
    assert rows(reports.avg_dwell_in_zone(spark, output_dir, 1)) == [("North", 103)]
    assert "mac" not in spark.read.parquet(f"{output_dir}/expired_totals").columns
