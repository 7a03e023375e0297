"""Test physical plan properties that matter at scale, such as pushdown, pruning and shuffle counts."""

import re

import pytest

from tarry.operators import frames, overlaps
from tarry.operators.spans import cut_spans
from tarry.plans import loading, presence, reports, sensors, tuning
from tarry.sources.folders import materialize
from tarry.sources.inputs import scan_table
from tarry.streaming import live
from tarry.streaming.runner import StreamJob
from tests.tables import at, make_visit_rows


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, awkward_dir, capsys
):
    plan = get_physical_plan(reports.visits_in_zone(spark, awkward_dir), capsys)
    for pushed_filter in (
        "EqualTo(zone_id,2)",
        "GreaterThanOrEqual(entered_at,",
        "LessThanOrEqual(exited_at,",
    ):
        assert pushed_filter in plan
    assert (
        "struct<entered_at:timestamp_ntz,exited_at:timestamp_ntz,zone_id:bigint>"
        in plan
    )


def test_time_range_filter_prunes_earlier_date_partitions(
    spark, tables, output_dir, capsys
):
    loading.create_visit_store(
        spark,
        tables(visits=make_visit_rows([("aa", 1, 0, 9)]), zones=[(1, "a", 1)]),
        output_dir,
    )
    plan = get_physical_plan(
        reports.visits_per_zone(spark, output_dir, at(0), at(60)), capsys
    )
    assert re.search(r"PartitionFilters: .*entry_date#\d+ >= 2024-01-01", plan)


def test_sessionization_uses_two_shuffles_and_no_python_udfs(
    spark, awkward_dir, capsys
):
    plan = get_physical_plan(presence.close_visits(spark, awkward_dir), capsys)
    assert count_shuffles(plan) == 2
    assert "partial_avg(rssi" in plan
    assert "Python" not in plan and "received_at" not in plan


def test_lines_are_parsed_once_regardless_of_downstream_filters(
    spark, awkward_dir, capsys
):
    plan = get_physical_plan(presence.active_devices(spark, awkward_dir), capsys)
    assert plan.count("split(") == 1
    assert "LessThan(ts," in plan


def test_timeout_sweep_shares_shuffles_across_timeouts(spark, awkward_dir, capsys):
    assert (
        count_shuffles(
            get_physical_plan(tuning.timeout_sweep(spark, awkward_dir), capsys)
        )
        == 3
    )


def test_per_group_limits_apply_before_the_shuffle(spark, awkward_dir, capsys):
    for job in (sensors.cap_recent_probes, presence.preview_sightings):
        assert re.search(
            r"row_number\(\), \d+, Partial",
            get_physical_plan(job(spark, awkward_dir), capsys),
        )


@pytest.mark.parametrize("job", [sensors.buffer_overflow_loss, tuning.presence_funnel])
def test_the_probe_archive_is_scanned_once(spark, awkward_dir, capsys, job):
    assert (
        get_physical_plan(job(spark, awkward_dir), capsys).count("probes.parquet") == 1
    )


def test_typical_flushes_are_ranked_in_one_shuffle(spark, awkward_dir, capsys):
    ranked_df = frames.rank_in_flush(
        scan_table(spark, awkward_dir, "probes"), "probe_id", 31
    )
    assert count_shuffles(get_physical_plan(ranked_df, capsys)) == 1


def test_non_overlapping_visits_are_filtered_before_hourly_bucketing(
    table, monkeypatch
):
    row_counts = []
    monkeypatch.setattr(
        overlaps,
        "cut_spans",
        lambda df, *args: row_counts.append(df.count()) or cut_spans(df, *args),
    )
    sequential_visits = [("aa", zone, 60 * zone, 60 * zone + 60) for zone in range(10)]
    overlaps.zone_overlaps(
        table(
            "visits",
            make_visit_rows(
                [*sequential_visits, ("aa", 20, 70, 80), ("bb", 20, 0, 600)]
            ),
        )
    )
    assert row_counts == [2]


def test_all_four_json_reports_share_one_visits_scan(
    spark, awkward_dir, capsys, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        reports,
        "materialize",
        lambda df: plans.append(get_physical_plan(df, capsys)) or materialize(df),
    )
    monkeypatch.setattr(
        reports,
        "export_once",
        lambda df, *_, **__: plans.append(get_physical_plan(df, capsys)) or df,
    )
    reports.render_report_json(spark, awkward_dir)
    assert "".join(plans).count("visits.parquet") == 1


def test_streaming_micro_batch_is_read_and_parsed_once(
    spark, awkward_dir, capsys, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        StreamJob,
        "run",
        lambda _, stream, *__: plans.append(get_physical_plan(stream, capsys)),
    )
    live.stream_probe_lines_to_stored_visits(spark, awkward_dir)
    assert [plan.count("split(") for plan in plans] == [1]
