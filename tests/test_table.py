"""Tests that table commits are atomic and retries are idempotent."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tarry.schemas import BIGINT, DATE, STRING, TIME, schema
from tarry.sources.folders import Folder
from tarry.sources.history import History
from tarry.sources.table import Table
from tests.compare import assert_same_rows, rows
from tests.tables import at

SCHEMA = schema(key=BIGINT, value=STRING, day=DATE)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
INITIAL_ROWS = [(1, "a", MONDAY), (2, "b", TUESDAY), (None, "c", None)]


@pytest.fixture
def frame(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture
def reopen(spark, tmp_path, frame):
    def open_table():
        return Table(spark, str(tmp_path / "a table"), SCHEMA, "day")

    open_table().append(frame(*INITIAL_ROWS), "start")
    return open_table


def test_missing_table_reads_as_empty(spark, output_dir):
    result_df = Table(spark, output_dir, SCHEMA, "day").read()
    assert result_df.schema == SCHEMA
    assert rows(result_df) == []


def test_append_with_same_label_is_idempotent(reopen, frame):
    reopen().append(frame((9, "again", MONDAY)), "start")
    assert rows(reopen().read()) == INITIAL_ROWS


def test_read_prunes_date_partitions(reopen):
    pruned_df = reopen().read([MONDAY, None])
    assert rows(pruned_df) == [INITIAL_ROWS[0], INITIAL_ROWS[2]]
    assert len(pruned_df.inputFiles()) == 2


def test_merge_rewrites_only_affected_partitions(reopen, frame):
    reopen().merge(
        frame((1, "new", MONDAY), (3, "added", MONDAY), (None, "null key", None)),
        ["key"],
        "merge",
    )
    table = reopen()
    assert_same_rows(
        rows(table.read(), "value"), [("new",), ("added",), ("null key",), ("b",)]
    )
    assert table.parts() == [(1, TUESDAY), (-2, MONDAY), (-2, None)]
    assert rows(table.read_change("start")) == INITIAL_ROWS


def test_merge_can_delete_all_rows_in_partition(reopen, frame):
    reopen().merge(frame(), ["key"], remove=frame(INITIAL_ROWS[1]))
    assert reopen().dates() == {MONDAY, None}


def test_compaction_merges_fragmented_partition_and_preserves_labels(
    reopen, frame, monkeypatch
):
    monkeypatch.setattr("tarry.sources.table.MAX_PARTS_PER_DATE", 1)
    table, new_row = reopen(), (3, "added", MONDAY)
    table.append(frame(new_row), "more")
    table.compact()
    table.append(frame(new_row), "more")
    assert_same_rows(rows(table.read()), [*INITIAL_ROWS, new_row])
    assert rows(table.read_change("more")) == [new_row]
    assert table.replaced_paths() == [
        table.part_path(1, MONDAY),
        table.part_path(2, MONDAY),
    ]


def test_write_failure_before_commit_marker_leaves_table_unchanged(
    reopen, frame, monkeypatch
):
    def fail_write(*_):
        raise OSError("disk gone")

    with monkeypatch.context() as patched:
        patched.setattr(Folder, "write_text", fail_write)
        with pytest.raises(OSError, match="disk gone"):
            reopen().rewrite(frame((5, "lost", MONDAY)), "rewrite")
    assert rows(reopen().read()) == INITIAL_ROWS

    reopen().rewrite(frame((5, "retried", MONDAY)), "rewrite")
    assert rows(reopen().read()) == [(5, "retried", MONDAY)]


def test_concurrent_writer_fails_instead_of_overwriting(reopen, frame):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append(frame((3, "first", MONDAY)))
    with pytest.raises(FileExistsError, match="already exists"):
        second_writer.append(frame((3, "second", MONDAY)))


def test_rewrite_does_not_delete_existing_files(reopen, frame, tmp_path):
    paths_before = set(Path(tmp_path).rglob("*"))
    reopen().rewrite(frame())
    assert rows(reopen().read()) == []
    assert paths_before < set(Path(tmp_path).rglob("*"))


def test_opening_table_reads_only_commit_markers_since_last_summary(
    reopen, frame, monkeypatch
):
    monkeypatch.setattr("tarry.sources.table.MARKERS_PER_SUMMARY", 3)
    table = reopen()
    new_rows = [(key, "more", MONDAY) for key in range(10, 16)]
    for row in new_rows:
        table.append(frame(row), f"stream#{row[0]}")

    files_read, read_text = [], Folder.read_text
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: files_read.append(name) or read_text(folder, name),
    )
    table = reopen()
    assert files_read == ["commit=6/_commit.json", "commit=7/_commit.json"]
    assert table.labels() == ["start", "stream#15"]
    assert_same_rows(rows(table.read()), [*INITIAL_ROWS, *new_rows])


def test_history_lookup_prunes_hourly_partitions_and_pushes_down_filters(
    spark, output_dir, capsys
):
    def make_timestamps_df(seconds):
        return spark.createDataFrame(
            [(at(second),) for second in seconds], schema(at=TIME)
        )

    history = History(spark, output_dir, schema(at=TIME), "at")
    history.add(make_timestamps_df(range(0, 50 * 3_600, 600)), "start")
    result_df = history.near(make_timestamps_df([0, 24 * 3_600 + 1_800]), 600)
    assert rows(result_df) == [
        (at(second),) for second in (0, 600, 87_600, 88_200, 88_800)
    ]
    assert len(result_df.inputFiles()) == 2
    result_df.explain("formatted")
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual(micros," in capsys.readouterr().out
    )

    hourly_df = make_timestamps_df(range(600, 50 * 3_600, 3_600))
    assert set(rows(hourly_df)) <= set(rows(history.near(hourly_df)))


def test_lookup_in_empty_history_does_not_evaluate_batch(spark, output_dir):
    history = History(spark, output_dir, schema(at=TIME), "at")
    failing_df = spark.range(1).select(
        raise_error("the batch was read").cast(TIME).alias("at")
    )
    result_df = history.near(failing_df, 600)
    assert result_df.dtypes == [("at", "timestamp_ntz")] and rows(result_df) == []
