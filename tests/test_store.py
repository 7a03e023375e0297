"""Tests for creating, loading and repairing the visit store, including idempotency."""

import pytest

from tarry import schemas
from tarry.operators.integrity import check_constraints, check_zone_animals
from tarry.plans import loading, reports, sharing, upkeep
from tarry.sources.inputs import scan_table
from tarry.sources.quarantine import MessageQuarantine
from tarry.sources.store import VisitStore
from tests.compare import assert_same_rows, rows
from tests.landing import crashing_at
from tests.tables import at, numbered, make_visit_message, make_visit_rows

SECONDS_PER_DAY = 86_400
ZONES = [(1, "North", 1), (2, "South", 7), (3, "West", None)]
ANIMALS = [(1, "Falcon")]
STORED_VISITS = [(40, "aa", at(0), at(30), 30.0, 1), (7, "bb", None, None, None, None)]


def test_recreating_store_preserves_existing_rows(spark, tables, output_dir):
    initial_df = loading.create_visit_store(
        spark,
        tables(visits=STORED_VISITS, zones=ZONES, animals=ANIMALS),
        output_dir,
        "park",
    )
    expected = rows(initial_df)
    other_dir = tables(
        visits=make_visit_rows([("cc", 2, 0, 5)]),
        zones=ZONES[:1],
        animals=[(2, "Otter")],
    )
    assert (
        rows(loading.create_visit_store(spark, other_dir, output_dir, "park"))
        == expected
    )
    assert rows(spark.table("park.visits"), *schemas.VISITS.names) == STORED_VISITS


def test_create_tables_rejects_database_owned_by_another_store(spark, tmp_path):
    VisitStore(spark, str(tmp_path / "first park's store")).create_tables("taken")
    with pytest.raises(ValueError, match="exists already"):
        VisitStore(spark, str(tmp_path / "second")).create_tables("taken")


def test_reports_reflect_store_updates_via_path_and_catalog(spark, tables, output_dir):
    data_dir = tables(
        visits=[(1, "aa", at(0), at(30), 30.0 - SECONDS_PER_DAY, 1), STORED_VISITS[1]],
        zones=ZONES,
    )
    loading.create_visit_store(spark, data_dir, output_dir, "mended")
    assert rows(reports.avg_dwell_per_zone(spark, "catalog:mended")) == [
        ("North", 30 - SECONDS_PER_DAY)
    ]

    upkeep.recompute_stored_dwell(spark, output_dir, output_dir)
    upkeep.dedupe_stored_visits(spark, output_dir, output_dir)
    VisitStore(spark, output_dir).create_tables("mended")
    for source in (output_dir, "catalog:mended"):
        assert rows(reports.avg_dwell_per_zone(spark, source)) == [("North", 30)]
        assert scan_table(spark, source, "visits").count() == 2


def test_load_retried_with_new_messages_appends_each_exactly_once(
    spark, tables, output_dir, monkeypatch
):
    bodies = [
        *(make_visit_message(device, 1, 50, 60) for device in ("zz", "aa", "zz")),
        "{",
        make_visit_message("aa", 9, 0, 1),
    ]

    def load(messages):
        data_dir = tables(
            visits=STORED_VISITS,
            zones=ZONES,
            visit_messages=numbered((at(0), body) for body in messages),
        )
        return rows(
            loading.load_visit_messages(spark, data_dir, output_dir), "visit_id", "mac"
        )

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(VisitStore, "append_visits", raise_interrupt)
        load(bodies)
    expected = [(7, "bb"), (40, "aa"), (41, "aa"), (42, "zz"), (43, "zz")]
    assert load(bodies) == expected
    assert load(bodies) == expected
    assert load([*bodies, make_visit_message("new", None, -SECONDS_PER_DAY, 0)]) == [
        *expected,
        (44, "new"),
    ]
    quarantined = rows(
        MessageQuarantine(spark, output_dir).read(), "message_id", "body", "reason"
    )
    assert quarantined == [(4, "{", "malformed"), (5, bodies[4], "unknown_zone")]


def test_load_retried_after_crash_does_not_undo_deduplication(
    spark, tables, output_dir
):
    data_dir = tables(
        zones=ZONES,
        visit_messages=numbered([(at(0), make_visit_message("aa", 1, 0, 9))] * 2),
    )
    with crashing_at("loaded_messages", after_commit=False):
        loading.load_visit_messages(spark, data_dir, output_dir)
    assert rows(
        upkeep.dedupe_stored_visits(spark, output_dir, output_dir), "visit_id", "copies"
    ) == [(1, 2)]
    for _ in range(2):
        assert rows(
            loading.load_visit_messages(spark, data_dir, output_dir), "visit_id"
        ) == [(1,)]


def test_backfill_starts_ids_at_one_and_quarantines_unknown_zones_once(
    spark, tables, output_dir
):
    probes = numbered(
        (zone, "aa", -60, at(second), at(second))
        for zone in (2, 9, 1)
        for second in range(20)
    )
    data_dir = tables(probes=probes, zones=ZONES)
    for _ in range(2):
        appended_df = loading.backfill_visits_from_probes(spark, data_dir, output_dir)
        assert rows(appended_df, "visit_id", "zone_id") == [(1, 1), (2, 2)]
    assert rows(
        VisitStore(spark, output_dir).unknown_zone_visits.read(), "zone_id"
    ) == [(9,)]


def test_upsert_is_idempotent_and_ignores_stale_messages(spark, tables, output_dir):
    def upsert(*messages):
        data_dir = tables(visits=STORED_VISITS, zones=ZONES, visit_messages=messages)
        upserted_df = loading.upsert_visit_messages(spark, data_dir, output_dir)
        return rows(upserted_df, "mac", "exited_at", "action"), sorted(
            upserted_df.inputFiles()
        )

    messages = [
        (5, at(100), make_visit_message("aa", 1, 0, 90)),
        (6, at(99), make_visit_message("aa", 1, 0, 60)),
        (7, at(0), make_visit_message("cc", 2, 0, 9)),
    ]
    first_result = upsert(*messages)
    assert first_result[0] == [("aa", at(90), "updated"), ("cc", at(9), "inserted")]
    assert upsert(*messages) == first_result
    assert upsert((8, at(50), make_visit_message("aa", 1, 0, 45))) == first_result
    assert rows(
        spark.read.parquet(f"{output_dir}/visits_without_identity"), "visit_id"
    ) == [(7,)]


def test_dwell_repair_is_idempotent_and_leaves_other_rows_unchanged(
    spark, tables, output_dir
):
    unchanged = [
        (2, "aa", at(5), at(9), 4.0, 1),
        (3, "aa", at(SECONDS_PER_DAY), at(0), 1.0, 1),
        STORED_VISITS[1],
    ]
    data_dir = tables(
        visits=[(1, "aa", at(0), at(20), 20.0 - SECONDS_PER_DAY, None), *unchanged]
    )
    assert rows(upkeep.recompute_stored_dwell(spark, data_dir, output_dir)) == [
        (1, 20.0 - SECONDS_PER_DAY, 20.0, "midnight")
    ]
    assert rows(upkeep.recompute_stored_dwell(spark, data_dir, output_dir)) == []

    visits_table = VisitStore(spark, output_dir).visits
    assert_same_rows(
        rows(visits_table.read(), *schemas.VISITS.names),
        [(1, "aa", at(0), at(20), 20.0, None), *unchanged],
    )
    assert [
        day for commit_number, day in visits_table.parts() if commit_number != 1
    ] == [at(0).date()]


def test_deduplication_is_idempotent(spark, tables, output_dir):
    data_dir = tables(
        visits=[*STORED_VISITS, (41, *STORED_VISITS[0][1:]), (3, *STORED_VISITS[1][1:])]
    )
    assert rows(
        upkeep.dedupe_stored_visits(spark, data_dir, output_dir), "visit_id", "copies"
    ) == [(3, 2), (40, 2)]
    assert rows(
        upkeep.dedupe_stored_visits(spark, output_dir, output_dir), "visit_id", "copies"
    ) == [(3, 1), (40, 1)]


def test_union_of_accepted_and_orphan_visits_equals_input(
    spark, awkward_dir, output_dir
):
    upkeep.orphan_visits(spark, awkward_dir, output_dir)
    output_df = spark.read.parquet(
        f"{output_dir}/accepted_visits", f"{output_dir}/orphan_visits"
    )
    assert rows(output_df) == rows(scan_table(spark, awkward_dir, "visits"))


def test_zone_animal_foreign_key_allows_null_and_rejects_unknown_ids(table):
    accepted_df, orphans_df = check_zone_animals(
        table("zones", ZONES), table("animals", ANIMALS)
    )
    assert (rows(accepted_df, "zone_id"), rows(orphans_df, "zone_id")) == (
        [(1,), (3,)],
        [(2,)],
    )


def test_check_constraints_reports_violations(table):
    zones_df = table(
        "zones", [(1, "a", 1), (1, None, 5), (1, "é" * 120, None), (None, "x" * 121, 1)]
    )
    audit_df = check_constraints(
        {"zones": zones_df, "animals": table("animals", ANIMALS * 2)}, "zones"
    )
    assert rows(audit_df, "column_name", "rule", "rows_checked", "violations") == [
        ("animal_id", "foreign_key", 4, 1),
        ("zone_id", "not_null", 4, 1),
        ("zone_id", "unique", 4, 2),
        ("zone_name", "max_length", 4, 1),
        ("zone_name", "not_null", 4, 1),
    ]


def test_pseudonymized_device_tokens_rotate_daily(spark, tables, output_dir):
    data_dir = tables(
        visits=make_visit_rows(
            [
                ("aa", 1, 0, 5),
                ("aa", 2, 60, 65),
                ("aa", 1, SECONDS_PER_DAY, SECONDS_PER_DAY + 5),
            ]
        )
    )
    # Dummy secret used only for this test.
    sharing.pseudonymize_visits(spark, data_dir, output_dir, secret="not-a-real-secret")
    shared_df = spark.read.parquet(f"{output_dir}/shared_visits")
    first_token, second_token, next_day_token = (
        token for _, token in rows(shared_df, "visit_id", "device_token")
    )
    assert first_token == second_token != next_day_token
    assert "mac" not in shared_df.columns
