"""DuckDB reference queries for :mod:`tarry.plans.upkeep`."""

from tarry.plans.shared_sql import STORED_VISITS, seconds

_ELAPSED = seconds("entered_at", "exited_at")


def _table_rules(
    table: str, key: str, text_column: str, max_length: int
) -> list[tuple[str, str, str, str]]:
    return [
        (table, key, "unique", f"count({key}) - count(DISTINCT {key})"),
        (table, key, "not_null", f"count(*) - count({key})"),
        (table, text_column, "not_null", f"count(*) - count({text_column})"),
        (
            table,
            text_column,
            "max_length",
            f"count(*) FILTER (length({text_column}) > {max_length})",
        ),
    ]


def _foreign_key_rule(
    table: str, key: str, parent_table: str
) -> tuple[str, str, str, str]:
    return (
        table,
        key,
        "foreign_key",
        f"count({key}) FILTER ({key} NOT IN (SELECT {key} FROM {parent_table}))",
    )


AUDIT_CONSTRAINTS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
       count(*) AS rows_checked, {violations} AS violations FROM {table}"""
    for table, column, rule, violations in [
        *_table_rules("animals", "animal_id", "breed", 120),
        *_table_rules("zones", "zone_id", "zone_name", 120),
        *_table_rules("visits", "visit_id", "mac", 45),
        _foreign_key_rule("zones", "animal_id", "animals"),
        _foreign_key_rule("visits", "zone_id", "zones"),
    ]
)

ORPHAN_VISITS = """SELECT visit_id, zone_id, mac, entered_at
FROM visits ANTI JOIN zones USING (zone_id) WHERE zone_id IS NOT NULL"""

CHECK_ZONE_ANIMALS = """SELECT zone_id, animal_id,
       CASE WHEN animal_id IS NULL THEN 'no_animal' WHEN breed IS NULL THEN 'orphan' ELSE 'ok' END AS status,
       breed, (SELECT count(*) FROM visits WHERE visits.zone_id = zones.zone_id) AS visit_count
FROM zones LEFT JOIN animals USING (animal_id)"""

VISIT_QUALITY_AUDIT = "\nUNION ALL\n".join(
    f"SELECT visit_id, '{problem}' AS problem FROM visits WHERE {condition}"
    for problem, condition in {
        "no_zone": "zone_id IS NULL",
        "no_entry": "entered_at IS NULL",
        "no_exit": "exited_at IS NULL",
        "no_dwell": "dwell_seconds IS NULL",
        "exit_before_entry": "exited_at < entered_at",
        "negative_dwell": "dwell_seconds < 0",
        "dwell_mismatch": f"dwell_seconds <> {_ELAPSED}",
        "odd_mac": "NOT regexp_full_match(mac, '([0-9a-f]{2}:){5}[0-9a-f]{2}')",
    }.items()
)

DEDUPE_STORED_VISITS = """SELECT min(visit_id) AS visit_id, mac, entered_at, exited_at, dwell_seconds, zone_id,
       count(*) AS copies
FROM visits GROUP BY ALL"""

RECOMPUTE_STORED_DWELL = f"""SELECT visit_id, dwell_seconds AS old_dwell_seconds, elapsed AS new_dwell_seconds,
       CASE WHEN dwell_seconds IS NULL THEN 'missing'
            WHEN elapsed > dwell_seconds AND (elapsed - dwell_seconds) % 86400 = 0 THEN 'midnight'
            ELSE 'mismatch' END AS cause
FROM (SELECT *, {_ELAPSED} AS elapsed FROM visits)
WHERE elapsed >= 0 AND dwell_seconds IS DISTINCT FROM elapsed"""

STITCH_SPLIT_VISITS = f"""WITH {STORED_VISITS},
reached AS (
    SELECT *, max(exited_at) OVER (PARTITION BY zone_id, mac ORDER BY entered_at, visit_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_exit
    FROM sound),
stays AS (
    SELECT *, sum(CASE WHEN entered_at < latest_exit + INTERVAL 300 SECOND THEN 0 ELSE 1 END)
                  OVER (PARTITION BY zone_id, mac ORDER BY entered_at, visit_id) AS stay_no
    FROM reached)
SELECT zone_id, mac, min(entered_at) AS entered_at, max(exited_at) AS exited_at,
       {seconds("min(entered_at)", "max(exited_at)")} AS stay_seconds, count(*) AS visit_count
FROM stays GROUP BY zone_id, mac, stay_no"""

RENUMBER_VISITS = """SELECT visit_id,
       row_number() OVER (ORDER BY entered_at NULLS FIRST, zone_id NULLS FIRST, mac, visit_id) AS new_visit_id
FROM visits"""
