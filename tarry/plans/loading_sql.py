"""DuckDB SQL equivalents of the plans in :mod:`tarry.plans.loading`."""

from tarry.plans.shared_sql import ARCHIVE_VISITS, PARSED_MESSAGES

_STORED_COLUMNS = {
    "animals": ["animal_id", "breed"],
    "zones": ["zone_id", "zone_name", "animal_id"],
    "visits": [
        "visit_id",
        "mac",
        "entered_at",
        "exited_at",
        "dwell_seconds",
        "zone_id",
    ],
}

CREATE_VISIT_STORE = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
       CASE typeof(min({column})) WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(typeof(min({column}))) END AS data_type,
       count(*) AS row_count, count(*) - count({column}) AS null_count
FROM {table}"""
    for table, columns in _STORED_COLUMNS.items()
    for position, column in enumerate(columns, start=1)
)

_MAX_VISIT_ID = "(SELECT coalesce(max(visit_id), 0) FROM visits)"

LOAD_VISIT_MESSAGES = f"""WITH {PARSED_MESSAGES}
SELECT *, entered_at::DATE AS entry_date FROM (
    SELECT visit_id, mac, entered_at, exited_at, dwell_seconds, zone_id FROM visits
    UNION ALL
    SELECT {_MAX_VISIT_ID} + row_number() OVER (ORDER BY entered_at NULLS FIRST, zone_id NULLS FIRST, mac, message_id),
           mac, entered_at, exited_at, dwell_seconds, zone_id
    FROM accepted)"""

_SAME_VALUES = " AND ".join(
    f"other.{column} IS NOT DISTINCT FROM posted.{column}"
    for column in ("zone_id", "mac", "entered_at", "exited_at", "dwell_seconds")
)

TRIAGE_VISIT_MESSAGES = f"""WITH {PARSED_MESSAGES}
SELECT message_id, CASE
    WHEN mac IS NULL THEN 'malformed'
    WHEN length(mac) > 45 THEN 'mac_too_long'
    WHEN zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones) THEN 'unknown_zone'
    WHEN EXISTS (FROM visits other WHERE {_SAME_VALUES}) THEN 'already_stored'
    WHEN EXISTS (FROM posted other WHERE {_SAME_VALUES} AND other.message_id < posted.message_id) THEN 'repeat'
    ELSE 'new' END AS status
FROM visit_messages LEFT JOIN posted USING (message_id)"""

BACKFILL_VISITS_FROM_PROBES = f"""WITH {ARCHIVE_VISITS}
SELECT {_MAX_VISIT_ID} + row_number() OVER (ORDER BY entered_at, zone_id, mac) AS visit_id, *
FROM built SEMI JOIN zones USING (zone_id)"""

UPSERT_VISIT_MESSAGES = f"""WITH {PARSED_MESSAGES},
held AS (
    SELECT * FROM visits WHERE zone_id IS NOT NULL AND entered_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id, mac, entered_at ORDER BY visit_id DESC) = 1),
sent AS (
    SELECT * FROM accepted WHERE zone_id IS NOT NULL AND entered_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY zone_id, mac, entered_at ORDER BY received_at DESC, message_id DESC) = 1)
SELECT zone_id, mac, entered_at,
       if(message_id IS NULL, held.exited_at, sent.exited_at) AS exited_at,
       if(message_id IS NULL, held.dwell_seconds, sent.dwell_seconds) AS dwell_seconds,
       CASE WHEN visit_id IS NULL THEN 'inserted' WHEN message_id IS NULL THEN 'unchanged'
            WHEN held.exited_at IS DISTINCT FROM sent.exited_at
              OR held.dwell_seconds IS DISTINCT FROM sent.dwell_seconds THEN 'updated'
            ELSE 'unchanged' END AS action
FROM held FULL JOIN sent USING (zone_id, mac, entered_at)"""
