"""DuckDB reference queries for :mod:`tarry.plans.sharing`."""

from tarry.plans.shared_sql import (
    ARCHIVE_SIGHTINGS,
    COMPLETE_PROBES,
    IN_DEFAULT_PERIOD,
    PARSED_MESSAGES,
)

EXPORT_PERIOD_VISITS = f"""SELECT visits.*, zone_name, breed
FROM visits JOIN zones USING (zone_id) LEFT JOIN animals USING (animal_id) WHERE {IN_DEFAULT_PERIOD}"""

LIST_ZONE_VISITS = f"""SELECT visits.*, zone_name
FROM visits JOIN zones USING (zone_id) WHERE zone_id = 2 AND {IN_DEFAULT_PERIOD}"""

PSEUDONYMIZE_VISITS = """SELECT visit_id,
       sha256('example-secret|' || strftime(entered_at, '%Y-%m-%d') || '|' || mac) AS device_token,
       zone_id, entered_at, exited_at, dwell_seconds
FROM visits"""

WRITE_PROBE_LINES = f"WITH {COMPLETE_PROBES} SELECT concat(zone_id, ' ', mac, ' ', rssi) AS value FROM complete"

WRITE_SIGHTINGS = f"""WITH {ARCHIVE_SIGHTINGS}
SELECT concat('((u''', zone_id, ''', u''', mac, '''), ', mean_rssi, ', ', probe_count, ')') AS value
FROM sightings"""

WRITE_VISIT_JSON = (
    "SELECT zone_id, mac, entered_at, exited_at, dwell_seconds FROM visits"
)

READ_VISIT_JSON = f"""WITH {PARSED_MESSAGES}
SELECT message_id, if(mac IS NULL, 'malformed', 'ok') AS status, zone_id, mac, entered_at, exited_at, dwell_seconds
FROM visit_messages LEFT JOIN posted USING (message_id)"""
