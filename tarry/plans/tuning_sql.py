"""DuckDB reference queries for :mod:`tarry.plans.tuning`."""

from tarry.plans.shared_sql import (
    ARCHIVE_SIGHTINGS,
    ARCHIVE_VISITS,
    PARSED_SIGHTING_LINES,
    seconds,
    build_visit_ctes,
)

PRESENCE_FUNNEL = f"""WITH {ARCHIVE_VISITS}
SELECT zone_id, probe_count,
       (SELECT count(*) FROM sightings WHERE zone_id = heard.zone_id) AS sighting_count,
       (SELECT count(*) FROM numbered WHERE zone_id = heard.zone_id) AS valid_count,
       (SELECT count(*) FROM sessions WHERE zone_id = heard.zone_id) AS session_count,
       (SELECT count(*) FROM built WHERE zone_id = heard.zone_id) AS visit_count,
       heard_devices, coalesce(stopping, 0) AS visiting_devices, visiting_devices / heard_devices AS stop_rate
FROM (SELECT zone_id, count(*) AS probe_count, count(DISTINCT mac) AS heard_devices
      FROM complete GROUP BY ALL) heard
LEFT JOIN (SELECT zone_id, count(DISTINCT mac) AS stopping FROM built GROUP BY ALL) USING (zone_id)"""

_VISITS_BY_THRESHOLD = build_visit_ctes(
    "sightings, settings",
    present="mean_rssi >= min_rssi AND probe_count >= min_count",
    keys="min_rssi, min_count, zone_id, mac",
)

THRESHOLD_SWEEP = f"""WITH {ARCHIVE_SIGHTINGS},
settings AS (SELECT min_rssi, unnest([1, 3, 5]) AS min_count FROM unnest([-90, -85, -80, -75, -70]) t(min_rssi)),
{_VISITS_BY_THRESHOLD}
SELECT min_rssi, min_count, coalesce(sum(sighting_count), 0)::BIGINT AS valid_count,
       count(*) FILTER (sighting_count > 1) AS visit_count,
       count(DISTINCT mac) FILTER (sighting_count > 1) AS device_count,
       avg({seconds("entered_at", "last_seen_at")}) FILTER (sighting_count > 1) AS avg_dwell_seconds
FROM settings LEFT JOIN sessions USING (min_rssi, min_count) GROUP BY ALL"""

TIMEOUT_SWEEP = f"""WITH {PARSED_SIGHTING_LINES},
swept AS (SELECT *, unnest([30, 60, 120, 300, 600]) AS timeout_seconds FROM line_sightings),
{build_visit_ctes("swept", keys="timeout_seconds, zone_id, mac", timeout="timeout_seconds")}
SELECT timeout_seconds, zone_id, count(*) AS session_count, count(*) FILTER (sighting_count > 1) AS visit_count,
       avg({seconds("entered_at", "last_seen_at")}) FILTER (sighting_count > 1) AS avg_dwell_seconds
FROM sessions GROUP BY ALL"""
