"""DuckDB SQL equivalents of the jobs in :mod:`tarry.plans.presence`."""

from tarry.plans.shared_sql import (
    ARCHIVE_SIGHTINGS,
    ARCHIVE_VISITS,
    COMPLETE_PROBES,
    LINE_VISITS,
    PARSED_PROBE_LINES,
    PARSED_SIGHTING_LINES,
    build_sightings_cte,
    build_visit_ctes,
)

PROBES_TO_DWELL_REPORT = f"""WITH {ARCHIVE_VISITS}
SELECT zone_name, trunc(mean)::BIGINT AS avg_dwell_seconds
FROM (SELECT DISTINCT zone_name, avg(dwell_seconds) AS mean
      FROM built JOIN zones USING (zone_id) GROUP BY zone_id, zone_name)"""

PARSE_PROBE_LINES = f"""WITH {PARSED_PROBE_LINES}
SELECT line_id, raw.ts,
       CASE WHEN raw.token_count < 3 THEN 'too_short' WHEN raw.zone_id IS NULL THEN 'bad_zone'
            WHEN raw.mac = '' THEN 'bad_mac' WHEN raw.rssi IS NULL THEN 'bad_rssi' ELSE 'ok' END AS status,
       good.zone_id, good.mac, good.rssi
FROM probe_fields raw LEFT JOIN line_probes good USING (line_id)"""

PARSE_SIGHTING_LINES = f"""WITH {PARSED_SIGHTING_LINES}
SELECT line_id,
       CASE WHEN mac IS NULL THEN 'malformed' WHEN mean_rssi >= -80 AND probe_count >= 3 THEN 'present'
            ELSE 'weak' END AS status,
       zone_id, mac, mean_rssi, probe_count, date_trunc('second', raw.ts) AS seen_at,
       strftime(raw.ts, '%Y-%m-%d %H:%M:%S') AS seen_at_text
FROM sighting_lines raw LEFT JOIN line_sightings USING (line_id)"""

SIGNAL_STATS = f"""WITH {COMPLETE_PROBES}
SELECT zone_id, mac, avg(rssi) AS mean_rssi, count(*) AS probe_count FROM complete GROUP BY ALL"""

WINDOW_SIGNAL_STATS = f"WITH {ARCHIVE_SIGHTINGS} SELECT * FROM sightings"

FILTER_PRESENCE = f"{WINDOW_SIGNAL_STATS} WHERE mean_rssi >= -80 AND probe_count >= 3"

PREVIEW_SIGHTINGS = f"""WITH {ARCHIVE_SIGHTINGS}
SELECT seen_at, (row_number() OVER (PARTITION BY seen_at ORDER BY zone_id, mac))::INTEGER AS row_no,
       zone_id, mac, mean_rssi, probe_count
FROM sightings QUALIFY row_no <= 10"""

CLOSE_VISITS = f"WITH {ARCHIVE_VISITS} SELECT * FROM built"

PROBE_LINES_TO_VISITS = f"""WITH {PARSED_PROBE_LINES}, {build_sightings_cte("line_probes")}, {build_visit_ctes("sightings")}
SELECT * FROM built"""

SESSIONIZE_SIGHTINGS = f"""WITH {LINE_VISITS}
SELECT zone_id, mac, min(seen_at) AS entered_at, CASE WHEN count(*) > 1 THEN max(seen_at) END AS exited_at,
       count(*) AS sighting_count, first(mean_rssi ORDER BY ts, line_id) AS first_mean_rssi,
       first(probe_count ORDER BY ts, line_id) AS first_probe_count
FROM numbered GROUP BY zone_id, mac, session_no"""

ACTIVE_DEVICES = f"""WITH {PARSED_SIGHTING_LINES},
so_far AS (SELECT * FROM line_sightings WHERE seen_at <= TIMESTAMP '2024-05-01 14:00:00'), {build_visit_ctes("so_far")}
SELECT zone_id, mac, entered_at, CASE WHEN sighting_count > 1 THEN last_seen_at END AS exited_at,
       60 - date_diff('second', last_seen_at, TIMESTAMP '2024-05-01 14:00:00') AS ttl_seconds
FROM sessions WHERE ttl_seconds > 0"""

LEGACY_MODE_VISITS = f"""WITH {PARSED_SIGHTING_LINES}, {build_visit_ctes("line_sightings", present="mean_rssi >= -80")}
SELECT zone_id, mac, entered_at, exited_at, epoch(entered_at::TIME)::INTEGER AS entry_second,
       epoch(exited_at::TIME)::INTEGER AS exit_second, (exit_second - entry_second)::DOUBLE AS dwell_seconds,
       built.dwell_seconds AS elapsed_seconds
FROM built"""
