"""DuckDB SQL equivalents of the final results of :mod:`tarry.streaming.intake`."""

from tarry.plans.shared_sql import (
    COMPLETE_PROBES,
    PARSED_PROBE_LINES,
    PARSED_SIGHTING_LINES,
)

READ_PROBE_STREAM = (
    f"WITH {PARSED_PROBE_LINES} SELECT line_id, ts, zone_id, mac, rssi FROM line_probes"
)

READ_SIGHTING_STREAM = f"""WITH {PARSED_SIGHTING_LINES}
SELECT zone_id, mac, seen_at, mean_rssi, probe_count, line_id FROM line_sightings"""

STREAM_DEDUPE_PROBES = "SELECT DISTINCT ON (probe_id) * FROM probes"

STREAM_ON_TIME_SIGHTINGS = f"""WITH {COMPLETE_PROBES}
SELECT zone_id, mac, time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS seen_at,
       avg(rssi) FILTER (NOT late) AS mean_rssi, count(*) FILTER (NOT late) AS probe_count,
       count(*) FILTER (late) AS late_count
FROM (SELECT *, received_at > ts + INTERVAL 10 SECOND AS late FROM complete) GROUP BY ALL"""
