"""DuckDB SQL queries that reproduce the final results of :mod:`tarry.streaming.boards`."""

from tarry.plans.shared_sql import (
    PARSED_MESSAGES,
    PARSED_PROBE_LINES,
    PARSED_SIGHTING_LINES,
)

STREAM_LIVE_OCCUPANCY = f"""WITH {PARSED_SIGHTING_LINES}
SELECT zone_id, tick_at, count(DISTINCT mac) AS device_count
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, seen_at) + to_seconds(10 * unnest(range(8))) AS tick_at
      FROM line_sightings WHERE mean_rssi >= -80 AND probe_count >= 3)
WHERE tick_at >= seen_at AND tick_at < seen_at + INTERVAL 60 SECOND GROUP BY ALL"""

STREAM_BUSIEST_ZONES = f"""WITH {PARSED_PROBE_LINES},
counts AS (
    SELECT window_end, zone_id, zone_name, count(DISTINCT mac) AS device_count
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(unnest([5, 10, 15])) AS window_end
          FROM line_probes JOIN zones USING (zone_id))
    GROUP BY ALL)
SELECT window_end,
       (row_number() OVER (PARTITION BY window_end ORDER BY device_count DESC, zone_id))::INTEGER AS place,
       zone_id, zone_name, device_count
FROM counts QUALIFY place <= 3"""

STREAM_DAILY_ZONE_SUMMARY = f"""WITH {PARSED_MESSAGES}
SELECT zone_id, entered_at::DATE AS entry_date, count(*) AS visit_count, count(dwell_seconds) AS dwell_count,
       coalesce(sum(dwell_seconds), 0) AS dwell_sum, trunc(avg(dwell_seconds))::BIGINT AS avg_dwell_seconds
FROM (FROM visits UNION ALL BY NAME FROM accepted) SEMI JOIN zones USING (zone_id)
WHERE entered_at IS NOT NULL GROUP BY ALL"""
