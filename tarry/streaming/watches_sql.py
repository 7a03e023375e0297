"""DuckDB SQL equivalents of the final results of :mod:`tarry.streaming.watches`."""

from tarry.plans.shared_sql import LINE_VISITS, PARSED_MESSAGES, seconds

STREAM_LONG_STAY_ALERTS = f"""WITH {LINE_VISITS}
SELECT zone_id, mac, entered_at, min(seen_at) AS alert_at
FROM (SELECT *, min(seen_at) OVER (PARTITION BY zone_id, mac, session_no) AS entered_at FROM numbered)
WHERE seen_at >= entered_at + INTERVAL 300 SECOND GROUP BY ALL"""

STREAM_SENSOR_SILENCES = f"""SELECT zone_id, ts AS silent_from,
       lead(ts) OVER (PARTITION BY zone_id ORDER BY ts) AS resumed_at,
       {seconds("ts", "coalesce(resumed_at, max(ts) OVER ())")} AS silent_seconds
FROM probes WHERE zone_id IS NOT NULL QUALIFY silent_seconds >= 900"""

STREAM_ZONE_HANDOVERS = f"""WITH {PARSED_MESSAGES},
usable AS (SELECT * FROM posted WHERE zone_id IS NOT NULL AND exited_at >= entered_at)
SELECT a.message_id AS from_message_id, b.message_id AS to_message_id, mac, a.zone_id AS from_zone_id,
       b.zone_id AS to_zone_id, date_diff('second', a.exited_at, b.entered_at) AS gap_seconds
FROM usable a JOIN usable b USING (mac) WHERE a.zone_id <> b.zone_id AND gap_seconds BETWEEN 0 AND 300"""
