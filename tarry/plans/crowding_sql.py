"""DuckDB SQL equivalents of the plans in :mod:`tarry.plans.crowding`."""

from tarry.plans.shared_sql import STORED_VISITS, quantile_sql

OCCUPANCY_BY_MINUTE = f"""WITH {STORED_VISITS}
SELECT zone_id, minute_at, count(DISTINCT mac) AS device_count
FROM (SELECT *, unnest(generate_series(date_trunc('minute', entered_at), exited_at, INTERVAL 1 MINUTE))
                AS minute_at FROM sound)
WHERE minute_at >= entered_at GROUP BY ALL"""

_ARRIVALS = f"""{STORED_VISITS},
arrivals AS (
    SELECT own.visit_id, own.zone_id, own.entry_date, own.entered_at, own.elapsed,
           count(DISTINCT other.mac) AS present
    FROM sound own JOIN sound other
      ON own.zone_id = other.zone_id AND own.entered_at BETWEEN other.entered_at AND other.exited_at
    GROUP BY ALL)"""

PEAK_OCCUPANCY = f"""WITH {_ARRIVALS}
SELECT zone_id, entry_date, max(present) AS peak_devices,
       first(entered_at ORDER BY present DESC, entered_at) AS peak_at
FROM arrivals GROUP BY ALL"""

DWELL_BY_CROWDING = f"""WITH {_ARRIVALS}
SELECT zone_id, CASE WHEN present = 1 THEN 0 ELSE pow(2, floor(log2(present - 0.5)))::BIGINT END AS crowd_band,
       count(*) AS visit_count, avg(elapsed) AS avg_elapsed_seconds
FROM arrivals GROUP BY ALL"""

DWELL_PERCENTILES = f"""WITH {STORED_VISITS}
SELECT zone_id, count(*) AS visit_count, {quantile_sql("elapsed", 25)} AS p25_seconds,
       {quantile_sql("elapsed", 50)} AS p50_seconds, {quantile_sql("elapsed", 75)} AS p75_seconds,
       {quantile_sql("elapsed", 95)} AS p95_seconds, max(elapsed) AS max_seconds,
       count(*) FILTER (elapsed < 60) / count(*) AS brief_share
FROM sound GROUP BY zone_id"""
