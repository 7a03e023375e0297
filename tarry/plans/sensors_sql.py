"""DuckDB SQL equivalents of the jobs in :mod:`tarry.plans.sensors`."""

from tarry.plans.shared_sql import COMPLETE_PROBES, STORED_VISITS, quantile_sql, seconds

_BUFFERED = f"""{COMPLETE_PROBES},
buffered AS (
    SELECT *, row_number() OVER (
        PARTITION BY zone_id, time_bucket(INTERVAL 3 SECOND, ts) ORDER BY ts DESC, probe_id DESC) AS recency
    FROM complete)"""

CAP_RECENT_PROBES = (
    f"WITH {_BUFFERED} SELECT * EXCLUDE (recency) FROM buffered WHERE recency <= 30"
)

BUFFER_OVERFLOW_LOSS = f"""WITH {_BUFFERED}
SELECT zone_id, ts::DATE AS probe_date, count(*) AS probe_count, count(*) FILTER (recency = 1) AS flush_count,
       count(*) FILTER (recency = 31) AS overflow_count, count(*) FILTER (recency > 30) AS dropped_count,
       count(DISTINCT mac) - count(DISTINCT mac) FILTER (recency <= 30) AS lost_devices
FROM buffered GROUP BY ALL"""

DELIVERY_LAG = f"""SELECT zone_id, count(*) AS probe_count, count(*) FILTER (lag > 10000000) AS late_count,
       count(*) FILTER (lag < 0) AS early_count, {quantile_sql("lag", 50)} AS p50_lag_us,
       {quantile_sql("lag", 99)} AS p99_lag_us, max(lag) AS max_lag_us
FROM (SELECT DISTINCT probe_id, zone_id, epoch_us(received_at) - epoch_us(ts) AS lag FROM probes)
WHERE zone_id IS NOT NULL GROUP BY zone_id"""

SIGNAL_DRIFT = f"""WITH {COMPLETE_PROBES},
days AS (
    SELECT zone_id, ts::DATE AS probe_date, count(*) AS probe_count, {quantile_sql("rssi", 50)} AS median_rssi,
           count(*) FILTER (rssi >= -80) / count(*) AS strong_share
    FROM complete GROUP BY zone_id, probe_date)
SELECT *, median_rssi::BIGINT - lag(median_rssi) OVER (PARTITION BY zone_id ORDER BY probe_date) AS shift_db,
       coalesce(abs(shift_db) >= 3, false) AS drifting
FROM days"""

OVERLAPPING_ZONE_VISITS = f"""WITH {STORED_VISITS}
SELECT a.zone_id AS zone_a, b.zone_id AS zone_b, count(*) AS pair_count, count(DISTINCT a.mac) AS device_count,
       sum({seconds("greatest(a.entered_at, b.entered_at)", "least(a.exited_at, b.exited_at)")}) AS overlap_seconds
FROM sound a JOIN sound b ON a.mac = b.mac AND a.zone_id < b.zone_id
WHERE least(a.exited_at, b.exited_at) > greatest(a.entered_at, b.entered_at) GROUP BY ALL"""
