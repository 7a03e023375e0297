"""DuckDB SQL equivalents of the jobs in :mod:`tarry.plans.privacy`."""

ERASE_DEVICES = r"""
WITH listed AS (
    SELECT DISTINCT replace(lower(mac), '-', ':') AS address
    FROM (SELECT mac FROM device_labels WHERE kind = 'staff' UNION ALL SELECT '0e:5a:11:c0:d4:07')
    WHERE regexp_full_match(mac, '[0-9a-fA-F]{2}([:-][0-9a-fA-F]{2}){5}')),
texts(table_name, text) AS (
    SELECT 'visits', mac FROM visits
    UNION ALL SELECT 'visit_messages', body FROM visit_messages
    UNION ALL SELECT 'probes', mac FROM probes
    UNION ALL SELECT 'probe_lines', value FROM probe_lines
    UNION ALL SELECT 'sighting_lines', value FROM sighting_lines
    UNION ALL SELECT 'frames', regexp_replace(substr(hex(frame), 45, 12), '(..)', '\1:', 'g') FROM frames),
alike AS (SELECT table_name, replace(lower(text), '-', ':') AS text, count(*) AS n FROM texts GROUP BY ALL),
hits AS (SELECT * FROM alike JOIN listed ON contains(text, address)),
erased AS (SELECT table_name, sum(n) AS gone FROM (SELECT DISTINCT table_name, text, n FROM hits) GROUP BY ALL),
names(table_name) AS (
    VALUES ('visits'), ('visit_messages'), ('probes'), ('probe_lines'), ('sighting_lines'), ('frames'))
SELECT table_name, coalesce(gone, 0)::BIGINT AS erased_rows,
    (SELECT count(*) FROM texts WHERE table_name = names.table_name) - erased_rows AS kept_rows,
    (SELECT count(DISTINCT address) FROM hits WHERE table_name = names.table_name) AS erased_devices
FROM names LEFT JOIN erased USING (table_name)"""

EXPIRE_OLD_VISITS = """
WITH judged AS (
    SELECT *, greatest(entered_at, exited_at) AS over_at, coalesce(over_at < TIMESTAMP '2024-04-01', false) AS gone
    FROM visits)
SELECT zone_id, count(*) FILTER (NOT gone) AS kept_count, count(DISTINCT mac) FILTER (NOT gone) AS kept_devices,
    count(*) FILTER (gone) AS expired_count, count(DISTINCT over_at::DATE) FILTER (gone) AS expired_days,
    trunc(fsum(dwell_seconds) / count(dwell_seconds))::BIGINT AS avg_dwell_seconds
FROM judged GROUP BY zone_id"""
