"""DuckDB SQL equivalents of the jobs in :mod:`tarry.plans.radio`."""

from tarry.plans.shared_sql import build_sightings_cte, build_visit_ctes

# ``b`` holds the bytes of a capture. DuckDB lists are 1-indexed, so b[1] is byte 0.
_CAPTURES = """captures AS (
    SELECT *, list_transform(pairs, lambda pair: ('0x' || pair)::INTEGER) AS b,
           array_to_string(pairs[23:28], ':') AS mac
    FROM (SELECT frame_id, zone_id, ts, regexp_extract_all(lower(hex(frame)), '..') AS pairs
          FROM frames WHERE octet_length(frame) = 128)),
controls AS (
    SELECT *, b[13] % 4 AS version, b[13] // 4 % 4 AS frame_type, b[13] // 16 AS subtype,
           b[14] % 2 AS to_ds, b[14] // 2 % 2 AS from_ds,
           CASE WHEN b[1] > 127 THEN b[1] - 256 ELSE b[1] END AS rssi
    FROM captures),
requests AS (SELECT * FROM controls WHERE frame_type = 0 AND subtype = 4),
heard AS (SELECT * FROM requests WHERE zone_id IS NOT NULL)"""

FRAMES_TO_PROBES = (
    f"WITH {_CAPTURES} SELECT frame_id, zone_id, mac, rssi, ts FROM heard"
)

FRAMES_TO_PROBE_LINES = f"""WITH {_CAPTURES}
SELECT frame_id, ts, concat(zone_id, ' ', mac, ' ', rssi) AS value FROM heard
QUALIFY row_number() OVER (
    PARTITION BY zone_id, time_bucket(INTERVAL 3 SECOND, ts) ORDER BY ts DESC, frame_id DESC) <= 30"""

FRAMES_TO_ZONE_REPORT = f"""WITH {_CAPTURES}, {build_sightings_cte("heard")}, {build_visit_ctes("sightings")}
SELECT zone_id, zone_name, count(*) AS visit_count, trunc(avg(dwell_seconds))::BIGINT AS avg_dwell_seconds
FROM built JOIN zones USING (zone_id) GROUP BY ALL"""

DECODE_RADIO_HEADERS = f"""WITH {_CAPTURES}
SELECT frame_id, rssi, b[2] % 16 AS rate, b[2] // 16 % 2 AS is_group, b[2] // 64 AS sig_mode,
       b[3] + b[4] % 16 * 256 AS legacy_length, b[4] // 16 % 2 AS damatch0, b[4] // 32 % 2 AS damatch1,
       b[4] // 64 % 2 AS bssidmatch0, b[4] // 128 AS bssidmatch1, b[5] % 128 AS mcs, b[5] // 128 AS cwb,
       b[6] + b[7] * 256 AS ht_length, b[8] % 2 AS smoothing, b[8] // 2 % 2 AS not_sounding,
       b[8] // 8 % 2 AS aggregation, b[8] // 16 % 4 AS stbc, b[8] // 64 % 2 AS fec_coding, b[8] // 128 AS sgi,
       b[9] AS rxend_state, b[10] AS ampdu_cnt, b[11] % 16 AS channel,
       b[125] + b[126] * 256 AS cnt, b[127] + b[128] * 256 AS len
FROM controls"""

DECODE_FRAME_CONTROL = f"""WITH {_CAPTURES}
SELECT frame_id, mac, version, frame_type, subtype, to_ds, from_ds FROM controls"""

FRAME_TYPE_MIX = f"""WITH {_CAPTURES}
SELECT zone_id, version, frame_type, subtype, to_ds, from_ds, count(*) AS frame_count,
       count(*) / sum(count(*)) OVER (PARTITION BY zone_id) AS zone_share
FROM controls WHERE zone_id IS NOT NULL GROUP BY zone_id, version, frame_type, subtype, to_ds, from_ds"""

CHANNEL_COVERAGE = f"""WITH {_CAPTURES},
tuned AS (
    SELECT zone_id, mac, rssi, b[11] % 16 AS channel,
           count(DISTINCT b[11] % 16) OVER (PARTITION BY zone_id, mac) AS channels
    FROM heard)
SELECT zone_id, channel, count(*) AS probe_count, avg(rssi) AS mean_rssi, count(DISTINCT mac) AS device_count,
       count(DISTINCT mac) FILTER (channels = 1) AS exclusive_devices
FROM tuned GROUP BY ALL"""
