"""DuckDB SQL equivalents of the plans in :mod:`tarry.plans.audience`."""

from tarry.plans.shared_sql import STORED_VISITS

DAILY_NEW_AND_RETURNING = f"""WITH {STORED_VISITS},
days AS (SELECT DISTINCT mac, entry_date, min(entry_date) OVER (PARTITION BY mac) AS first_date FROM dated)
SELECT entry_date, count(*) AS device_count, count(*) FILTER (first_date = entry_date) AS new_devices,
       count(*) FILTER (first_date < entry_date) AS returning_devices,
       (SELECT count(DISTINCT mac) FROM days recent
        WHERE recent.entry_date BETWEEN days.entry_date - 6 AND days.entry_date) AS devices_7d
FROM days GROUP BY entry_date"""

RETURN_COHORTS = f"""WITH {STORED_VISITS},
cohorts AS (
    SELECT mac, min(week_start) AS cohort_week, count(*) OVER (PARTITION BY min(week_start)) AS cohort_size
    FROM dated GROUP BY mac)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT mac) AS device_count, cohort_size, device_count / cohort_size AS return_rate
FROM dated JOIN cohorts USING (mac) GROUP BY cohort_week, weeks_later, cohort_size"""

RANDOMIZED_MAC_SHARE = f"""WITH {STORED_VISITS}
SELECT entry_date,
       CASE WHEN NOT regexp_full_match(mac, '([[:xdigit:]]{{2}}:){{5}}[[:xdigit:]]{{2}}') THEN 'malformed'
            WHEN ('0x' || mac[1:2])::INTEGER & 2 = 2 THEN 'local' ELSE 'global' END AS address_kind,
       count(*) AS visit_count, count(DISTINCT mac) AS device_count,
       count(*) / sum(count(*)) OVER (PARTITION BY entry_date) AS visit_share
FROM dated GROUP BY entry_date, address_kind"""

STATIONARY_DEVICES = f"""WITH {STORED_VISITS}
SELECT mac, first(zone_id ORDER BY zone_visits DESC, zone_id) AS home_zone_id,
       count(DISTINCT entry_date) AS active_days, count(*) AS visit_count, max(zone_visits) AS home_visits
FROM (SELECT *, count(*) OVER (PARTITION BY mac, zone_id) AS zone_visits FROM placed)
GROUP BY mac HAVING active_days >= 5 AND home_visits * 4 >= visit_count * 3"""
