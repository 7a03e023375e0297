"""DuckDB SQL equivalents of the plans in :mod:`tarry.plans.footfall`."""

from tarry.plans.shared_sql import STORED_VISITS


def _zone_grid_cte(date_col: str) -> str:
    return f"grid AS (SELECT zone_id, unnest((SELECT list(DISTINCT {date_col}) FROM known)) AS {date_col} FROM zones)"


HOURLY_FOOTFALL = f"""WITH {STORED_VISITS}, {_zone_grid_cte("entry_date")},
hours AS (SELECT zone_id, entry_date + to_hours(unnest(range(24))) AS hour_start FROM grid)
SELECT zone_id, hour_start, count(visit_id) AS visit_count, count(DISTINCT mac) AS device_count,
       (sum(count(visit_id)) OVER (PARTITION BY zone_id, hour_start::DATE ORDER BY hour_start))::BIGINT
           AS day_running_count
FROM hours LEFT JOIN (SELECT *, date_trunc('hour', entered_at) AS hour_start FROM known)
     USING (zone_id, hour_start)
GROUP BY zone_id, hour_start"""

WEEKDAY_HOUR_PROFILE = f"""WITH {STORED_VISITS},
timed AS (SELECT *, isodow(entered_at)::INTEGER AS weekday, hour(entered_at)::INTEGER AS hour_of_day FROM sound)
SELECT zone_id, weekday, hour_of_day, count(*) AS visit_count, count(*) / max(open_days) AS visits_per_day,
       avg(elapsed) AS avg_elapsed_seconds
FROM timed JOIN (SELECT weekday, count(DISTINCT entry_date) AS open_days FROM timed GROUP BY ALL) USING (weekday)
GROUP BY ALL"""

DAILY_TOP_ZONES = f"""WITH {STORED_VISITS}
SELECT entry_date, zone_id, zone_name, count(*) AS visit_count,
       (rank() OVER (PARTITION BY entry_date ORDER BY count(*) DESC))::INTEGER AS day_rank,
       count(*) / sum(count(*)) OVER (PARTITION BY entry_date) AS day_share
FROM known JOIN zones USING (zone_id) GROUP BY entry_date, zone_id, zone_name QUALIFY day_rank <= 5"""

WEEKLY_ZONE_TREND = f"""WITH {STORED_VISITS}, {_zone_grid_cte("week_start")}
SELECT *, (visit_count - previous_count) / nullif(previous_count, 0) AS growth FROM (
    SELECT zone_id, week_start,
           (SELECT count(*) FROM known
            WHERE zone_id = grid.zone_id AND week_start = grid.week_start) AS visit_count,
           (SELECT count(*) FROM known
            WHERE zone_id = grid.zone_id AND week_start = grid.week_start - 7) AS previous_count
    FROM grid)"""

FOOTFALL_ANOMALIES = f"""WITH {STORED_VISITS}, {_zone_grid_cte("entry_date")},
days AS (
    SELECT zone_id, entry_date, count(visit_id) AS visit_count
    FROM grid LEFT JOIN known USING (zone_id, entry_date) GROUP BY ALL)
SELECT *, median(visit_count) OVER (PARTITION BY zone_id, isodow(entry_date)) AS usual_count,
       (visit_count - usual_count) / sqrt(usual_count + 1) AS score
FROM days QUALIFY abs(score) > 3"""

BREED_POPULARITY = f"""WITH {STORED_VISITS}
SELECT breed, count(DISTINCT zone_id) AS zone_count, count(visit_id) AS visit_count,
       count(DISTINCT mac) AS device_count, avg(elapsed) AS avg_elapsed_seconds
FROM animals LEFT JOIN zones USING (animal_id) LEFT JOIN sound USING (zone_id) GROUP BY breed"""

VISITOR_ONLY_REPORT = f"""WITH {STORED_VISITS},
marked AS (
    SELECT *, mac IN (SELECT mac FROM device_labels WHERE kind IN ('staff', 'fixed')) AS excluded FROM sound)
SELECT zone_id, zone_name, count(*) FILTER (NOT excluded) AS visit_count,
       count(*) FILTER (excluded) AS excluded_count, avg(elapsed) FILTER (NOT excluded) AS avg_elapsed_seconds
FROM zones LEFT JOIN marked USING (zone_id) GROUP BY ALL"""
