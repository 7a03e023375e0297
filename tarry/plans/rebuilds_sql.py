"""DuckDB SQL equivalents of the jobs in :mod:`tarry.plans.rebuilds`."""

from tarry.plans.shared_sql import ARCHIVE_VISITS, build_sightings_cte, build_visit_ctes

REPAIR_VISITS_FOR_LATE_PROBES = f"""WITH {ARCHIVE_VISITS},
on_time AS (SELECT * FROM complete WHERE received_at <= ts + INTERVAL 10 SECOND),
{build_sightings_cte("on_time", "live_sightings")}, {build_visit_ctes("live_sightings", "live_")}
SELECT zone_id, mac, entered_at,
       CASE WHEN live_built.exited_at IS NULL THEN 'insert' WHEN built.exited_at IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       live_built.exited_at AS old_exited_at, built.exited_at AS new_exited_at
FROM live_built FULL JOIN built USING (zone_id, mac, entered_at)
WHERE live_built.exited_at IS DISTINCT FROM built.exited_at"""

INCREMENTAL_DAILY_VISITS = f"""WITH {ARCHIVE_VISITS}
SELECT *, (exited_at + INTERVAL 59 SECOND)::DATE AS run_date FROM built"""
