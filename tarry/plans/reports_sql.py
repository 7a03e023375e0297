"""DuckDB SQL equivalents of the jobs in :mod:`tarry.plans.reports`."""

from tarry.plans.shared_sql import (
    IN_DEFAULT_PERIOD,
    STRICT_BODY,
    strict_integer_sql,
    time,
)

VISITS_PER_ZONE = f"""SELECT DISTINCT zone_name, count(*) AS visit_count
FROM visits JOIN zones USING (zone_id) WHERE {IN_DEFAULT_PERIOD} GROUP BY zone_id, zone_name"""

VISITS_IN_ZONE = f"""SELECT max(zone_name) AS zone_name, nullif(count(*), 0) AS visit_count
FROM visits JOIN zones USING (zone_id) WHERE zone_id = 2 AND {IN_DEFAULT_PERIOD}"""

AVG_DWELL_PER_ZONE = """SELECT zone_name, trunc(mean)::BIGINT AS avg_dwell_seconds
FROM (SELECT DISTINCT zone_name, avg(dwell_seconds) AS mean
      FROM visits JOIN zones USING (zone_id) GROUP BY zone_id, zone_name)"""

AVG_DWELL_IN_ZONE = """SELECT max(zone_name) AS zone_name, trunc(avg(dwell_seconds))::BIGINT AS avg_dwell_seconds
FROM visits JOIN zones USING (zone_id) WHERE zone_id = 2"""


def _json_response_sql(
    route: str, report_sql: str, name_key: str, value_key: str
) -> str:
    element = f"json_object('{name_key}', name, '{value_key}', number)::VARCHAR"
    elements = f"coalesce(string_agg({element}, ',' ORDER BY name NULLS FIRST, number NULLS FIRST), '')"
    return f"""SELECT '{route}' AS route, '{{"dados":[' || {elements} || ']}}' AS response
FROM ({report_sql}) report(name, number)"""


RENDER_REPORT_JSON = "\nUNION ALL\n".join(
    [
        _json_response_sql("/recintos", VISITS_PER_ZONE, "recinto", "populacao"),
        _json_response_sql("/recinto/tempo", VISITS_IN_ZONE, "intervalo", "quantidade"),
        _json_response_sql(
            "/recintos/mediapermanencia", AVG_DWELL_PER_ZONE, "recinto", "permanencia"
        ),
        _json_response_sql(
            "/recinto/mediapermanencia", AVG_DWELL_IN_ZONE, "recinto", "permanencia"
        ),
    ]
)

ANSWER_REPORT_REQUESTS = f"""WITH parsed AS (
    SELECT request_id, route, {strict_integer_sql("(doc ->> 'recinto')")} AS asked_zone,
           {time("(doc ->> 'inicio')")} AS start_at, {time("(doc ->> 'fim')")} AS end_at
    FROM (SELECT *, {STRICT_BODY} AS doc FROM report_requests)),
understood AS (
    SELECT * FROM parsed WHERE CASE route
        WHEN '/recintos' THEN start_at IS NOT NULL AND end_at IS NOT NULL
        WHEN '/recinto/tempo' THEN start_at IS NOT NULL AND end_at IS NOT NULL AND asked_zone IS NOT NULL
        WHEN '/recinto/mediapermanencia' THEN asked_zone IS NOT NULL
        ELSE route = '/recintos/mediapermanencia' END),
named AS (SELECT * FROM visits JOIN zones USING (zone_id)),
counts AS (
    SELECT DISTINCT request_id, zone_name, count(*) AS measure
    FROM understood JOIN named ON entered_at >= start_at AND exited_at <= end_at
    WHERE route = '/recintos' OR (route = '/recinto/tempo' AND zone_id = asked_zone)
    GROUP BY request_id, zone_id, zone_name),
means AS (
    SELECT DISTINCT request_id, zone_name, measure
    FROM understood JOIN (SELECT zone_id, zone_name, avg(dwell_seconds) AS measure FROM named GROUP BY ALL)
      ON route = '/recintos/mediapermanencia' OR (route = '/recinto/mediapermanencia' AND zone_id = asked_zone))
SELECT request_id, 'ok' AS status, zone_name, trunc(measure)::BIGINT AS value
FROM understood LEFT JOIN (FROM counts UNION ALL FROM means) USING (request_id)
WHERE zone_name IS NOT NULL OR route LIKE '/recinto/%'
UNION ALL
SELECT request_id, 'rejected', NULL, NULL FROM parsed ANTI JOIN understood USING (request_id)"""
