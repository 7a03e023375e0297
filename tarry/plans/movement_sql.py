"""DuckDB SQL equivalents of the plans in :mod:`tarry.plans.movement`."""

from tarry.plans.shared_sql import STORED_VISITS, quantile_sql, seconds

MOVES = f"""{STORED_VISITS},
steps AS (
    SELECT *, lag(zone_id) OVER journey AS from_zone_id, lag(visit_id) OVER journey AS from_visit_id,
           {seconds("lag(exited_at) OVER journey", "entered_at")} AS gap,
           max(exited_at) OVER (journey ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_until
    FROM sound WINDOW journey AS (PARTITION BY mac, entry_date ORDER BY entered_at, visit_id)),
moves AS (SELECT *, zone_id AS to_zone_id FROM steps WHERE from_zone_id <> zone_id)"""

DEVICE_JOURNEYS = f"""WITH {MOVES}
SELECT mac, entry_date, min(entered_at) AS started_at, max(exited_at) AS ended_at, count(*) AS visit_count,
       count(DISTINCT zone_id) AS zone_count,
       string_agg(zone_id, '>' ORDER BY entered_at, visit_id)
           FILTER (from_zone_id IS DISTINCT FROM zone_id) AS route,
       sum(greatest({seconds("greatest(entered_at, seen_until)", "exited_at")}, 0)) AS viewing_seconds
FROM steps GROUP BY mac, entry_date"""

ZONE_TRANSITIONS = f"""WITH {MOVES}
SELECT from_zone_id, to_zone_id, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_zone_id) AS share,
       avg(greatest(gap, 0)) AS avg_gap_seconds
FROM moves GROUP BY from_zone_id, to_zone_id"""

TOP_ROUTES = f"""WITH {MOVES},
walked AS (
    SELECT DISTINCT mac, entry_date, zone_id AS first_zone_id, lead(zone_id) OVER journey AS second_zone_id,
           lead(zone_id, 2) OVER journey AS third_zone_id
    FROM steps WHERE from_zone_id IS DISTINCT FROM zone_id
    WINDOW journey AS (PARTITION BY mac, entry_date ORDER BY entered_at, visit_id))
SELECT (row_number() OVER (ORDER BY count(*) DESC, first_zone_id, second_zone_id, third_zone_id))::INTEGER
           AS route_rank,
       first_zone_id, second_zone_id, third_zone_id, count(*) AS journey_count
FROM walked WHERE third_zone_id IS NOT NULL
GROUP BY first_zone_id, second_zone_id, third_zone_id QUALIFY route_rank <= 50"""

_OUTINGS = f"""{STORED_VISITS},
seen AS (SELECT DISTINCT mac, entry_date, zone_id FROM placed),
outings AS (SELECT count(DISTINCT (mac, entry_date)) AS total FROM seen)"""

ZONE_AFFINITY = f"""WITH {_OUTINGS},
counted AS (SELECT *, count(*) OVER (PARTITION BY zone_id) AS zone_outings FROM seen)
SELECT a.zone_id AS zone_a, b.zone_id AS zone_b, count(*) AS both_count, max(a.zone_outings) AS a_count,
       max(b.zone_outings) AS b_count, both_count * (FROM outings) / (a_count * b_count) AS lift
FROM counted a JOIN counted b USING (mac, entry_date) WHERE a.zone_id < b.zone_id GROUP BY zone_a, zone_b"""

FREQUENT_ZONE_SETS = f"""WITH RECURSIVE {_OUTINGS},
contained AS (
    SELECT mac, entry_date, [zone_id] AS members FROM seen
    QUALIFY count(*) OVER (PARTITION BY zone_id) * 50 >= (FROM outings)
    UNION ALL
    SELECT mac, entry_date, list_append(members, zone_id)
    FROM contained JOIN seen USING (mac, entry_date) WHERE zone_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, zone_id) * 50 >= (FROM outings))
SELECT array_to_string(members, ',') AS zone_set, len(members)::INTEGER AS set_size, count(*) AS outing_count,
       count(*) / (FROM outings) AS support
FROM contained GROUP BY members"""

VISITOR_GROUPS = f"""WITH RECURSIVE {STORED_VISITS},
links AS (
    SELECT entry_date, a.mac, b.mac AS other
    FROM sound a JOIN sound b USING (zone_id, entry_date)
    WHERE a.mac <> b.mac AND abs({seconds("a.entered_at", "b.entered_at")}) <= 15
      AND abs({seconds("a.exited_at", "b.exited_at")}) <= 15
    GROUP BY ALL HAVING count(DISTINCT zone_id) >= 3),
reached AS (
    SELECT entry_date, mac, other FROM links
    UNION
    SELECT reached.entry_date, reached.mac, links.other
    FROM reached JOIN links ON links.entry_date = reached.entry_date AND links.mac = reached.other)
SELECT entry_date, mac, min(other) AS group_mac, count(*) AS group_size FROM reached GROUP BY ALL"""

SHORTEST_WALK_TIMES = f"""WITH RECURSIVE {MOVES},
legs AS (
    SELECT from_zone_id, to_zone_id, {quantile_sql("gap", 50)} AS direct_seconds
    FROM moves WHERE gap > 0 GROUP BY from_zone_id, to_zone_id HAVING count(*) >= 3),
walks AS (
    SELECT from_zone_id, to_zone_id, direct_seconds AS total, 1 AS leg_count FROM legs
    UNION ALL
    SELECT walks.from_zone_id, legs.to_zone_id, min(total + direct_seconds), leg_count + 1
    FROM walks JOIN legs ON walks.to_zone_id = legs.from_zone_id
    WHERE leg_count < (SELECT count(DISTINCT from_zone_id) FROM legs) GROUP BY ALL)
SELECT from_zone_id, to_zone_id, min(total) AS walk_seconds, direct_seconds
FROM walks LEFT JOIN legs USING (from_zone_id, to_zone_id) WHERE from_zone_id <> to_zone_id GROUP BY ALL"""
