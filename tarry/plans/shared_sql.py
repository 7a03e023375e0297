"""Common table expressions that the DuckDB statements of several jobs share.

The statements are written for plainness, not speed, and on purpose by other means than the jobs.
"""


def strict_integer_sql(text: str, kind: str = "BIGINT") -> str:
    """SQL for the strict integer in ``text``."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {kind}) END"


def time(text: str) -> str:
    """SQL for the strict time in ``text``."""
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} AND year({parsed}) > 0 THEN {parsed} END"


def seconds(start: str, end: str) -> str:
    """SQL for the seconds between two times."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def quantile_sql(value: str, percent: int) -> str:
    """The SQL aggregate for the smallest value that ``percent`` of the group does not exceed."""
    return f"list_sort(list({value}))[(count(*) * {percent} + 99) // 100]"


def build_sightings_cte(probes: str, name: str = "sightings") -> str:
    """The 10-second totals of a relation of probes."""
    return f"""{name} AS (
    SELECT zone_id, mac, time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS seen_at,
           sum(rssi) / count(*) AS mean_rssi, count(*) AS probe_count
    FROM {probes} GROUP BY ALL)"""


def build_visit_ctes(
    sightings: str,
    prefix: str = "",
    present: str = "mean_rssi >= -80 AND probe_count >= 3",
    keys: str = "zone_id, mac",
    timeout: str = "60",
) -> str:
    """From a relation of sightings to ``numbered`` sightings, ``sessions`` and ``built`` visits."""
    return f"""{prefix}gaps AS (
    SELECT *, {seconds(f"lag(seen_at) OVER (PARTITION BY {keys} ORDER BY seen_at)", "seen_at")} AS gap
    FROM {sightings} WHERE {present}),
{prefix}numbered AS (
    SELECT *, sum(CASE WHEN gap < {timeout} THEN 0 ELSE 1 END)
                  OVER (PARTITION BY {keys} ORDER BY seen_at) AS session_no
    FROM {prefix}gaps),
{prefix}sessions AS (
    SELECT {keys}, min(seen_at) AS entered_at, max(seen_at) AS last_seen_at, count(*) AS sighting_count
    FROM {prefix}numbered GROUP BY {keys}, session_no),
{prefix}built AS (
    SELECT {keys}, entered_at, last_seen_at AS exited_at,
           {seconds("entered_at", "last_seen_at")} AS dwell_seconds
    FROM {prefix}sessions WHERE sighting_count > 1)"""


COMPLETE_PROBES = """complete AS (
    SELECT * FROM probes WHERE zone_id IS NOT NULL AND mac IS NOT NULL AND rssi IS NOT NULL)"""

ARCHIVE_SIGHTINGS = f"{COMPLETE_PROBES}, {build_sightings_cte('complete')}"

ARCHIVE_VISITS = f"{ARCHIVE_SIGHTINGS}, {build_visit_ctes('sightings')}"

PARSED_PROBE_LINES = f"""probe_fields AS (
    SELECT line_id, ts, len(tokens) AS token_count, {strict_integer_sql("tokens[1]")} AS zone_id, tokens[2] AS mac,
           {strict_integer_sql("tokens[3]", "INTEGER")} AS rssi
    FROM (SELECT *, string_split(coalesce(value, ''), ' ') AS tokens FROM probe_lines)),
line_probes AS (SELECT * FROM probe_fields WHERE zone_id IS NOT NULL AND mac <> '' AND rssi IS NOT NULL)"""

PARSED_SIGHTING_LINES = f"""sighting_tokens AS (
    SELECT *, string_split(
        regexp_replace(replace(regexp_replace(value, '[()]', '', 'g'), 'u''', ''), '['' ]', '', 'g'), ',') AS tokens
    FROM sighting_lines),
line_sightings AS (
    SELECT * FROM (
        SELECT line_id, ts, date_trunc('second', ts) AS seen_at, {strict_integer_sql("tokens[1]")} AS zone_id,
               tokens[2] AS mac, {strict_integer_sql("tokens[4]")} AS probe_count,
               CASE WHEN regexp_full_match(tokens[3], '[+-]?[0-9]+([.][0-9]+)?')
                    THEN TRY_CAST(tokens[3] AS DOUBLE) END AS mean_rssi
        FROM sighting_tokens)
    WHERE zone_id IS NOT NULL AND mac <> '' AND mean_rssi IS NOT NULL AND probe_count IS NOT NULL)"""

LINE_VISITS = f"{PARSED_SIGHTING_LINES}, {build_visit_ctes('line_sightings')}"

# DuckDB also reads a trailing comma and NaN, which JSON does not allow.
STRICT_BODY = r"""CASE WHEN json_valid(body) AND NOT regexp_matches(
    regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf') THEN body END"""

PARSED_MESSAGES = f"""message_fields AS (
    SELECT message_id, received_at, doc,
           CASE WHEN json_type(doc, 'idRecinto') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> 'idRecinto' AS BIGINT) END AS zone_id,
           CASE WHEN json_type(doc, 'mac') = 'VARCHAR' THEN doc ->> 'mac' END AS mac,
           {time("(doc ->> 'momentoChegada')")} AS entered_at,
           {time("(doc ->> 'momentoSaida')")} AS exited_at,
           CASE WHEN json_type(doc, 'tempoPermanencia') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(doc ->> 'tempoPermanencia' AS DOUBLE) END AS dwell_seconds
    FROM (SELECT *, {STRICT_BODY} AS doc FROM visit_messages)),
posted AS (
    SELECT * EXCLUDE (doc) FROM message_fields
    WHERE mac IS NOT NULL
      AND (zone_id IS NOT NULL OR json_type(doc, 'idRecinto') = 'NULL')
      AND (entered_at IS NOT NULL OR json_type(doc, 'momentoChegada') = 'NULL')
      AND (exited_at IS NOT NULL OR json_type(doc, 'momentoSaida') = 'NULL')
      AND (isfinite(dwell_seconds) OR json_type(doc, 'tempoPermanencia') = 'NULL')),
accepted AS (
    SELECT * FROM posted
    WHERE length(mac) <= 45 AND (zone_id IS NULL OR zone_id IN (SELECT zone_id FROM zones)))"""

STORED_VISITS = f"""dated AS (
    SELECT *, entered_at::DATE AS entry_date, date_trunc('week', entered_at)::DATE AS week_start
    FROM visits WHERE entered_at IS NOT NULL),
placed AS (SELECT * FROM dated WHERE zone_id IS NOT NULL),
known AS (SELECT * FROM dated WHERE zone_id IN (SELECT zone_id FROM zones)),
sound AS (
    SELECT *, {seconds("entered_at", "exited_at")} AS elapsed FROM placed WHERE exited_at >= entered_at)"""

IN_DEFAULT_PERIOD = "entered_at >= TIMESTAMP '2024-03-16 14:00:00' AND exited_at <= TIMESTAMP '2024-04-13 14:00:00'"
