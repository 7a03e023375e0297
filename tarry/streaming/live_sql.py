"""DuckDB SQL equivalents of the final results of :mod:`tarry.streaming.live`."""

from tarry.plans.shared_sql import (
    LINE_VISITS,
    PARSED_PROBE_LINES,
    build_sightings_cte,
    build_visit_ctes,
)

_SIGHTINGS_CTES = f"{PARSED_PROBE_LINES}, {build_sightings_cte('line_probes')}"

STREAM_PROBE_LINES_TO_SIGHTINGS = f"WITH {_SIGHTINGS_CTES} SELECT * FROM sightings"

STREAM_SIGHTINGS_TO_VISIT_MESSAGES = f"WITH {LINE_VISITS} SELECT * FROM built"

STREAM_PROBE_LINES_TO_STORED_VISITS = f"""WITH {_SIGHTINGS_CTES}, {build_visit_ctes("sightings")}
SELECT *, entered_at::DATE AS entry_date FROM built SEMI JOIN zones USING (zone_id)"""
