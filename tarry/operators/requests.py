"""Process a table of requests for the four reports in a single batch job.

Parameters are parsed into typed columns and used only in comparisons. Request text is never interpolated into SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, when

from tarry.functions import text
from tarry.functions.columns import with_columns_computed_once
from tarry.operators.messages import STATUS_OK, is_ok
from tarry.operators.periods import PERIOD_QUERY_KEYS, count_visits_in_periods
from tarry.operators.reports import (
    DWELL_IN_ZONE,
    DWELL_PER_ZONE,
    VISITS_IN_ZONE,
    VISITS_PER_ZONE,
    Route,
    truncate_measure,
    zone_mean_dwell,
)
from tarry.operators.visits import join_zones
from tarry.sources.folders import materialize

REJECTED = "rejected"

# Maps each parsed column to its key in the request body.
REQUEST_KEYS = {"zone_id": "recinto", "start_at": "inicio", "end_at": "fim"}

_PERIOD_COLUMNS = ["start_at", "end_at"]


def _matches_routes(*routes: Route) -> Column:
    return col("route").isin([route.path for route in routes])


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse ``zone_id``, ``start_at`` and ``end_at`` from the body and set ``status`` to ``ok`` or ``rejected``.

    A request is rejected if its route is unknown or its body is missing a required parameter. The
    zone id may be a number or a numeric string.
    """
    raw_zone, raw_start, raw_end = (
        col("members")[key] for key in REQUEST_KEYS.values()
    )
    body_fields = text.parse_json_object(
        "body", dict.fromkeys(REQUEST_KEYS.values(), "string")
    )
    parsed = with_columns_computed_once(
        with_columns_computed_once(requests, members=body_fields),
        zone_id=text.parse_integer(raw_zone),
        start_at=text.parse_timestamp(raw_start),
        end_at=text.parse_timestamp(raw_end),
    )
    has_zone = col("zone_id").isNotNull()
    has_period = col("start_at").isNotNull() & col("end_at").isNotNull()
    is_valid = (
        (_matches_routes(VISITS_PER_ZONE) & has_period)
        | (_matches_routes(VISITS_IN_ZONE) & has_zone & has_period)
        | _matches_routes(DWELL_PER_ZONE)
        | (_matches_routes(DWELL_IN_ZONE) & has_zone)
    )
    return parsed.withColumn(
        "status", when(is_valid, STATUS_OK).otherwise(REJECTED)
    ).drop("members")


def answer_requests(
    requests: DataFrame,
    visits: DataFrame,
    zones: DataFrame,
    expired_totals: DataFrame | None = None,
) -> DataFrame:
    """Return ``request_id``, ``status``, ``zone_name`` and ``value`` for each result row of the parsed requests.

    Each distinct query is computed once, however many requests share it. Rejected requests and
    single-zone requests with no matching visit get one row with a null name and value.
    """
    is_single_zone = _matches_routes(VISITS_IN_ZONE, DWELL_IN_ZONE)
    is_count = _matches_routes(VISITS_PER_ZONE, VISITS_IN_ZONE)
    period_bounds = {bound: when(is_count, col(bound)) for bound in _PERIOD_COLUMNS}
    queries = requests.withColumns(
        {"asked_zone": when(is_single_zone, col("zone_id")), **period_bounds}
    )

    counts = count_visits_in_periods(
        visits, queries.where(is_ok() & is_count)
    ).withColumnRenamed("visit_count", "value")
    means = zone_mean_dwell(visits, expired_totals).withColumnRenamed(
        "avg_dwell_seconds", "value"
    )
    means = means.withColumn("asked_zone", explode(array("zone_id", lit(None))))
    query_key = struct(*PERIOD_QUERY_KEYS).alias("question")
    results = join_zones(counts.unionByName(means, allowMissingColumns=True), zones)
    results = materialize(
        truncate_measure(
            results.select(query_key, "zone_name", "value").distinct(), "value"
        )
    )

    keyed_requests = queries.select(
        "request_id", "status", "route", when(is_ok(), query_key).alias("question")
    )
    should_emit = col("is_answer") | is_single_zone | ~is_ok()
    responses = keyed_requests.join(
        results.withColumn("is_answer", lit(True)), "question", "left"
    ).where(should_emit)
    return responses.select("request_id", "status", "zone_name", "value")
