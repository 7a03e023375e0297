"""The four dashboard reports: visit count and mean dwell time, for all zones or a single zone.

Visits are aggregated by zone id before joining the zone names, so high-traffic zones do not skew
the join.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    to_json,
)

from tarry.functions.columns import make_struct
from tarry.functions.sums import mean_seconds, truncate_to_long
from tarry.operators.retention import mean_dwell, union_expired_totals
from tarry.operators.visits import (
    filter_period,
    filter_zone,
    is_within_period,
    join_zones,
)


@dataclass(frozen=True)
class Route:
    """A report's request path and the JSON keys that dashboards expect for its two columns."""

    path: str
    name_key: str
    value_key: str


# The routes and keys that dashboards rely on.
VISITS_PER_ZONE = Route("/recintos", "recinto", "populacao")
VISITS_IN_ZONE = Route("/recinto/tempo", "intervalo", "quantidade")
DWELL_PER_ZONE = Route("/recintos/mediapermanencia", "recinto", "permanencia")
DWELL_IN_ZONE = Route("/recinto/mediapermanencia", "recinto", "permanencia")
ROWS_KEY = "dados"


def zone_visit_counts(visits: DataFrame) -> DataFrame:
    """Return ``visit_count`` per zone id, counting visits rather than distinct devices."""
    return visits.groupBy("zone_id").agg(count("*").alias("visit_count"))


def zone_mean_dwell(
    visits: DataFrame, expired_totals: DataFrame | None = None
) -> DataFrame:
    """Return the untruncated ``avg_dwell_seconds`` per zone id, including the daily totals of expired visits."""
    return (
        union_expired_totals(visits, expired_totals)
        .groupBy("zone_id")
        .agg(mean_dwell().alias("avg_dwell_seconds"))
    )


def distinct_report_rows(report: DataFrame, measure: str) -> DataFrame:
    """Select the zone name and measure and deduplicate, so zones that match on both produce one row."""
    return report.select("zone_name", measure).distinct()


def truncate_measure(report: DataFrame, measure: str) -> DataFrame:
    """Truncate the measure toward zero."""
    return report.withColumn(measure, truncate_to_long(measure))


def _single_row_or_nulls(report: DataFrame, measure: str) -> DataFrame:
    """Return the report's only row, or a row of nulls if the report is empty."""
    return report.agg(
        F.max("zone_name").alias("zone_name"), F.max(measure).alias(measure)
    )


def visits_per_zone(
    visits: DataFrame, zones: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return ``zone_name`` and ``visit_count`` for the zones visited within the period."""
    counts = zone_visit_counts(filter_period(visits, start, end))
    return distinct_report_rows(join_zones(counts, zones), "visit_count")


def visits_in_zone(
    visits: DataFrame, zones: DataFrame, zone_id: int, start: datetime, end: datetime
) -> DataFrame:
    """Return one row with a zone's name and visit count within the period, both null if no visit matches."""
    counts = zone_visit_counts(filter_period(filter_zone(visits, zone_id), start, end))
    return _single_row_or_nulls(join_zones(counts, zones), "visit_count")


def avg_dwell_per_zone(
    visits: DataFrame, zones: DataFrame, expired_totals: DataFrame | None = None
) -> DataFrame:
    """Return ``zone_name`` and ``avg_dwell_seconds`` for every visited zone.

    Rows are deduplicated before the mean is truncated, so the result can still contain identical rows.
    """
    means = distinct_report_rows(
        join_zones(zone_mean_dwell(visits, expired_totals), zones), "avg_dwell_seconds"
    )
    return truncate_measure(means, "avg_dwell_seconds")


def avg_dwell_in_zone(
    visits: DataFrame,
    zones: DataFrame,
    zone_id: int,
    expired_totals: DataFrame | None = None,
) -> DataFrame:
    """Return one row with a zone's name and mean dwell time, both null if it has no visits."""
    means = join_zones(
        filter_zone(zone_mean_dwell(visits, expired_totals), zone_id), zones
    )
    return truncate_measure(
        _single_row_or_nulls(means, "avg_dwell_seconds"), "avg_dwell_seconds"
    )


def zone_summary(visits: DataFrame, zones: DataFrame) -> DataFrame:
    """Return visit count and mean dwell time per visited zone, with the id to distinguish same-named zones."""
    totals = visits.groupBy("zone_id").agg(
        count("*").alias("visit_count"),
        truncate_to_long(mean_seconds("dwell_seconds")).alias("avg_dwell_seconds"),
    )
    return join_zones(totals, zones).select(
        "zone_id", "zone_name", "visit_count", "avg_dwell_seconds"
    )


def zone_measures(
    visits: DataFrame,
    zones: DataFrame,
    start: datetime,
    end: datetime,
    expired_totals: DataFrame | None = None,
) -> DataFrame:
    """Compute the report inputs in one pass: each zone's in-period visit count and untruncated all-time mean dwell."""
    totals = (
        union_expired_totals(visits, expired_totals)
        .groupBy("zone_id")
        .agg(
            count_if(is_within_period(start, end)).alias("visit_count"),
            mean_dwell().alias("avg_dwell_seconds"),
        )
    )
    return join_zones(totals, zones)


def build_all_reports(measures: DataFrame, zone_id: int) -> dict[Route, DataFrame]:
    """Build the four reports from the output of :func:`zone_measures`."""
    count_col = "visit_count"
    mean_col = "avg_dwell_seconds"
    visited_zones = measures.where(col(count_col) > 0)
    return {
        VISITS_PER_ZONE: distinct_report_rows(visited_zones, count_col),
        VISITS_IN_ZONE: _single_row_or_nulls(
            filter_zone(visited_zones, zone_id), count_col
        ),
        DWELL_PER_ZONE: truncate_measure(
            distinct_report_rows(measures, mean_col), mean_col
        ),
        DWELL_IN_ZONE: truncate_measure(
            _single_row_or_nulls(filter_zone(measures, zone_id), mean_col), mean_col
        ),
    }


def report_to_json(report: DataFrame, route: Route) -> DataFrame:
    """Serialize a report (at most one row per zone) into a single row with the ``route`` and JSON ``response``."""
    name_col, value_col = report.columns
    records = sort_array(
        collect_list(
            make_struct(**{route.name_key: name_col, route.value_key: value_col})
        )
    )
    response = to_json(
        make_struct(**{ROWS_KEY: records}), {"ignoreNullFields": "false"}
    )
    return report.agg(response.alias("response")).select(
        lit(route.path).alias("route"), "response"
    )
