"""Jobs that run the four reports on stored visits, answer report requests in bulk and render reports as JSON."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr, translate

from tarry.operators import reports
from tarry.operators.messages import nullify_accepted_bodies, is_ok
from tarry.operators.requests import answer_requests, parse_requests
from tarry.sources.exports import export_once, export_compacted
from tarry.sources.folders import materialize, output_path
from tarry.sources.inputs import scan_expired, scan_table

# Default reporting period and zone.
DEFAULT_START = datetime(2024, 3, 16, 14)
DEFAULT_END = datetime(2024, 4, 13, 14)
DEFAULT_ZONE_ID = 2


def visits_per_zone(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
) -> DataFrame:
    """Count the visits per zone that fall entirely between ``start`` and ``end``."""
    visits = scan_table(spark, data_dir, "visits")
    zones = scan_table(spark, data_dir, "zones")
    return reports.visits_per_zone(visits, zones, start, end)


def visits_in_zone(
    spark: SparkSession,
    data_dir: str,
    zone_id: int = DEFAULT_ZONE_ID,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
) -> DataFrame:
    """Count the visits in one zone that fall entirely between ``start`` and ``end``."""
    visits = scan_table(spark, data_dir, "visits")
    zones = scan_table(spark, data_dir, "zones")
    return reports.visits_in_zone(visits, zones, zone_id, start, end)


def avg_dwell_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average recorded dwell time per zone over all history, in whole seconds."""
    visits = scan_table(spark, data_dir, "visits")
    zones = scan_table(spark, data_dir, "zones")
    return reports.avg_dwell_per_zone(visits, zones, scan_expired(spark, data_dir))


def avg_dwell_in_zone(
    spark: SparkSession, data_dir: str, zone_id: int = DEFAULT_ZONE_ID
) -> DataFrame:
    """Compute the average recorded dwell time in one zone over all history, in whole seconds."""
    visits = scan_table(spark, data_dir, "visits")
    zones = scan_table(spark, data_dir, "zones")
    return reports.avg_dwell_in_zone(
        visits, zones, zone_id, scan_expired(spark, data_dir)
    )


def render_report_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone_id: int = DEFAULT_ZONE_ID,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
) -> DataFrame:
    """Export the four reports as JSON documents for dashboards.

    Each is written as UTF-8 text to its own partition directory under ``documents``.
    """
    visits = scan_table(spark, data_dir, "visits")
    zones = scan_table(spark, data_dir, "zones")
    measures = materialize(
        reports.zone_measures(visits, zones, start, end, scan_expired(spark, data_dir))
    )
    rendered = (
        reports.report_to_json(report, route)
        for route, report in reports.build_all_reports(measures, zone_id).items()
    )
    report_name = translate(substr("route", lit(2)), "/", "-").alias("report")
    responses = reduce(DataFrame.union, rendered).select(
        report_name, col("response").alias("value")
    )
    documents = export_once(
        responses,
        f"{output_path(spark, output_dir)}/documents",
        "text",
        partition_by=["report"],
    )
    route = concat(lit("/"), translate("report", "-", "/"))
    return documents.select(route.alias("route"), col("value").alias("response"))


def answer_report_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer every request in the ``report_requests`` table in one batch.

    Writes the results to ``answers``, and the route and body of each invalid request to
    ``rejected_requests``.
    """
    output = output_path(spark, output_dir)
    raw_requests = scan_table(spark, data_dir, "report_requests")
    requests = materialize(nullify_accepted_bodies(parse_requests(raw_requests)))
    export_compacted(
        requests.where(~is_ok()).select(raw_requests.columns),
        f"{output}/rejected_requests",
    )
    visits = scan_table(spark, data_dir, "visits")
    zones = scan_table(spark, data_dir, "zones")
    return export_once(
        answer_requests(requests, visits, zones, scan_expired(spark, data_dir)),
        f"{output}/answers",
    )
