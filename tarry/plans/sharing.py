"""Jobs that export data to, or import data from, other systems."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tarry import schemas
from tarry.functions.macs import daily_pseudonym
from tarry.functions.times import date_of
from tarry.operators import messages, signals
from tarry.operators.visits import filter_period, filter_zone, join_zones
from tarry.plans.reports import DEFAULT_END, DEFAULT_START, DEFAULT_ZONE_ID
from tarry.sources.exports import export
from tarry.sources.folders import output_path
from tarry.sources.inputs import scan_table

# Placeholder for trying out the job. It is public, so anyone can recompute tokens generated with it.
EXAMPLE_SECRET = "example-secret"

_log = logging.getLogger(__name__)


def export_period_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
) -> DataFrame:
    """Export a period's visits, enriched with zone name and breed, to ``period_visits`` as JSON Lines."""
    zones = scan_table(spark, data_dir, "zones").join(
        scan_table(spark, data_dir, "animals"), "animal_id", "left"
    )
    visits = filter_period(scan_table(spark, data_dir, "visits"), start, end)
    enriched = visits.join(zones, "zone_id").select(
        *schemas.VISITS.names, "zone_name", "breed"
    )
    return export(enriched, f"{output_path(spark, output_dir)}/period_visits", "json")


def list_zone_visits(
    spark: SparkSession,
    data_dir: str,
    zone_id: int = DEFAULT_ZONE_ID,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
) -> DataFrame:
    """List the visits included in a zone's visit count for a period."""
    visits = filter_period(
        filter_zone(scan_table(spark, data_dir, "visits"), zone_id), start, end
    )
    return join_zones(visits, scan_table(spark, data_dir, "zones")).select(
        *schemas.VISITS.names, "zone_name"
    )


def pseudonymize_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str = EXAMPLE_SECRET,
) -> DataFrame:
    """Export visits to ``shared_visits``, replacing each MAC address with a token that rotates daily."""
    if secret == EXAMPLE_SECRET:
        _log.warning(
            "Using the example secret: pass one of your own before sharing the result"
        )
    token = daily_pseudonym("mac", date_of("entered_at"), secret).alias("device_token")
    visits = scan_table(spark, data_dir, "visits")
    pseudonymized = visits.select(
        "visit_id", token, "zone_id", "entered_at", "exited_at", "dwell_seconds"
    )
    return export(pseudonymized, f"{output_path(spark, output_dir)}/shared_visits")


def write_probe_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the probe archive to ``probe_lines`` in the sensors' text format, for replay elsewhere."""
    probes = signals.filter_complete_probes(scan_table(spark, data_dir, "probes"))
    lines = probes.select(messages.format_probe_line().alias("value"))
    return export(lines, f"{output_path(spark, output_dir)}/probe_lines", "text")


def write_sightings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sightings from the probe archive to ``sighting_lines`` in the streaming job's text format."""
    sightings = signals.window_signal_stats(
        signals.filter_complete_probes(scan_table(spark, data_dir, "probes"))
    )
    lines = sightings.select(messages.format_sighting_line().alias("value"))
    return export(lines, f"{output_path(spark, output_dir)}/sighting_lines", "text")


def write_visit_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored visits to ``visit_messages`` as JSON, and return them as a consumer would parse them."""
    payloads = scan_table(spark, data_dir, "visits").select(
        messages.format_visit_message().alias("value")
    )
    exported = export(
        payloads, f"{output_path(spark, output_dir)}/visit_messages", "text"
    )
    return messages.parse_visit_messages(exported, "value").select(
        schemas.VISIT_VALUE_COLUMNS
    )


def read_visit_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the posted visit messages into typed columns, marking each ``ok`` or ``malformed``."""
    parsed = messages.parse_visit_messages(
        scan_table(spark, data_dir, "visit_messages")
    )
    return parsed.select("message_id", "status", *schemas.VISIT_VALUE_COLUMNS)
