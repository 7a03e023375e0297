"""Batch jobs for the probe-to-visit pipeline, both individual stages and end-to-end runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tarry.functions.times import elapsed_seconds, seconds_of_day
from tarry.operators import messages, sessions, signals
from tarry.operators.reports import avg_dwell_per_zone
from tarry.rules import DEFAULT_RULES, PresenceRules
from tarry.schemas import VISIT_NATURAL_KEY
from tarry.sources.inputs import scan_table

DEFAULT_MOMENT = datetime(2024, 5, 1, 14)


def probes_to_dwell_report(
    spark: SparkSession, data_dir: str, rules: PresenceRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the average dwell time per zone directly from the probe archive."""
    probes = signals.filter_complete_probes(scan_table(spark, data_dir, "probes"))
    return avg_dwell_per_zone(
        sessions.probes_to_visits(probes, rules), scan_table(spark, data_dir, "zones")
    )


def parse_probe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw probe lines into typed columns, with a rejection reason for each invalid line."""
    parsed = messages.parse_probe_lines(scan_table(spark, data_dir, "probe_lines"))
    return parsed.select("line_id", "ts", "status", "zone_id", "mac", "rssi")


def parse_sighting_lines(
    spark: SparkSession, data_dir: str, rules: PresenceRules = DEFAULT_RULES
) -> DataFrame:
    """Parse and timestamp sighting lines, and classify each as ``present``, ``weak`` or ``malformed``."""
    parsed = messages.parse_sighting_lines(
        scan_table(spark, data_dir, "sighting_lines")
    )
    status = (
        when(~messages.is_ok(), col("status"))
        .when(signals.is_present(rules), "present")
        .otherwise("weak")
    )
    return messages.add_sighting_timestamps(parsed).select(
        "line_id",
        status.alias("status"),
        "zone_id",
        "mac",
        "mean_rssi",
        "probe_count",
        "seen_at",
        "seen_at_text",
    )


def signal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean RSSI and probe count per zone and device over the whole archive."""
    return signals.signal_stats(
        signals.filter_complete_probes(scan_table(spark, data_dir, "probes"))
    )


def window_signal_stats(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = DEFAULT_RULES.window_seconds,
) -> DataFrame:
    """Aggregate archived probes into sightings by time window, including weak sightings."""
    probes = signals.filter_complete_probes(scan_table(spark, data_dir, "probes"))
    return signals.window_signal_stats(probes, window_seconds)


def filter_presence(
    spark: SparkSession, data_dir: str, rules: PresenceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the sightings from the probe archive that meet the presence thresholds."""
    return signals.filter_presence(
        window_signal_stats(spark, data_dir, rules.window_seconds), rules
    )


def preview_sightings(
    spark: SparkSession, data_dir: str, rows: int = signals.PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``rows`` sightings of each window, as a monitoring console would show them."""
    preview = signals.preview_sightings(window_signal_stats(spark, data_dir), rows)
    return preview.select(
        "seen_at", "row_no", "zone_id", "mac", "mean_rssi", "probe_count"
    )


def close_visits(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    rules: PresenceRules = DEFAULT_RULES,
) -> DataFrame:
    """Build visits from the probe archive. If ``as_of`` is set, return only those that had timed out by then."""
    probes = signals.filter_complete_probes(scan_table(spark, data_dir, "probes"))
    return sessions.close_visits(
        sessions.probes_to_sessions(probes, rules), rules, as_of
    )


def probe_lines_to_visits(
    spark: SparkSession, data_dir: str, rules: PresenceRules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild visits from raw probe lines in batch, including lines that arrived too late for the streaming job."""
    probes = messages.parse_probe_lines(
        scan_table(spark, data_dir, "probe_lines")
    ).where(messages.is_ok())
    return sessions.probes_to_visits(probes, rules)


def sessionize_sightings(
    spark: SparkSession, data_dir: str, rules: PresenceRules = DEFAULT_RULES
) -> DataFrame:
    """Group published sightings into sessions with their first readings, including single-sighting sessions."""
    present = signals.filter_presence(
        messages.read_sightings(scan_table(spark, data_dir, "sighting_lines")), rules
    )
    return sessions.sessionize_lines(present, rules.timeout_seconds).select(
        *VISIT_NATURAL_KEY,
        "exited_at",
        "sighting_count",
        "first_mean_rssi",
        "first_probe_count",
    )


def active_devices(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_MOMENT,
    rules: PresenceRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the sessions open at ``as_of`` per zone and device, with the seconds until each times out."""
    present = signals.filter_presence(
        messages.read_sightings(scan_table(spark, data_dir, "sighting_lines")), rules
    )
    return sessions.active_devices(present, as_of, rules.timeout_seconds)


def legacy_mode_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build visits with the legacy logic, for comparison with older stored visits.

    Sightings have no minimum probe count, and dwell time ignores the date. ``elapsed_seconds`` is
    the actual duration.
    """
    sightings = messages.read_sightings(scan_table(spark, data_dir, "sighting_lines"))
    strong_sightings = sightings.where(col("mean_rssi") >= DEFAULT_RULES.min_rssi)
    return sessions.drop_single_sightings(
        sessions.sessionize_lines(strong_sightings)
    ).select(
        *VISIT_NATURAL_KEY,
        "exited_at",
        seconds_of_day("entered_at").alias("entry_second"),
        seconds_of_day("exited_at").alias("exit_second"),
        sessions.dwell_seconds("time_of_day").alias("dwell_seconds"),
        elapsed_seconds().alias("elapsed_seconds"),
    )
