"""Jobs that process the raw radio captures in the ``frames`` table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tarry.operators import frames
from tarry.operators.messages import format_probe_line
from tarry.operators.reports import zone_summary
from tarry.operators.sessions import probes_to_visits
from tarry.rules import DEFAULT_RULES, PresenceRules
from tarry.sources.exports import export_once, export_compacted
from tarry.sources.folders import output_path
from tarry.sources.inputs import scan_table


def frames_to_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid probe request into a probe with its zone, MAC address, RSSI and timestamp."""
    probes = frames.frames_to_probes(scan_table(spark, data_dir, "frames"))
    return probes.select("frame_id", "zone_id", "mac", "rssi", "ts")


def frames_to_probe_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buffer_size: int = frames.BUFFER_SIZE,
    flush_seconds: int = frames.FLUSH_SECONDS,
) -> DataFrame:
    """Simulate the sensors by publishing one text line per probe request not dropped by buffer overflow.

    Writes the text to ``lines``, the same lines with their frame ID and timestamp to ``published``, and captures
    of the wrong size or without a zone to ``rejected_captures``.
    """
    output = output_path(spark, output_dir)
    captures = scan_table(spark, data_dir, "frames")
    export_compacted(frames.rejected_captures(captures), f"{output}/rejected_captures")
    probes = frames.cap_recent_probes(
        frames.frames_to_probes(captures), "frame_id", buffer_size, flush_seconds
    )
    lines = probes.select("frame_id", "ts", format_probe_line().alias("value"))
    published = export_once(lines, f"{output}/published")
    export_once(published.select("value"), f"{output}/lines", "text")
    return published


def frames_to_zone_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: PresenceRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full pipeline in one batch, from radio captures to visit count and average dwell time per zone.

    Sensor buffer limits are not applied. Writes ``rejected_captures`` and ``visits``, and reports from the latter.
    """
    output = output_path(spark, output_dir)
    captures = scan_table(spark, data_dir, "frames")
    export_compacted(frames.rejected_captures(captures), f"{output}/rejected_captures")
    visits = export_once(
        probes_to_visits(frames.frames_to_probes(captures), rules), f"{output}/visits"
    )
    return zone_summary(visits, scan_table(spark, data_dir, "zones"))


def decode_radio_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the radio header and the two trailing counters of each complete capture."""
    captures = frames.filter_complete_captures(scan_table(spark, data_dir, "frames"))
    return frames.decode_radio_header(captures).select("frame_id", *frames.RADIO_FIELDS)


def decode_frame_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the frame control fields and the sender MAC address of each complete capture."""
    captures = frames.filter_complete_captures(scan_table(spark, data_dir, "frames"))
    decoded = frames.extract_mac(frames.decode_frame_control(captures))
    return decoded.select("frame_id", "mac", *frames.FRAME_CONTROL_FIELDS)


def frame_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's frame type distribution, as counts and as shares of its captures."""
    decoded = frames.decode_frame_control(
        frames.filter_valid_captures(scan_table(spark, data_dir, "frames"))
    )
    type_counts = decoded.groupBy("zone_id", *frames.FRAME_CONTROL_FIELDS).agg(
        count("*").alias("frame_count")
    )
    zone_total = F.sum("frame_count").over(Window.partitionBy("zone_id"))
    return type_counts.withColumn("zone_share", col("frame_count") / zone_total)


def extract_requested_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sender MAC address and the requested SSID from each probe request."""
    requests = frames.filter_probe_requests(
        frames.filter_complete_captures(scan_table(spark, data_dir, "frames"))
    )
    with_ssid = frames.extract_ssid(frames.extract_mac(requests))
    return with_ssid.select("frame_id", "mac", "stated_length", "ssid_hex", "ssid")


def channel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage statistics per sensor and channel, to help choose channels for channel hopping.

    ``exclusive_devices`` counts the devices that the sensor detected only on that channel.
    """
    probes = frames.decode_radio_header(
        frames.frames_to_probes(scan_table(spark, data_dir, "frames"))
    )
    device_channels = probes.groupBy("zone_id", "mac", "channel").agg(
        count("*").alias("probes"), F.sum("rssi").alias("rssi_sum")
    )
    # Each window partition has at most 16 rows, one per channel number.
    device_channels = device_channels.withColumn(
        "channels", count("*").over(Window.partitionBy("zone_id", "mac"))
    )
    return device_channels.groupBy("zone_id", "channel").agg(
        F.sum("probes").alias("probe_count"),
        (F.sum("rssi_sum") / F.sum("probes")).alias("mean_rssi"),
        count("*").alias("device_count"),
        count_if(col("channels") == 1).alias("exclusive_devices"),
    )
