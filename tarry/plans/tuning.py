"""Jobs for tuning the presence rules: measure their effect on the results and compare alternative values."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    session_window,
    when,
)

from tarry.functions.times import elapsed_seconds
from tarry.operators import sessions, signals
from tarry.operators.messages import read_sightings
from tarry.operators.sweeps import sweep_thresholds
from tarry.rules import DEFAULT_RULES, PresenceRules
from tarry.schemas import ZONE_DEVICE_KEYS
from tarry.sources.inputs import scan_table


def presence_funnel(
    spark: SparkSession, data_dir: str, rules: PresenceRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each zone's probe-to-visit funnel and the share of detected devices that have a visit."""
    probes = signals.filter_complete_probes(scan_table(spark, data_dir, "probes"))
    sightings = signals.window_signal_stats(probes, rules.window_seconds)
    # Sightings below the thresholds are sessionized too, separately, so one pass yields every count.
    is_valid = col("is_valid")
    session = session_window(
        "seen_at", f"{sessions.session_gap_micros(rules.timeout_seconds)} microseconds"
    )
    by_session = sightings.withColumn("is_valid", signals.is_present(rules)).groupBy(
        *ZONE_DEVICE_KEYS, is_valid, session
    )
    by_session = by_session.agg(
        F.sum("probe_count").alias("probes"), F.count("*").alias("sighting_count")
    )
    stage_aggs = {
        "probe_count": F.sum("probes"),
        "sighting_count": F.sum("sighting_count"),
        "valid_count": F.sum(when(is_valid, col("sighting_count")).otherwise(0)),
        "session_count": count_if(is_valid),
        "visit_count": count_if(is_valid & sessions.is_visit()),
    }
    by_device = by_session.groupBy(ZONE_DEVICE_KEYS).agg(
        *(expr.alias(name) for name, expr in stage_aggs.items())
    )
    funnel = by_device.groupBy("zone_id").agg(
        *(F.sum(name).alias(name) for name in stage_aggs),
        F.count("*").alias("heard_devices"),
        count_if(col("visit_count") > 0).alias("visiting_devices"),
    )
    return funnel.withColumn(
        "stop_rate", col("visiting_devices") / col("heard_devices")
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    min_rssis: Sequence[int] = (-90, -85, -80, -75, -70),
    min_counts: Sequence[int] = (1, 3, 5),
) -> DataFrame:
    """Compute visit count and dwell time for each combination of RSSI and probe count thresholds."""
    sightings = signals.window_signal_stats(
        signals.filter_complete_probes(scan_table(spark, data_dir, "probes"))
    )
    return sweep_thresholds(sightings, sorted(set(product(min_rssis, min_counts))))


def timeout_sweep(
    spark: SparkSession,
    data_dir: str,
    timeouts: Sequence[int] = (30, 60, 120, 300, 600),
) -> DataFrame:
    """Compute visit count and dwell time per zone for each session timeout."""
    valid_sightings = signals.filter_presence(
        read_sightings(scan_table(spark, data_dir, "sighting_lines"))
    )
    # A longer timeout can only merge the sessions of a shorter one, so sessionize the lines just once.
    base_sessions = sessions.sessionize_lines(valid_sightings, min(timeouts))
    exploded = base_sessions.withColumn(
        "timeout_seconds", explode(lit(sorted(set(timeouts))))
    )
    merged = sessions.merge_sessions(
        exploded, col("timeout_seconds"), [*ZONE_DEVICE_KEYS, "timeout_seconds"]
    )
    return merged.groupBy("timeout_seconds", "zone_id").agg(
        F.count("*").alias("session_count"),
        count_if(sessions.is_visit()).alias("visit_count"),
        avg(elapsed_seconds()).alias("avg_dwell_seconds"),
    )


def learn_presence_thresholds(
    spark: SparkSession,
    data_dir: str,
    lowest: int = -95,
    highest: int = -50,
    rules: PresenceRules = DEFAULT_RULES,
) -> DataFrame:
    """Learn the RSSI threshold that best separates near and far devices for each sensor.

    The threshold is the integer dBm value in the given range that minimizes within-class variance
    (Otsu's method). It is null if no value splits the sightings into two non-empty classes.
    """
    sightings = read_sightings(scan_table(spark, data_dir, "sighting_lines"))
    rssi_bin = floor(least(greatest("mean_rssi", lit(lowest - 1)), lit(highest))).cast(
        "int"
    )
    histogram = (
        sightings.where(col("probe_count") >= rules.min_count)
        .groupBy("zone_id", rssi_bin.alias("level"))
        .agg(
            F.count("*").alias("lines"),
            F.sum("mean_rssi").alias("rssi_sum"),
            count_if(col("mean_rssi") >= rules.min_rssi).alias("default_near"),
        )
    )

    zone_window = Window.partitionBy("zone_id").orderBy("level")

    def compute_class_stats(start: int, end: int) -> tuple[Column, Column]:
        count = F.sum("lines").over(zone_window.rowsBetween(start, end))
        return (
            count,
            F.sum("rssi_sum").over(zone_window.rowsBetween(start, end)) / count,
        )

    far_count, far_mean = compute_class_stats(Window.unboundedPreceding, -1)
    near_count, near_mean = compute_class_stats(
        Window.currentRow, Window.unboundedFollowing
    )
    # Maximizing between-class variance minimizes within-class variance. Null if the far class is empty.
    separation = (near_mean - far_mean) ** 2 * near_count * far_count
    splits = histogram.withColumns({"near": near_count, "separation": separation})
    return splits.groupBy("zone_id").agg(
        F.sum("lines").alias("sighting_count"),
        F.sum("default_near").alias("default_near_count"),
        max_by("level", "separation").alias("threshold"),
        max_by("near", "separation").alias("near_count"),
    )
