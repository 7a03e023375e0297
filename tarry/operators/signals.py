"""Aggregate probes into sightings per zone and device, and apply the presence filter."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, window, window_time

from tarry.functions.times import SECOND, elapsed_micros
from tarry.rules import DEFAULT_RULES, PresenceRules
from tarry.schemas import ZONE_DEVICE_KEYS

# Probes that arrive more than this long after their event time are too late for the streaming jobs.
ALLOWED_DELAY_SECONDS = 10
PREVIEW_ROWS = 10


def filter_complete_probes(probes: DataFrame) -> DataFrame:
    """Return the archived probes with non-null ``zone_id``, ``mac`` and ``rssi``."""
    return probes.where(
        col("zone_id").isNotNull() & col("mac").isNotNull() & col("rssi").isNotNull()
    )


def delivery_lag_micros() -> Column:
    """Return the microseconds from a probe's event time to its arrival. Clock skew can make this negative."""
    return elapsed_micros("ts", "received_at")


def is_late_arrival(allowed_delay_seconds: int = ALLOWED_DELAY_SECONDS) -> Column:
    """Check whether a probe arrived more than ``allowed_delay_seconds`` after its event time."""
    return delivery_lag_micros() > allowed_delay_seconds * SECOND


def _signal_aggregates() -> list[Column]:
    return [avg("rssi").alias("mean_rssi"), count("*").alias("probe_count")]


def signal_stats(probes: DataFrame) -> DataFrame:
    """Return the all-time ``mean_rssi`` and ``probe_count`` per zone and device."""
    return probes.groupBy(ZONE_DEVICE_KEYS).agg(*_signal_aggregates())


def window_signal_stats(
    probes: DataFrame, window_seconds: int = DEFAULT_RULES.window_seconds
) -> DataFrame:
    """Return one sighting per zone, device and tumbling window of ``ts``, with the window end as ``seen_at``.

    Streaming input needs a watermark on ``ts``. The watermark propagates through ``event_time``, the
    last microsecond of the window, so that a session window can be applied downstream.
    """
    stats = probes.groupBy(
        *ZONE_DEVICE_KEYS, window("ts", f"{window_seconds} seconds")
    ).agg(*_signal_aggregates())
    event_time = (
        [window_time("window").alias("event_time")] if probes.isStreaming else []
    )
    seen_at = col("window.end").alias("seen_at")
    return stats.select(
        *ZONE_DEVICE_KEYS, seen_at, "mean_rssi", "probe_count", *event_time
    )


def is_present(rules: PresenceRules = DEFAULT_RULES) -> Column:
    """Check whether a sighting meets the RSSI and probe count thresholds. Both are inclusive."""
    return (col("mean_rssi") >= rules.min_rssi) & (
        col("probe_count") >= rules.min_count
    )


def filter_presence(
    sightings: DataFrame, rules: PresenceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the sightings that meet the presence thresholds and so open or extend a session."""
    return sightings.where(is_present(rules))


def preview_sightings(sightings: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` sightings per window, ordered by zone and MAC address and numbered in ``row_no``."""
    row_number = F.row_number().over(
        Window.partitionBy("seen_at").orderBy(ZONE_DEVICE_KEYS)
    )
    return sightings.withColumn("row_no", row_number).where(col("row_no") <= limit)
