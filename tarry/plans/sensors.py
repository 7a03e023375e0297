"""Sensor health jobs: probe loss, delivery lag, signal drift and double counting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit

from tarry.functions.times import SECOND, date_of
from tarry.operators import frames, quantiles, signals
from tarry.operators.overlaps import zone_overlaps
from tarry.operators.sketches import frequent_devices
from tarry.rules import DEFAULT_RULES
from tarry.sources.folders import materialize
from tarry.sources.inputs import scan_table

_SENSOR_DAY = ["zone_id", "probe_date"]


def cap_recent_probes(
    spark: SparkSession,
    data_dir: str,
    buffer_size: int = frames.BUFFER_SIZE,
    flush_seconds: int = frames.FLUSH_SECONDS,
) -> DataFrame:
    """Simulate a bounded sensor buffer by keeping the latest ``buffer_size`` probes per zone and flush interval."""
    probes = signals.filter_complete_probes(scan_table(spark, data_dir, "probes"))
    return frames.cap_recent_probes(probes, "probe_id", buffer_size, flush_seconds)


def buffer_overflow_loss(
    spark: SparkSession,
    data_dir: str,
    buffer_size: int = frames.BUFFER_SIZE,
    flush_seconds: int = frames.FLUSH_SECONDS,
) -> DataFrame:
    """Count, per sensor and day, the probes that buffer overflow would drop and the devices missed entirely."""
    probes = signals.filter_complete_probes(scan_table(spark, data_dir, "probes"))
    ranked = frames.rank_in_flush(probes, "probe_id", buffer_size + 1, flush_seconds)
    recency = col("recency")
    count_exprs = {
        "probe_count": count("*"),
        "flush_count": count_if(recency == 1),
        "overflow_count": count_if(recency == buffer_size + 1),
        "dropped_count": count_if(recency.isNull() | (recency > buffer_size)),
    }
    per_device = ranked.groupBy("zone_id", date_of("flush").alias("probe_date"), "mac")
    per_device = per_device.agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    lost_devices = count_if(col("dropped_count") == col("probe_count")).alias(
        "lost_devices"
    )
    return per_device.groupBy(_SENSOR_DAY).agg(
        *(F.sum(name).alias(name) for name in count_exprs), lost_devices
    )


def delivery_lag(
    spark: SparkSession,
    data_dir: str,
    allowed_delay_seconds: int = signals.ALLOWED_DELAY_SECONDS,
) -> DataFrame:
    """Compute probe delivery lag per sensor, to help set the allowed lateness of a streaming job.

    Redelivered probes are deduplicated, and the quantiles are exact to the microsecond.
    """
    probes = scan_table(spark, data_dir, "probes").where(col("zone_id").isNotNull())
    deduplicated = probes.select(
        "probe_id", "zone_id", signals.delivery_lag_micros().alias("lag")
    ).distinct()
    lags = materialize(deduplicated.drop("probe_id"), bulk=True)
    totals = lags.groupBy("zone_id").agg(
        count("*").alias("probe_count"),
        count_if(col("lag") > allowed_delay_seconds * SECOND).alias("late_count"),
        count_if(col("lag") < 0).alias("early_count"),
        F.max("lag").alias("max_lag_us"),
    )
    percentiles = {"p50_lag_us": 50, "p99_lag_us": 99}
    lag_stats = totals.join(
        quantiles.high_cardinality_quantiles(lags, ["zone_id"], "lag", percentiles),
        "zone_id",
    )
    return lag_stats.select(
        "zone_id",
        "probe_count",
        "late_count",
        "early_count",
        *percentiles,
        "max_lag_us"
    )


def signal_drift(
    spark: SparkSession,
    data_dir: str,
    min_shift_db: int = 3,
    min_rssi: float = DEFAULT_RULES.min_rssi,
) -> DataFrame:
    """Flag day-over-day drift in each sensor's median RSSI, which affects presence detection."""
    probes = signals.filter_complete_probes(
        scan_table(spark, data_dir, "probes")
    ).withColumn("probe_date", date_of("ts"))
    daily_stats = (
        quantiles.histogram(probes, _SENSOR_DAY, "rssi")
        .groupBy(_SENSOR_DAY)
        .agg(
            F.sum("count").alias("probe_count"),
            quantiles.quantile("rssi", 50).alias("median_rssi"),
            quantiles.share(col("rssi") >= min_rssi).alias("strong_share"),
        )
    )
    previous_median = lag("median_rssi").over(
        Window.partitionBy("zone_id").orderBy("probe_date")
    )
    with_shift = daily_stats.withColumn(
        "shift_db", col("median_rssi").cast("bigint") - previous_median
    )
    return with_shift.withColumn(
        "drifting", coalesce(F.abs("shift_db") >= min_shift_db, lit(False))
    )


def approx_chatty_devices(
    spark: SparkSession, data_dir: str, min_share: float = 0.015
) -> DataFrame:
    """Find approximate heavy hitters: devices that dominate a sensor's traffic and evict others from its buffer.

    With the default ``min_share``, returns every device with at least 2% of a zone's probes and none with under 1%.
    """
    return frequent_devices(
        signals.filter_complete_probes(scan_table(spark, data_dir, "probes")), min_share
    )


def overlapping_zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone pairs whose sensors detect the same device at the same time, inflating both zones' counts."""
    return zone_overlaps(scan_table(spark, data_dir, "visits"))
