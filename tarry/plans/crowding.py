"""Zone occupancy and dwell time metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, length, percentile_approx

from tarry.functions.binary import bit_mask
from tarry.functions.columns import make_struct
from tarry.functions.times import MINUTE, date_of, week_start_date
from tarry.operators import quantiles
from tarry.operators.occupancy import occupancy_at_entries, occupancy_at_ticks
from tarry.operators.visits import filter_valid_visits
from tarry.sources.inputs import scan_table


def occupancy_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices in each zone at every minute boundary, omitting minutes with zero occupancy."""
    counts = occupancy_at_ticks(scan_table(spark, data_dir, "visits"), MINUTE)
    return counts.withColumnRenamed("tick_at", "minute_at")


def peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone's daily peak of concurrent devices and the entry time at which it was first reached."""
    entries = occupancy_at_entries(scan_table(spark, data_dir, "visits"))
    peak_sort_key = make_struct(fewer=-col("device_count"), at="entered_at")
    return entries.groupBy("zone_id", date_of("entered_at").alias("entry_date")).agg(
        F.max("device_count").alias("peak_devices"),
        F.min(peak_sort_key)["at"].alias("peak_at"),
    )


def dwell_by_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean dwell time per zone by the number of other devices present at entry, bucketed as 0, 1, 2, 4, 8..."""
    entries = occupancy_at_entries(scan_table(spark, data_dir, "visits"))
    other_devices = col("device_count") - 1
    highest_bit = bit_mask(length(F.bin(other_devices)) - 1)
    return entries.groupBy(
        "zone_id", least(other_devices, highest_bit).alias("crowd_band")
    ).agg(
        F.sum("visit_count").alias("visit_count"),
        (F.sum("elapsed_sum") / F.sum("visit_count")).alias("avg_elapsed_seconds"),
    )


def dwell_percentiles(
    spark: SparkSession, data_dir: str, brief_seconds: int = 60
) -> DataFrame:
    """Compute exact dwell time percentiles and the share of brief visits per zone."""
    duration_col = "elapsed_seconds"
    durations = quantiles.histogram(
        filter_valid_visits(scan_table(spark, data_dir, "visits")),
        ["zone_id"],
        duration_col,
    )
    return durations.groupBy("zone_id").agg(
        F.sum("count").alias("visit_count"),
        *(
            quantiles.quantile(duration_col, percent).alias(f"p{percent}_seconds")
            for percent in (25, 50, 75, 95)
        ),
        F.max(duration_col).alias("max_seconds"),
        quantiles.share(col(duration_col) < brief_seconds).alias("brief_share"),
    )


def approx_dwell_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2_000
) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time per zone and week in a single shuffle.

    Each estimate is an observed value, with a relative rank error of at most about ``1 / accuracy``.
    """
    percents = (50, 90, 99)
    estimates = percentile_approx(
        "elapsed_seconds", [percent / 100 for percent in percents], accuracy
    )
    visits = filter_valid_visits(scan_table(spark, data_dir, "visits"))
    return visits.groupBy(
        "zone_id", week_start_date("entry_date").alias("week_start")
    ).agg(
        count("*").alias("visit_count"),
        *(
            estimates[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(percents)
        ),
    )
