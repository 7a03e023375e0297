"""Audience metrics: distinct devices, new and returning devices, randomized MACs and stationary devices."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tarry.functions.columns import make_struct
from tarry.functions.macs import address_kind
from tarry.functions.times import week_start_date
from tarry.operators.sketches import audience_overlaps, device_sketch
from tarry.operators.visits import (
    JOURNEY_KEYS,
    filter_dated_visits,
    filter_entered_since,
    filter_zoned_visits,
)
from tarry.schemas import BIGINT, BINARY, DATE, schema
from tarry.sources.folders import materialize, output_path
from tarry.sources.inputs import scan_table
from tarry.sources.table import Table

DAILY_AUDIENCES = schema(zone_id=BIGINT, entry_date=DATE, visits=BIGINT, sketch=BINARY)


def daily_new_and_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, new and returning devices per day, with an exact rolling seven-day distinct count."""
    device_days = (
        filter_dated_visits(scan_table(spark, data_dir, "visits"))
        .select(JOURNEY_KEYS)
        .distinct()
    )
    device_window = Window.partitionBy("mac").orderBy("entry_date")
    # Each row covers seven days or ends at the device's next active day, so no device is counted twice.
    days_covered = least(
        datediff(lead("entry_date").over(device_window), "entry_date"), lit(7)
    )
    is_new = lag("entry_date").over(device_window).isNull()
    coverage = device_days.select(
        "entry_date", is_new.alias("is_new"), days_covered.alias("days")
    )
    totals = coverage.groupBy(coverage.columns).count()
    exploded = totals.withColumn("age", explode(sequence(lit(0), col("days") - 1)))

    same_day_count = when(col("age") == 0, col("count")).otherwise(0)
    attendance = exploded.groupBy(
        date_add("entry_date", col("age")).alias("entry_date")
    ).agg(
        F.sum(same_day_count).alias("device_count"),
        F.sum(when(col("is_new"), same_day_count).otherwise(0)).alias("new_devices"),
        F.sum(when(~col("is_new"), same_day_count).otherwise(0)).alias(
            "returning_devices"
        ),
        F.sum("count").alias("devices_7d"),
    )
    return attendance.where(col("device_count") > 0)


def return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of devices grouped by the week they were first seen."""
    visits = filter_dated_visits(scan_table(spark, data_dir, "visits"))
    device_weeks = visits.select(
        "mac", week_start_date("entry_date").alias("week")
    ).distinct()
    device_weeks = device_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("mac"))
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = device_weeks.groupBy("cohort_week", weeks_later).agg(
        count("*").alias("device_count")
    )
    cohorts = counts.withColumn(
        "cohort_size", F.max("device_count").over(Window.partitionBy("cohort_week"))
    )
    return cohorts.withColumn("return_rate", col("device_count") / col("cohort_size"))


def randomized_mac_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of visits by MAC address kind. Randomized MACs make device counts less reliable."""
    device_days = (
        filter_dated_visits(scan_table(spark, data_dir, "visits"))
        .groupBy(JOURNEY_KEYS)
        .count()
    )
    counts_by_kind = device_days.groupBy(
        "entry_date", address_kind("mac").alias("address_kind")
    ).agg(F.sum("count").alias("visit_count"), count("*").alias("device_count"))
    day_total = F.sum("visit_count").over(Window.partitionBy("entry_date"))
    return counts_by_kind.withColumn("visit_share", col("visit_count") / day_total)


def stationary_devices(
    spark: SparkSession, data_dir: str, min_days: int = 5, min_home_share: float = 0.75
) -> DataFrame:
    """Find likely fixed equipment counted as visitors: devices seen on many days, mostly in a single zone."""
    daily_counts = (
        filter_zoned_visits(scan_table(spark, data_dir, "visits"))
        .groupBy(*JOURNEY_KEYS, "zone_id")
        .count()
    )
    # Each device now has at most one row per zone and date, so the remaining steps share one shuffle by MAC.
    by_device = daily_counts.repartition("mac")
    with_zone_totals = by_device.withColumn(
        "zone_visits", F.sum("count").over(Window.partitionBy("mac", "zone_id"))
    )
    devices = with_zone_totals.groupBy("mac").agg(
        F.min(make_struct(fewer=-col("zone_visits"), zone_id="zone_id"))[
            "zone_id"
        ].alias("home_zone_id"),
        count_distinct("entry_date").alias("active_days"),
        F.sum("count").alias("visit_count"),
        F.max("zone_visits").alias("home_visits"),
    )
    meets_home_share = col("home_visits") >= min_home_share * col("visit_count")
    return devices.where((col("active_days") >= min_days) & meets_home_share)


def approx_unique_devices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Estimate weekly and cumulative distinct devices per zone from daily HyperLogLog sketches.

    Stores one bounded-size sketch per zone and day in ``daily_audiences`` and estimates from those alone. Runs are
    incremental: they read visits from ``since`` onward, by default the latest stored date that is not in the future.
    """
    summaries = Table(
        spark,
        f"{output_path(spark, output_dir)}/daily_audiences",
        DAILY_AUDIENCES,
        "entry_date",
    )
    since = since or max(
        (day for day in summaries.dates() if day <= date.today()), default=date.min
    )
    visits = filter_zoned_visits(
        filter_entered_since(
            scan_table(spark, data_dir, "visits"), datetime.combine(since, time())
        )
    )
    daily = visits.groupBy("zone_id", "entry_date").agg(
        count("*").alias("visits"), device_sketch().alias("sketch")
    )
    daily = materialize(daily, bulk=True)
    summaries.replace(daily, summaries.dates_of(daily))
    return weekly_audiences(summaries.read())


def weekly_audiences(daily_audiences: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly and cumulative distinct device estimates per zone."""
    weekly = daily_audiences.groupBy(
        "zone_id", week_start_date("entry_date").alias("week_start")
    ).agg(F.sum("visits").alias("visit_count"), hll_union_agg("sketch").alias("sketch"))
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("zone_id").orderBy("week_start")
    )
    return weekly.select(
        "zone_id",
        "week_start",
        "visit_count",
        hll_sketch_estimate("sketch").alias("week_devices"),
        hll_sketch_estimate(cumulative_sketch).alias("devices_to_date"),
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of zones, using one sketch per zone."""
    visits = scan_table(spark, data_dir, "visits").where(col("zone_id").isNotNull())
    return audience_overlaps(
        materialize(visits.groupBy("zone_id").agg(device_sketch().alias("sketch")))
    )
