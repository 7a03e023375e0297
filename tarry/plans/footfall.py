"""Hourly, daily and weekly visit counts per zone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    median,
    rank,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from tarry.functions.times import timestamp_at_hour, week_start_date, iso_weekday
from tarry.operators.footfall import count_entries, explode_hours
from tarry.operators.grids import fill_zone_grid
from tarry.operators.visits import join_zones, filter_zoned_visits, filter_valid_visits
from tarry.schemas import NON_VISITOR_KINDS
from tarry.sources.folders import materialize
from tarry.sources.inputs import scan_table


def hourly_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series of visit and device counts per zone and open day, for dashboards."""
    visits = scan_table(spark, data_dir, "visits")
    zones = scan_table(spark, data_dir, "zones")
    hour = F.hour("entered_at").alias("hour")
    counts = count_entries(
        visits, zones, "entry_date", hour, device_count=count_distinct("mac")
    )
    series = fill_zone_grid(
        counts, explode_hours(counts.select("entry_date").distinct()), zones
    )
    running_total = F.sum("visit_count").over(
        Window.partitionBy("zone_id", "entry_date").orderBy("hour")
    )
    hour_start = timestamp_at_hour("entry_date", "hour").alias("hour_start")
    return series.select(
        "zone_id",
        hour_start,
        "visit_count",
        "device_count",
        running_total.alias("day_running_count"),
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average visits and dwell time by zone, weekday and hour, for planning staffing and feeding times."""
    visits = filter_valid_visits(scan_table(spark, data_dir, "visits"))
    hourly = visits.groupBy(
        "zone_id", "entry_date", F.hour("entered_at").alias("hour_of_day")
    ).agg(count("*").alias("visits"), F.sum("elapsed_seconds").alias("elapsed"))
    hourly = materialize(hourly).withColumn("weekday", iso_weekday("entry_date"))
    open_days = hourly.groupBy("weekday").agg(
        count_distinct("entry_date").alias("open_days")
    )
    return (
        hourly.join(open_days, "weekday")
        .groupBy("zone_id", "weekday", "hour_of_day")
        .agg(
            F.sum("visits").alias("visit_count"),
            (F.sum("visits") / F.max("open_days")).alias("visits_per_day"),
            (F.sum("elapsed") / F.sum("visits")).alias("avg_elapsed_seconds"),
        )
    )


def daily_top_zones(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Rank the most visited zones of each day. Zones that tie share a rank."""
    visits = filter_zoned_visits(scan_table(spark, data_dir, "visits"))
    counts = visits.groupBy("entry_date", "zone_id").agg(
        count("*").alias("visit_count")
    )
    day_window = Window.partitionBy("entry_date")
    ranked = join_zones(counts, scan_table(spark, data_dir, "zones")).select(
        "entry_date",
        "zone_id",
        "zone_name",
        "visit_count",
        rank().over(day_window.orderBy(desc("visit_count"))).alias("day_rank"),
        (col("visit_count") / F.sum("visit_count").over(day_window)).alias("day_share"),
    )
    return ranked.where(col("day_rank") <= top)


def weekly_zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's week-over-week visit growth, relative to the previous calendar week."""
    visits = scan_table(spark, data_dir, "visits")
    zones = scan_table(spark, data_dir, "zones")
    counts = count_entries(
        visits, zones, week_start_date("entry_date").alias("week_start")
    )
    weekly = fill_zone_grid(counts, counts.select("week_start").distinct(), zones)
    prev_week_window = (
        Window.partitionBy("zone_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    trend = weekly.withColumn(
        "previous_count", coalesce(F.sum("visit_count").over(prev_week_window), lit(0))
    )
    return trend.withColumn(
        "growth",
        try_divide(col("visit_count") - col("previous_count"), "previous_count"),
    )


def footfall_anomalies(
    spark: SparkSession, data_dir: str, max_score: float = 3.0
) -> DataFrame:
    """Flag the days on which a zone had far more or fewer visits than its median for that weekday.

    The score is the deviation from the median, measured in approximate Poisson standard deviations.
    """
    visits = scan_table(spark, data_dir, "visits")
    zones = scan_table(spark, data_dir, "zones")
    counts = count_entries(visits, zones, "entry_date")
    daily = fill_zone_grid(counts, counts.select("entry_date").distinct(), zones)
    weekday_window = Window.partitionBy("zone_id", iso_weekday("entry_date"))
    with_baseline = daily.withColumn(
        "usual_count", median("visit_count").over(weekday_window)
    )
    score = (col("visit_count") - col("usual_count")) / sqrt(col("usual_count") + 1)
    return with_baseline.withColumn("score", score).where(F.abs("score") > max_score)


def breed_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone, visit and device counts and mean dwell time per animal breed."""
    zones = scan_table(spark, data_dir, "zones")
    animals = scan_table(spark, data_dir, "animals")
    zone_counts = (
        animals.join(zones, "animal_id", "left")
        .groupBy("breed")
        .agg(count("zone_id").alias("zone_count"))
    )
    visits = filter_valid_visits(scan_table(spark, data_dir, "visits"))
    visit_stats = (
        visits.join(zones, "zone_id")
        .join(animals, "animal_id")
        .groupBy("breed")
        .agg(
            count("*").alias("visit_count"),
            count_distinct("mac").alias("device_count"),
            avg("elapsed_seconds").alias("avg_elapsed_seconds"),
        )
    )
    return zone_counts.join(visit_stats, "breed", "left").fillna(
        0, ["visit_count", "device_count"]
    )


def visitor_only_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visit count and mean dwell time per zone, excluding devices labelled as staff or equipment."""
    labels = scan_table(spark, data_dir, "device_labels").where(
        col("kind").isin(*NON_VISITOR_KINDS)
    )
    # No broadcast hint, as the label table grows. Spark broadcasts it while small; after that AQE handles skewed MACs.
    visits = filter_valid_visits(scan_table(spark, data_dir, "visits")).join(
        labels, "mac", "left"
    )
    is_visitor = col("kind").isNull()
    totals = visits.groupBy("zone_id").agg(
        count_if(is_visitor).alias("visit_count"),
        count_if(~is_visitor).alias("excluded_count"),
        avg(when(is_visitor, col("elapsed_seconds"))).alias("avg_elapsed_seconds"),
    )
    zones = scan_table(spark, data_dir, "zones").select("zone_id", "zone_name")
    return zones.join(totals, "zone_id", "left").fillna(
        0, ["visit_count", "excluded_count"]
    )
