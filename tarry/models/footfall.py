"""Seasonal forecast of visit counts per zone and hour.

The forecast is the park's typical daily total for the weekday, multiplied by the share of visits for
the zone and hour. Both factors are robust to outliers such as a festival, a storm or a burst of duplicates:
the typical total is a median, and the shares down-weight each day by its deviation from that median.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, median

from tarry.functions.times import iso_weekday

# Smoothing strength: at this many visits, a zone's hourly distribution has the same weight as the park-wide prior.
PRIOR_VISITS = 300


def forecast_visits(history: DataFrame, slots: DataFrame) -> DataFrame:
    """Add ``predicted_visits`` to ``slots``. Both inputs need a zone, date and hour; ``history`` also needs a count."""
    daily_totals = history.groupBy("entry_date").agg(
        F.sum("visit_count").alias("total")
    )
    daily_totals = daily_totals.withColumn("weekday", iso_weekday("entry_date"))
    weekday_medians = daily_totals.groupBy("weekday").agg(
        median("total").alias("usual")
    )
    overall_median = daily_totals.agg(median("total")).scalar()

    # Cauchy weight based on the day's relative deviation from the weekday median.
    weight = 1 / (1 + (col("total") / col("usual") - 1) ** 2)
    history_with_totals = history.join(
        daily_totals.join(weekday_medians, "weekday"), "entry_date"
    )
    zone_hour_totals = history_with_totals.groupBy("zone_id", "hour").agg(
        F.sum(weight * col("visit_count")).alias("in_cell")
    )
    zone_totals = zone_hour_totals.groupBy("zone_id").agg(
        F.sum("in_cell").alias("in_zone")
    )
    hourly_totals = zone_hour_totals.groupBy("hour").agg(
        F.sum("in_cell").alias("in_hour")
    )
    hourly_totals = hourly_totals.withColumn(
        "in_all", F.sum("in_hour").over(Window.partitionBy())
    )

    prior = PRIOR_VISITS * col("in_hour") / col("in_all")
    hour_share = (coalesce("in_cell", lit(0)) + prior) / (col("in_zone") + PRIOR_VISITS)
    prediction = (
        coalesce("usual", overall_median) * col("in_zone") / col("in_all") * hour_share
    )
    return (
        slots.withColumn("weekday", iso_weekday("entry_date"))
        .join(weekday_medians, "weekday", "left")
        .join(zone_hour_totals, ["zone_id", "hour"], "left")
        .join(zone_totals, "zone_id", "left")
        .join(hourly_totals, "hour", "left")
        .select(
            *slots.columns, coalesce(prediction, lit(0.0)).alias("predicted_visits")
        )
    )
