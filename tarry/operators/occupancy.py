"""Count concurrent devices per zone. Visit intervals include both the entry and exit times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    when,
)

from tarry.functions.columns import make_struct, explode_structs
from tarry.functions.times import (
    DAY,
    from_micros,
    overlapping_slot_starts,
    multiples_between,
)
from tarry.operators.spans import as_spans, cut_spans, slot_boundaries
from tarry.operators.visits import filter_valid_visits
from tarry.schemas import ZONE_DEVICE_KEYS


def occupancy_at_ticks(visits: DataFrame, step_micros: int) -> DataFrame:
    """Return the distinct ``device_count`` per zone and ``tick_at`` (a multiple of ``step_micros``), omitting zeros."""
    # Explode by day first so that a very long visit never produces one huge array of ticks.
    daily_spans = as_spans(filter_valid_visits(visits)).withColumn(
        "day", explode(overlapping_slot_starts("start", "end", DAY))
    )
    ticks = multiples_between(
        greatest("start", "day"), least("end", col("day") + (DAY - 1)), step_micros
    )
    visit_ticks = daily_spans.withColumn("tick", explode(ticks))
    counts = visit_ticks.groupBy("zone_id", "tick").agg(
        count_distinct("mac").alias("device_count")
    )
    return counts.select(
        "zone_id", from_micros("tick").alias("tick_at"), "device_count"
    )


def occupancy_at_entries(visits: DataFrame) -> DataFrame:
    """Return the ``device_count`` per zone and distinct ``entered_at``, including devices entering at that time.

    Also returns the ``visit_count`` and ``elapsed_sum`` of the visits starting then. To avoid a self-join,
    arrivals and departures are aggregated per timestamp and accumulated in a daily running sum. Both windows
    run on pre-aggregated rows, so the size of each sort is bounded by the number of seconds in a day.
    """
    # Add one microsecond to the end to make the interval half-open.
    spans = as_spans(filter_valid_visits(visits)).withColumn("end", col("end") + 1)
    entries = spans.groupBy(*ZONE_DEVICE_KEYS, "start").agg(
        F.max("end").alias("end"),
        count("*").alias("visits"),
        F.sum("elapsed_seconds").alias("elapsed"),
    )
    preceding_window = (
        Window.partitionBy(*ZONE_DEVICE_KEYS, "slot")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_spans = cut_spans(entries, DAY, slot_boundaries(spans, DAY)).withColumn(
        "present_until", F.max("end").over(preceding_window)
    )

    # Avoid double-counting a device that is already present: an overlapping span only extends its departure time.
    entry = make_struct(at="start", change=lit(0), visits="visits", elapsed="elapsed")
    zero_measures = {"visits": lit(0), "elapsed": lit(0.0)}
    arrival = make_struct(
        at=greatest("start", "present_until"), change=lit(1), **zero_measures
    )
    departure = make_struct(
        at=greatest("end", "present_until"), change=lit(-1), **zero_measures
    )
    events = daily_spans.select(
        "zone_id",
        "slot",
        explode_structs(when(col("is_first"), entry), arrival, departure),
    )
    event_totals = (
        events.dropna(subset="at")
        .groupBy("zone_id", "slot", "at")
        .agg(
            F.sum("change").alias("change"),
            F.sum("visits").alias("visit_count"),
            F.sum("elapsed").alias("elapsed_sum"),
        )
    )
    running_count = F.sum("change").over(
        Window.partitionBy("zone_id", "slot").orderBy("at")
    )
    occupancy = event_totals.withColumn("device_count", running_count).where(
        col("visit_count") > 0
    )
    entered_at = from_micros("at").alias("entered_at")
    return occupancy.select(
        "zone_id", entered_at, "device_count", "visit_count", "elapsed_sum"
    )
