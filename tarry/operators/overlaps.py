"""Count overlapping visits by the same device in different zones without enumerating the pairs.

A MAC address shared by many phones produces a quadratic number of overlapping pairs. To avoid this, each
zone's visits are first reduced to a step function of open visits over time. Two overlapping steps with
counts m and n then represent m * n pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    dense_rank,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tarry.functions.columns import make_struct, explode_structs
from tarry.functions.times import HOUR, SECOND
from tarry.operators.skew import MAX_GROUP_ROWS, profile_key_skew, repartition_by_size
from tarry.operators.spans import as_spans, cut_spans, slot_boundaries
from tarry.operators.visits import filter_valid_visits
from tarry.sources.folders import materialize

_DEVICE_HOUR = ["mac", "slot"]


def _find_overlap_candidates(visits: DataFrame) -> DataFrame:
    """Return valid visits that overlap another visit by the same device, typically a small fraction.

    Devices with too many visits to sort in one task bypass the overlap filter.
    """
    entered_at = col("entered_at")
    exited_at = col("exited_at")
    intervals = (
        filter_valid_visits(visits)
        .where(exited_at > entered_at)
        .select("mac", "zone_id", entered_at, exited_at)
    )
    size, is_hot_key = profile_key_skew(visits, ["mac"], MAX_GROUP_ROWS)
    non_skewed = intervals if is_hot_key is None else intervals.where(~is_hot_key)

    device_window = Window.partitionBy("mac").orderBy(entered_at)
    max_previous_exit = F.max(exited_at).over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = (entered_at < max_previous_exit) | (
        lead(entered_at).over(device_window) < exited_at
    )
    candidates = (
        repartition_by_size(non_skewed, ["mac"], size)
        .withColumn("overlaps", has_overlap)
        .where("overlaps")
        .drop("overlaps")
    )
    return (
        candidates
        if is_hot_key is None
        else candidates.union(intervals.where(is_hot_key))
    )


def _steps(visits: DataFrame) -> DataFrame:
    """Return intervals (``at`` to ``until``) with a constant ``open`` visit count per device, hour and zone.

    ``entered`` counts the visits that begin at the start of the interval. ``first`` and ``last`` give the
    index range of the device's change points, across all zones, that fall within the interval.
    """
    spans = materialize(
        as_spans(_find_overlap_candidates(visits)).select(
            "mac", "zone_id", "start", "end"
        )
    )
    hourly_spans = cut_spans(spans, HOUR, slot_boundaries(spans, HOUR))
    start_event = make_struct(
        at="start", change=lit(1), entered=col("is_first").cast("int")
    )
    end_event = make_struct(at="end", change=lit(-1), entered=lit(0))
    change_points = (
        hourly_spans.select(
            *_DEVICE_HOUR, "zone_id", explode_structs(start_event, end_event)
        )
        .groupBy(*_DEVICE_HOUR, "zone_id", "at")
        .agg(F.sum("change").alias("change"), F.sum("entered").alias("entered"))
        .withColumn(
            "first", dense_rank().over(Window.partitionBy(_DEVICE_HOUR).orderBy("at"))
        )
    )
    zone_window = Window.partitionBy(*_DEVICE_HOUR, "zone_id").orderBy("at")
    intervals = change_points.withColumns(
        {
            "open": F.sum("change").over(zone_window),
            "until": lead("at").over(zone_window),
            "last": lead("first").over(zone_window) - 1,
        }
    )
    return intervals.where(col("open") > 0)


def zone_overlaps(visits: DataFrame) -> DataFrame:
    """Return ``pair_count``, ``device_count`` and ``overlap_seconds`` per zone pair. Adjacent visits do not overlap."""
    step_struct = struct("zone_id", "at", "until", "open", "entered", "first")
    # A device has at most one step per zone at any change point, which bounds the size of the collected lists.
    concurrent_steps = (
        _steps(visits)
        .withColumn("change_no", explode(sequence("first", "last")))
        .groupBy(*_DEVICE_HOUR, "change_no")
        .agg(collect_list(step_struct).alias("steps"))
        .where(F.size("steps") > 1)
    )

    # Emit each pair once, at the start of the later step. On ties, the smaller zone id counts as "later".
    later, other = col("later"), col("other")
    has_same_start = other["at"] == later["at"]
    step_pairs = (
        concurrent_steps.withColumn("later", explode("steps"))
        .where(later["first"] == col("change_no"))
        .withColumn("other", explode("steps"))
        .where(~has_same_start | (later["zone_id"] < other["zone_id"]))
    )

    def count_already_open(step: Column) -> Column:
        return step["open"] - when(
            step["at"] == later["at"], step["entered"]
        ).otherwise(0)

    open_pairs = later["open"] * other["open"]
    overlap_seconds = (least(later["until"], other["until"]) - later["at"]) / SECOND
    return step_pairs.groupBy(
        least(later["zone_id"], other["zone_id"]).alias("zone_a"),
        greatest(later["zone_id"], other["zone_id"]).alias("zone_b"),
    ).agg(
        F.sum(open_pairs - count_already_open(later) * count_already_open(other)).alias(
            "pair_count"
        ),
        count_distinct("mac").alias("device_count"),
        F.sum(open_pairs * overlap_seconds).alias("overlap_seconds"),
    )
