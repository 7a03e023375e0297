"""Operations on time spans: rows with ``start`` and ``end`` columns in microseconds, where start <= end."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from tarry.functions.times import (
    ceil_to,
    floor_to,
    from_micros,
    overlapping_slot_starts,
    to_micros,
)

# Maps each measure column to an aggregate function that can also merge its partial results, such as sum or min.
Measures = Mapping[str, Callable[[str], Column]]

# Spans longer than this many slots are not split in ranges with no other activity.
_LONG_SPAN_SLOTS = 48


def as_spans(
    df: DataFrame, start_col: str = "entered_at", end_col: str = "exited_at"
) -> DataFrame:
    """Add ``start`` and ``end`` in microseconds from two timestamp columns."""
    return df.withColumns({"start": to_micros(start_col), "end": to_micros(end_col)})


def spans_to_timestamps(
    spans: DataFrame, start_col: str = "entered_at", end_col: str = "exited_at"
) -> DataFrame:
    """Replace ``start`` and ``end`` with two timestamp columns."""
    return spans.withColumns(
        {start_col: from_micros("start"), end_col: from_micros("end")}
    ).drop("start", "end")


def _aggregate_spans(
    spans: DataFrame, keys: Sequence[str], group_id: Column, measures: Measures
) -> DataFrame:
    aggregations = {"start": F.min, "end": F.max, **measures}
    grouped = spans.withColumn("chain", group_id).groupBy(*keys, "chain")
    return grouped.agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    ).drop("chain")


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap: int | Column,
    measures: Measures | None = None,
) -> DataFrame:
    """Merge spans per key when they start less than ``gap`` after the latest preceding end.

    Spans that start in the same clock-aligned slot of length ``gap`` always merge, so they are
    pre-aggregated, which distributes hot keys across the cluster. Only one row per key and slot is then
    sorted: at most 1,440 a day for a one-minute gap, however many rows the key has.

    If ``gap`` is a column expression, it may reference only ``keys``.
    """
    measures = measures or {}
    slot_spans = _aggregate_spans(spans, keys, floor_to("start", gap), measures)
    ordered_window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = slot_spans.withColumn(
        "opens", when(col("start") - prev_max_end < gap, 0).otherwise(1)
    )
    group_id = F.sum("opens").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _aggregate_spans(flagged, keys, group_id, measures)


def _is_long_span(slot_micros: int) -> Column:
    return col("end") - col("start") > _LONG_SPAN_SLOTS * slot_micros


def slot_boundaries(spans: DataFrame, slot_micros: int) -> Column:
    """Return a sorted array of the clock-aligned slot boundaries for ``spans``, skipping the interior of long spans.

    The array grows with the time range that the data covers, not with the row count.
    """
    first = floor_to("start", slot_micros)
    last = ceil_to("end", slot_micros)
    outer_boundaries = array(first, first + slot_micros, last - slot_micros, last)
    boundaries = when(_is_long_span(slot_micros), outer_boundaries).otherwise(
        sequence(first, last, lit(slot_micros))
    )
    distinct_boundaries = spans.select(explode(boundaries).alias("edge")).distinct()
    return distinct_boundaries.agg(sort_array(collect_list("edge"))).scalar()


def cut_spans(spans: DataFrame, slot_micros: int, boundaries: Column) -> DataFrame:
    """Split non-empty, end-exclusive spans at the ``boundaries`` computed for them by :func:`slot_boundaries`.

    Each segment gets its ``slot`` start and an ``is_first`` flag. Slots can then be processed independently,
    with no state shared between them. A range with no activity becomes a single slot, so even a
    visit with an exit time in the year 9999 produces few segments.
    """
    first = floor_to("start", slot_micros)
    last = ceil_to("end", slot_micros)
    with_boundaries = spans.withColumns(
        {
            "first": first,
            "last": last,
            "edges": when(_is_long_span(slot_micros), boundaries),
        }
    )
    start_pos, end_pos = (
        array_position("edges", col(name)).cast("int") for name in ("first", "last")
    )
    split_points = coalesce(
        F.slice("edges", start_pos, end_pos - start_pos + 1),
        sequence("first", "last", lit(slot_micros)),
    )
    slot_ranges = arrays_zip(
        *(F.slice("cuts", offset, size("cuts") - 1) for offset in (1, 2))
    )
    segments = with_boundaries.withColumn("cuts", split_points).select(
        *spans.columns, inline(slot_ranges).alias("slot", "slot_end")
    )
    clipped_bounds = {
        "start": greatest("start", "slot"),
        "end": least("end", "slot_end"),
    }
    return segments.withColumns(
        {**clipped_bounds, "is_first": col("slot") <= col("start")}
    ).drop("slot_end")


def join_within_gap(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    max_gap: int,
) -> DataFrame:
    """Range-join rows with equal ``keys`` where ``right_time_col`` is 0 to ``max_gap`` after ``left_time_col``.

    The time slot is part of the join key, so a hot key is distributed across its slots and each row is
    compared with rows from at most two slots.
    """
    slot_micros = max(max_gap, 1)
    exploded_left = left.withColumn(
        "slot",
        explode(
            overlapping_slot_starts(
                left_time_col, col(left_time_col) + max_gap, slot_micros
            )
        ),
    )
    candidates = exploded_left.join(
        right.withColumn("slot", floor_to(right_time_col, slot_micros)), [*keys, "slot"]
    )
    return candidates.where(
        (col(right_time_col) - col(left_time_col)).between(0, max_gap)
    ).drop("slot")
