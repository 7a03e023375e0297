"""Count the visits contained in many periods at once, without a range join between visits and periods.

In whole seconds, where ``low`` is the period's start and ``high`` is one second past its end::

    contained = count(exit < high) - count(entry < low) + count(entry < low and exit >= high)

Each term adds up a few prefix sums over *index nodes*, each of which counts a visit at a single position:

- The first two terms each use one node indexed by hour, plus one node per hour indexed by second.
- The third uses a Fenwick tree over entry times whose nodes are indexed by exit time. A visit is stored only in
  the nodes that it spans, roughly log4(duration) of them.

A reversed period can only contain visits that exit before they enter and extend past both of its bounds. Their
count is given by the third term alone, with the two times swapped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    log2,
    sequence,
    when,
)

from tarry.functions.columns import make_struct, with_columns_computed_once
from tarry.functions.times import DAY, HOUR, SECOND, to_micros
from tarry.sources.folders import materialize

# A null ``asked_zone`` matches all zones.
PERIOD_QUERY_KEYS = ["asked_zone", "start_at", "end_at"]

(
    _EXIT_HOURS,
    _EXIT_SECONDS,
    _ENTRY_HOURS,
    _ENTRY_SECONDS,
    _OUTLASTING,
    _OUTLASTING_REVERSED,
) = range(-4, 2)
_INDEX_NODE_KEYS = ["kind", "node"]
_SECONDS_PER_HOUR = HOUR // SECOND
# The origin is a midnight before year 1, so every offset in seconds is positive and fits in ``_TIME_BITS`` bits.
_ORIGIN_MICROS = -720_000 * DAY
_TIME_BITS = 39


def _seconds_since_origin(micros: Column) -> Column:
    return call_function("div", micros - _ORIGIN_MICROS, lit(SECOND))


def _place(
    entry_time: Column, exit_time: Column, node: Column, position: Column
) -> Column:
    """Map ``level`` to an index node and position: the Fenwick tree for levels >= 0, otherwise the first two terms."""
    level = col("level")
    kind = when(entry_time < exit_time, _OUTLASTING).otherwise(_OUTLASTING_REVERSED)
    index_key = when(level >= 0, make_struct(kind=kind, node=node, at=position))
    for hour_level, second_level, time in (
        (_EXIT_HOURS, _EXIT_SECONDS, exit_time),
        (_ENTRY_HOURS, _ENTRY_SECONDS, entry_time),
    ):
        hour_start = time - time % _SECONDS_PER_HOUR
        index_key = index_key.when(
            level == hour_level,
            make_struct(kind=level, node=lit(0).cast("bigint"), at=hour_start),
        )
        index_key = index_key.when(
            level == second_level,
            make_struct(kind=level, node=hour_start, at=time % _SECONDS_PER_HOUR),
        )
    return index_key.alias("place")


def _build_prefix_lookups(queries: DataFrame) -> DataFrame:
    """Return the index node and exclusive upper bound of every prefix sum needed by each distinct query."""
    low = col("low")
    high = col("high")
    level = col("level")
    bounds = {
        "low": _seconds_since_origin(to_micros("start_at")),
        "high": _seconds_since_origin(to_micros("end_at")) + 1,
    }
    with_bounds = with_columns_computed_once(
        queries.select(PERIOD_QUERY_KEYS).distinct(), **bounds
    )
    query_levels = with_bounds.withColumn(
        "level", explode(sequence(lit(_EXIT_HOURS), lit(_TIME_BITS)))
    )

    # A Fenwick prefix query reads one node per set bit. Exit times are negated so that later exits sort first.
    block_index = call_function("shiftright", least(low, high), level)
    index_key = _place(
        low,
        high,
        call_function("shiftleft", block_index, level),
        1 - greatest(low, high),
    )
    required_levels = query_levels.where(
        when(level < 0, low < high).otherwise(block_index % 2 == 1)
    )
    return (
        required_levels.select(*PERIOD_QUERY_KEYS, index_key)
        .select(*PERIOD_QUERY_KEYS, "place.*")
        .where(col("at") != 0)
    )


def _build_visit_index(visits: DataFrame) -> DataFrame:
    """Return one row per visit and index node containing it, with the visit's ``zone_id`` and position."""
    entry_time = col("entry")
    exit_time = col("leave")
    level = col("level")
    bounds = {
        "entry": _seconds_since_origin(to_micros("entered_at")),
        "leave": _seconds_since_origin(to_micros("exited_at") + (SECOND - 1)),
    }
    with_bounds = with_columns_computed_once(
        visits.dropna(subset=["zone_id", "entered_at", "exited_at"]), **bounds
    )
    min_time = least(entry_time, exit_time)
    max_time = greatest(entry_time, exit_time)

    # The node at each level is the next multiple of 2**level. A visit spans no additional nodes above ``max_level``.
    max_level = ceil(log2(max_time - min_time + 1)).cast("int")
    visit_levels = with_bounds.withColumn("top", max_level).withColumn(
        "level", explode(sequence(lit(_EXIT_HOURS), "top"))
    )
    block_index = call_function("shiftright", min_time, level) + 1
    node = call_function("shiftleft", block_index, level)
    spans_node = (node <= max_time) & ((block_index % 2 == 1) | (level == col("top")))
    indexed = visit_levels.where((level < 0) | spans_node).select(
        "zone_id", _place(entry_time, exit_time, node, -max_time)
    )
    return indexed.select("zone_id", "place.*")


def count_visits_in_periods(visits: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the non-zero ``visit_count`` per ``zone_id`` for each distinct (``asked_zone``, ``start_at``, ``end_at``).

    Periods are in whole seconds. A visit counts if it entered at or after the start and exited at or before the
    end. Visits are scanned once, and cost scales with visits plus output rows, even when skewed toward one hour.
    """
    lookups = materialize(_build_prefix_lookups(queries))
    position = col("at")
    # Prune index entries that no query needs and pre-aggregate the rest per second before the shuffle.
    node_limits = materialize(
        lookups.groupBy(_INDEX_NODE_KEYS).agg(F.max(position).alias("limit"))
    )
    pruned_index = (
        _build_visit_index(visits)
        .join(node_limits, _INDEX_NODE_KEYS)
        .where(position < col("limit"))
    )
    index_counts = materialize(
        pruned_index.groupBy("zone_id", *_INDEX_NODE_KEYS, "at").count(), bulk=True
    )

    query_points = lookups.select("asked_zone", *_INDEX_NODE_KEYS, "at").distinct()
    node_starts = index_counts.groupBy("zone_id", *_INDEX_NODE_KEYS).agg(
        F.min(position).alias("start")
    )
    wildcard_points = (
        query_points.where(col("asked_zone").isNull())
        .join(node_starts, _INDEX_NODE_KEYS)
        .where(position > col("start"))
        .drop("start")
    )
    query_points = (
        query_points.dropna()
        .withColumn("zone_id", col("asked_zone"))
        .unionByName(wildcard_points)
    )

    # Query points have a null count and sort before index rows at the same position, making the prefix sum exclusive.
    prefix_window = (
        Window.partitionBy("zone_id", *_INDEX_NODE_KEYS)
        .orderBy(position, "count")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = query_points.unionByName(
        index_counts, allowMissingColumns=True
    ).withColumn("total", F.sum("count").over(prefix_window))
    prefix_sums = prefix_sums.where(col("count").isNull() & col("total").isNotNull())

    zone_keys = {
        "is_anywhere": col("asked_zone").isNull(),
        "zone_key": coalesce("asked_zone", lit(0)),
    }
    terms = lookups.withColumns(zone_keys).join(
        prefix_sums.withColumns(zone_keys).drop("asked_zone"),
        [*_INDEX_NODE_KEYS, "at", *zone_keys],
    )
    signed_term = when(
        col("kind").isin(_ENTRY_HOURS, _ENTRY_SECONDS), -col("total")
    ).otherwise(col("total"))
    return (
        terms.groupBy(*PERIOD_QUERY_KEYS, "zone_id")
        .agg(F.sum(signed_term).alias("visit_count"))
        .where(col("visit_count") > 0)
    )
