"""Build journeys and zone transitions. A journey is a device's valid visits on one date, ordered by entry time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    greatest,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from tarry.functions.times import MINUTE, elapsed_seconds, floor_to, to_micros
from tarry.operators.skew import MAX_GROUP_ROWS, OrderedGroups
from tarry.operators.visits import JOURNEY_KEYS, filter_valid_visits

LEG = ["from_zone_id", "to_zone_id"]
ROUTE = ["first_zone_id", "second_zone_id", "third_zone_id"]
ROUTE_SEPARATOR = ">"


def order_journeys(visits: DataFrame, max_rows: int = MAX_GROUP_ROWS) -> OrderedGroups:
    """Group valid ``visits`` into ordered journeys.

    A MAC address shared by many phones can cause heavy skew. Oversized journeys are split by minute, then by
    timestamp, and finally by progressively narrower id ranges when many duplicates share a timestamp.
    """
    entry_micros = to_micros("entered_at")
    split_keys = [
        floor_to(entry_micros, MINUTE),
        entry_micros,
        shiftright("visit_id", 32),
        shiftright("visit_id", 15),
    ]
    return OrderedGroups.split(
        filter_valid_visits(visits),
        JOURNEY_KEYS,
        ["entered_at", "visit_id"],
        split_keys,
        max_rows,
    )


def find_zone_transitions(journeys: OrderedGroups) -> OrderedGroups:
    """Return visits that change zone, with the previous visit's ``from_zone_id``, ``from_visit_id`` and ``left_at``."""
    lagged = journeys.with_previous(
        from_zone_id="zone_id", from_visit_id="visit_id", left_at="exited_at"
    )
    return lagged.where(col("from_zone_id") != col("zone_id"))


def compute_transition_gaps(journeys: OrderedGroups) -> DataFrame:
    """Return ``from_zone_id``, ``to_zone_id`` and ``gap_seconds`` per transition. Overlaps have a negative gap."""
    gap = elapsed_seconds("left_at", "entered_at").alias("gap_seconds")
    return find_zone_transitions(journeys).rows.select(
        "from_zone_id", col("zone_id").alias("to_zone_id"), gap
    )


def count_transitions(journeys: OrderedGroups) -> DataFrame:
    """Count transitions per ordered pair of zones as ``move_count``."""
    return (
        compute_transition_gaps(journeys)
        .groupBy(LEG)
        .agg(count("*").alias("move_count"))
    )


def count_routes(journeys: OrderedGroups) -> DataFrame:
    """Count the distinct journeys containing each sequence of three consecutive zones as ``journey_count``."""
    transition_pairs = (
        find_zone_transitions(journeys)
        .with_previous(first_zone_id="from_zone_id")
        .rows.dropna(subset="first_zone_id")
    )
    routes = transition_pairs.withColumnsRenamed(
        {"from_zone_id": "second_zone_id", "zone_id": "third_zone_id"}
    )
    return (
        routes.select(*JOURNEY_KEYS, *ROUTE)
        .distinct()
        .groupBy(ROUTE)
        .agg(count("*").alias("journey_count"))
    )


def summarize_journeys(journeys: OrderedGroups) -> DataFrame:
    """Return one row per journey with its start and end times, counts, full ``route`` and ``viewing_seconds``.

    The route collapses consecutive visits to the same zone. Viewing time does not double-count overlaps.
    """
    visits = (
        journeys.with_previous(from_zone_id="zone_id")
        .with_earlier_max("seen_until", "exited_at")
        .rows
    )
    arrival = when(
        ~col("zone_id").eqNullSafe(col("from_zone_id")),
        struct(*journeys.order, "zone_id"),
    )
    incremental_seconds = elapsed_seconds(
        greatest("entered_at", "seen_until"), greatest("exited_at", "seen_until")
    )
    summaries = visits.groupBy(journeys.partition).agg(
        F.min("entered_at").alias("started_at"),
        F.max("exited_at").alias("ended_at"),
        count("*").alias("visit_count"),
        sort_array(collect_list(arrival))["zone_id"].alias("zones"),
        F.sum(incremental_seconds).alias("viewing_seconds"),
    )
    summaries = summaries.withColumn("seen", array_distinct("zones"))
    if journeys.sliced:
        summaries = summaries.groupBy(JOURNEY_KEYS).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("visit_count").alias("visit_count"),
            flatten(sort_array(collect_list(struct("slice", "zones")))["zones"]).alias(
                "zones"
            ),
            array_distinct(flatten(collect_set(sort_array("seen")))).alias("seen"),
            F.sum("viewing_seconds").alias("viewing_seconds"),
        )
    return summaries.select(
        *JOURNEY_KEYS,
        "started_at",
        "ended_at",
        "visit_count",
        size("seen").cast("bigint").alias("zone_count"),
        array_join(col("zones").cast("array<string>"), ROUTE_SEPARATOR).alias("route"),
        "viewing_seconds",
    )
