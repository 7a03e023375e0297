"""Detect groups of devices that move through the park together.

Two stops match if they have the same date and zone and both their entry and exit times are within a tolerance.
Two devices are linked on a date if their stops match in enough zones. A group is a connected component of links.

Stops are bucketed into a grid by entry and exit time, partitioned by grid block, and compared only with
stops in neighbouring cells. Most candidate pairs are unrelated. Compact hash signatures of each journey
prune nearly all of them within the partition, so they are never shuffled. Only journeys in or near a
dense cell also go through the exact skew-handling path in :func:`_links_in_crowds`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    row_number,
    shiftright,
    struct,
    when,
)

from tarry.functions.columns import make_struct, explode_structs
from tarry.functions.times import SECOND, floor_to, overlapping_slot_starts
from tarry.operators.components import connected_components, contraction_rank
from tarry.operators.skew import MAX_GROUP_ROWS, profile_key_skew, repartition_by_size
from tarry.operators.spans import as_spans
from tarry.operators.visits import JOURNEY_KEYS, filter_valid_visits
from tarry.sources.folders import materialize

_CELL = ["start_cell", "end_cell", "zone_id", "entry_date"]
_BLOCK = ["start_block", "end_block", "zone_id", "entry_date"]
_PAIR = ["entry_date", "a", "b"]
_TIMES = ["start", "end"]
# Columns needed to compare two stops, in addition to the MAC.
_TRAITS = [*_TIMES, "stops", "marks", "fringe"]

# Side lengths, in cells, of a block and of the square covered by one signature hash.
_BLOCK_CELLS = 32
_MARK_CELLS = 3
# Journeys with more stops than this have no signature, so signature pruning never drops them.
_MAX_MARKED_STOPS = 100
# Approximate memory cost, in narrow rows, of a stop and its signature replicated to all of its cells.
_STOP_WEIGHT = 3


@dataclass(frozen=True)
class CompanionRules:
    """Thresholds for linking two devices as companions.

    Attributes:
        tolerance_seconds: Maximum difference between the entry times, and the exit times, of two matching stops.
        min_zones: Minimum number of zones in which two devices must have matching stops.
        crowd_size: Cells with more stops than this are dense and skip all-pairs comparison. Never affects the result.
    """

    tolerance_seconds: int = 15
    min_zones: int = 3
    crowd_size: int = 500

    @property
    def tolerance(self) -> int:
        """The tolerance in microseconds."""
        return self.tolerance_seconds * SECOND

    @property
    def cell_width(self) -> int:
        """The width of a grid cell in microseconds."""
        return max(2 * self.tolerance, 1)

    def cell(
        self, start_shift: int = 0, end_shift: int = 0, scale: int = 1
    ) -> dict[str, Column]:
        """Return a stop's grid cell. Shifts are multiples of the tolerance, and ``scale`` multiplies the cell width."""
        width = scale * self.cell_width
        return {
            "start_cell": floor_to(col("start") + start_shift * self.tolerance, width),
            "end_cell": floor_to(col("end") + end_shift * self.tolerance, width),
        }


DEFAULT_COMPANION_RULES = CompanionRules()


def find_companion_groups(
    visits: DataFrame, rules: CompanionRules = DEFAULT_COMPANION_RULES
) -> DataFrame:
    """Return one row per linked ``mac`` and ``entry_date``, with its group's smallest MAC and size."""
    spans = as_spans(filter_valid_visits(visits)).select(
        *JOURNEY_KEYS, "zone_id", *_TIMES
    )
    size, is_oversized = profile_key_skew(spans, JOURNEY_KEYS, MAX_GROUP_ROWS)
    stops = _build_stops(spans, size, is_oversized, rules)
    crowds = materialize(
        repartition_by_size(stops, _CELL, size)
        .groupBy(_CELL)
        .count()
        .where(col("count") > rules.crowd_size)
    )
    if crowds.isEmpty():
        links = _find_sparse_cell_links(stops, size, rules)
    else:
        links = _find_sparse_cell_links(
            stops.join(crowds, _CELL, "left_anti"), size, rules
        )
        links = links.union(
            _links_in_crowds(
                _filter_journeys_near_dense_cells(stops, crowds, rules), crowds, rules
            )
        )
    members = materialize(connected_components(materialize(links), ["entry_date"]))
    group_keys = ["entry_date", "component"]
    groups = members.groupBy(group_keys).agg(
        F.min("node").alias("group_mac"), count("*").alias("group_size")
    )
    group_members = members.join(materialize(groups), group_keys)
    return group_members.select(
        "entry_date", col("node").alias("mac"), "group_mac", "group_size"
    )


def _build_journey_signatures(spans: DataFrame, rules: CompanionRules) -> DataFrame:
    """Aggregate each journey into its distinct stops (``route``), their count (``stops``) and a hash signature.

    ``marks`` holds hashes of each stop's zone and times. ``fringe`` holds the other hashes a matching stop could have.
    """

    def collect_hashes(start_shift: int, end_shift: int) -> Column:
        coarse_cell = rules.cell(start_shift, end_shift, _MARK_CELLS).values()
        return collect_list(
            shiftright(F.hash("zone_id", *coarse_cell), 16).cast("smallint")
        )

    route = collect_set(struct("zone_id", *_TIMES))
    neighbour_hashes = concat(
        *(collect_hashes(start, end) for start in (-1, 1) for end in (-1, 1))
    )
    is_short = F.size(route) <= _MAX_MARKED_STOPS
    return spans.groupBy(JOURNEY_KEYS).agg(
        F.size(route).cast("bigint").alias("stops"),
        route.alias("route"),
        when(is_short, array_distinct(collect_hashes(0, 0))).alias("marks"),
        when(is_short, array_except(neighbour_hashes, collect_hashes(0, 0))).alias(
            "fringe"
        ),
    )


def _split_oversized_journeys(spans: DataFrame) -> DataFrame:
    """Split journeys too large for one row into a single-element ``route`` per distinct stop."""
    stops = materialize(spans.distinct(), bulk=True)
    stops_with_counts = stops.join(
        materialize(stops.groupBy(JOURNEY_KEYS).agg(count("*").alias("stops"))),
        JOURNEY_KEYS,
    )
    return stops_with_counts.select(
        *JOURNEY_KEYS, "stops", array(struct("zone_id", *_TIMES)).alias("route")
    )


def _build_stops(
    spans: DataFrame, size: int, is_oversized: Column | None, rules: CompanionRules
) -> DataFrame:
    """Return distinct spans with their grid cell and signature, for journeys with enough ``stops`` to be linked."""
    regular_spans = spans if is_oversized is None else spans.where(~is_oversized)
    journeys = _build_journey_signatures(
        repartition_by_size(regular_spans, JOURNEY_KEYS, size), rules
    )
    if is_oversized is not None:
        journeys = journeys.unionByName(
            _split_oversized_journeys(spans.where(is_oversized)),
            allowMissingColumns=True,
        )
    journeys = materialize(
        journeys.where(col("mac").isNotNull() & (col("stops") >= rules.min_zones)),
        bulk=True,
    )
    return journeys.select(
        *JOURNEY_KEYS, "stops", "marks", "fringe", inline("route")
    ).withColumns(rules.cell())


def _build_left_join_side(stops: DataFrame, rules: CompanionRules) -> DataFrame:
    """Replicate each stop of device ``a`` to every cell that could contain a match."""
    neighbour_cells = [
        make_struct(**rules.cell(start, end)) for start in (-1, 1) for end in (-1, 1)
    ]
    return (
        stops.drop("start_cell", "end_cell")
        .select("*", explode_structs(*neighbour_cells))
        .withColumnRenamed("mac", "a")
    )


def _build_right_join_side(stops: DataFrame) -> DataFrame:
    """Return the stops of device ``b`` keyed by their own cell, with the other columns prefixed by ``b_``.

    Both sides of the join grow with the number of visits, so a sort-merge hint prevents broadcasting either.
    """
    prefixed_cols = [
        col(name).alias(f"b_{name}")
        for name in stops.columns
        if name not in [*_CELL, "mac"]
    ]
    return stops.select(*_CELL, col("mac").alias("b"), *prefixed_cols).hint("merge")


def _count_matching_zones(
    stop_pairs: DataFrame, rules: CompanionRules, *extra_keys: str
) -> DataFrame:
    """Count the matching ``zones`` per candidate device pair, given pairs of stops that share a cell."""
    max_time_diff = greatest(
        F.abs(col("start") - col("b_start")), F.abs(col("end") - col("b_end"))
    )
    # Each hash of b that is missing from a's signature implies at least one stop of b that cannot match.
    min_unmatched = coalesce(
        array_size(array_except("b_marks", concat("marks", "fringe"))), lit(0)
    )
    matches = stop_pairs.where(
        (max_time_diff <= rules.tolerance)
        & (col("b_stops") - min_unmatched >= rules.min_zones)
    )
    return matches.groupBy(*_PAIR, *extra_keys).agg(
        count_distinct("zone_id").alias("zones")
    )


def _linked(pairs: DataFrame, rules: CompanionRules) -> DataFrame:
    return pairs.where(col("zones") >= rules.min_zones).select(_PAIR)


def _group_stops_by_cell(
    stops: DataFrame, size: int, rules: CompanionRules
) -> DataFrame:
    """Collect the stops in each cell, or up to one tolerance before it, as ``present``. Drop single-stop cells.

    Stops are replicated to cells after partitioning by block, so nearly all of them are shuffled only once.
    """
    block_width = _BLOCK_CELLS * rules.cell_width

    def explode_slots(time_col: str, width: int) -> Column:
        return explode(
            overlapping_slot_starts(time_col, col(time_col) + rules.tolerance, width)
        )

    for time_col in _TIMES:
        stops = stops.withColumn(
            f"{time_col}_block", explode_slots(time_col, block_width)
        )
    stops = repartition_by_size(
        stops.select(*_BLOCK, "mac", *_TRAITS), _BLOCK, _STOP_WEIGHT * size
    )
    for time_col in _TIMES:
        stops = stops.withColumn(
            f"{time_col}_cell", explode_slots(time_col, rules.cell_width)
        )
        stops = stops.where(
            floor_to(f"{time_col}_cell", block_width) == col(f"{time_col}_block")
        )
    cells = stops.groupBy("start_cell", "end_cell", *_BLOCK)
    return cells.agg(collect_list(struct("mac", *_TRAITS)).alias("present")).where(
        F.size("present") > 1
    )


def _find_sparse_cell_links(
    stops: DataFrame, size: int, rules: CompanionRules
) -> DataFrame:
    """Find links among at most ``size`` stops outside dense cells.

    Each pair of stops is compared only in the cell containing the later entry and the later exit.
    """
    stop_pairs = (
        _group_stops_by_cell(stops, size, rules)
        .select(*_CELL, "present", inline("present").alias("a", *_TRAITS))
        .select(
            *_CELL,
            "a",
            *_TRAITS,
            inline("present").alias("b", *(f"b_{name}" for name in _TRAITS)),
        )
    )
    for time_col in _TIMES:
        stop_pairs = stop_pairs.where(
            greatest(time_col, f"b_{time_col}") >= col(f"{time_col}_cell")
        )
    return _linked(
        _count_matching_zones(stop_pairs.where(col("a") < col("b")), rules), rules
    )


def _filter_journeys_near_dense_cells(
    stops: DataFrame, crowds: DataFrame, rules: CompanionRules
) -> DataFrame:
    """Return all stops of the journeys that have a stop in a dense cell, or could match a stop in one."""
    nearby_journeys = (
        _build_left_join_side(stops, rules)
        .join(crowds, _CELL, "left_semi")
        .select("entry_date", col("a").alias("mac"))
    )
    return materialize(
        stops.join(materialize(nearby_journeys.distinct()), JOURNEY_KEYS, "left_semi"),
        bulk=True,
    )


def _verify_candidate_pairs(
    pairs: DataFrame, stops: DataFrame, rules: CompanionRules
) -> DataFrame:
    """Return the candidate pairs that are linked. The cost scales with the stops of ``a``, not those of ``b``."""
    stop_pairs = (
        _build_left_join_side(stops, rules)
        .join(pairs, ["entry_date", "a"])
        .join(_build_right_join_side(stops), [*_CELL, "b"])
    )
    return _linked(_count_matching_zones(stop_pairs, rules), rules)


def _links_in_crowds(
    stops: DataFrame, crowds: DataFrame, rules: CompanionRules
) -> DataFrame:
    """Find enough links to produce exactly the same groups without comparing all pairs in dense cells.

    Prefix filtering handles one-off crowds, such as at a feeding: a device can skip its ``min_zones - 1`` densest
    zones and still match each companion in another. For crowds that move together, devices are first linked
    to one leader per cell, and those that end up in the same component (``party``) need no further comparison.
    """
    crowded = stops.join(crowds, _CELL)
    leader_links = materialize(
        _verify_candidate_pairs(_build_leader_pairs(crowded), stops, rules)
    )
    components = connected_components(leader_links, ["entry_date"]).withColumnRenamed(
        "node", "mac"
    )
    labelled_stops = stops.join(components, JOURNEY_KEYS, "left").withColumn(
        "party", coalesce("component", "mac")
    )
    labelled_stops = materialize(labelled_stops.drop("component"), bulk=True)

    zone_density = crowded.groupBy(*JOURNEY_KEYS, "zone_id").agg(
        F.max("count").alias("crowd")
    )
    density_rank = row_number().over(
        Window.partitionBy(JOURNEY_KEYS).orderBy(desc("crowd"), "zone_id")
    )
    densest_zones = zone_density.withColumn("place", density_rank).where(
        col("place") < rules.min_zones
    )
    skipped_zones = densest_zones.groupBy(JOURNEY_KEYS).agg(
        collect_list("zone_id").alias("skipped"), count("*").alias("skips")
    )
    is_skipped = coalesce(array_contains("skipped", col("zone_id")), lit(False))
    left_stops = _build_left_join_side(
        labelled_stops.join(materialize(skipped_zones), JOURNEY_KEYS, "left")
        .where(~is_skipped)
        .fillna(0, "skips"),
        rules,
    )

    right_stops = _build_right_join_side(labelled_stops)
    stop_pairs = (
        left_stops.join(right_stops.select(*_CELL, "b_party").distinct(), _CELL)
        .where(col("party") != col("b_party"))
        .join(right_stops, [*_CELL, "b_party"])
        .where(
            make_struct(stops="stops", mac="a") < make_struct(stops="b_stops", mac="b")
        )
    )
    pairs = _count_matching_zones(stop_pairs, rules, "skips")
    pairs = materialize(pairs.where(col("zones") + col("skips") >= rules.min_zones))
    unverified_pairs = pairs.where(col("zones") < rules.min_zones).select(_PAIR)
    return leader_links.union(_linked(pairs, rules)).union(
        _verify_candidate_pairs(unverified_pairs, stops, rules)
    )


def _build_leader_pairs(crowded: DataFrame) -> DataFrame:
    """Pair each device in a dense cell with the cell's leader. ``a`` is the device with fewer stops."""
    device = struct("stops", "mac")
    # Choose the leader by contraction rank, so its followers merge into it in the first contraction step.
    leaders = crowded.groupBy(_CELL).agg(
        min_by(device, contraction_rank("mac")).alias("leader")
    )
    followers = crowded.join(materialize(leaders), _CELL).where(
        col("mac") != col("leader.mac")
    )
    mac_a = least(device, "leader")["mac"]
    mac_b = greatest(device, "leader")["mac"]
    return followers.select("entry_date", mac_a.alias("a"), mac_b.alias("b")).distinct()
