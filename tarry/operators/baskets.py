"""Market basket analysis of zones visited together. A basket holds the zones of one device on one date."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from tarry.operators.visits import JOURNEY_KEYS, filter_zoned_visits
from tarry.sources.folders import materialize


def build_zone_baskets(visits: DataFrame) -> DataFrame:
    """Return the sorted distinct ``zones`` per device and date. Basket size is bounded by the park's zone count."""
    by_journey = filter_zoned_visits(visits).groupBy(JOURNEY_KEYS)
    return by_journey.agg(sort_array(collect_set("zone_id")).alias("zones")).select(
        "zones"
    )


def compute_zone_lift(baskets: DataFrame) -> DataFrame:
    """Compute lift (observed over expected co-occurrence) for each pair of zones that share a basket.

    Zone pairs are partially aggregated on the map side, so each task shuffles at most one
    row per pair.
    """
    exploded = baskets.select("zones", posexplode("zones").alias("position", "zone_a"))
    pairs = exploded.withColumn(
        "zone_b", explode(F.slice("zones", col("position") + 1, size("zones")))
    )
    # Self-pairs give per-zone basket counts. Each basket has exactly one smallest zone, which gives the total.
    pair_counts = pairs.groupBy("zone_a", "zone_b").agg(
        count("*").alias("both_count"),
        count_if(col("position") == 0).alias("smallest_in"),
    )
    pair_counts = materialize(pair_counts)
    zone_counts = pair_counts.where(col("zone_a") == col("zone_b"))
    total_baskets = zone_counts.agg(F.sum("smallest_in")).scalar()
    lift = col("both_count") / col("a_count") * total_baskets / col("b_count")
    return (
        pair_counts.where(col("zone_a") < col("zone_b"))
        .join(
            zone_counts.select("zone_a", col("both_count").alias("a_count")), "zone_a"
        )
        .join(
            zone_counts.select("zone_b", col("both_count").alias("b_count")), "zone_b"
        )
        .select(
            "zone_a", "zone_b", "both_count", "a_count", "b_count", lift.alias("lift")
        )
    )


def find_frequent_itemsets(baskets: DataFrame, min_support: float) -> DataFrame:
    """Find all zone itemsets, of any size, contained in at least a ``min_support`` fraction of baskets.

    Each pass extends only the frequent itemsets by one zone, as in Apriori. A row represents all baskets that
    contain an itemset and have the same remaining zones. Rows are only counted, so unlike FP-growth no
    task has to hold all the baskets of a popular zone.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, got {min_support}"
        )
    basket_counts = materialize(
        baskets.groupBy("zones").agg(count("*").alias("outing_count"))
    )
    total_baskets = basket_counts.agg(F.sum("outing_count")).first()[0] or 1
    # Use exact arithmetic: in floating point, 2% of 350 is slightly over 7 and would round up to 8.
    min_count = math.ceil(Fraction(str(min_support)) * total_baskets)

    frontier = basket_counts.withColumn("zone_set", lit(None).cast("string"))
    levels = []
    support_count = F.sum("outing_count").alias("outing_count")
    while not levels or not frontier.isEmpty():
        candidates = frontier.select("*", explode("zones").alias("added"))
        candidates = candidates.withColumn(
            "larger", concat_ws(",", "zone_set", "added")
        )
        frequent = materialize(
            candidates.groupBy("larger")
            .agg(support_count)
            .where(col("outing_count") >= min_count)
        )
        levels.append(frequent.select("larger", lit(len(levels) + 1), "outing_count"))

        # Apriori pruning: a zone that is infrequent with an itemset is also infrequent with its supersets.
        frequent_extensions = candidates.join(frequent, "larger", "left_semi").groupBy(
            frontier.columns
        )
        pruned = frequent_extensions.agg(
            sort_array(collect_list("added")).alias("usable")
        )
        extended = pruned.select(
            "*", posexplode("usable").alias("position", "added")
        ).select(
            concat_ws(",", "zone_set", "added").alias("zone_set"),
            F.slice("usable", col("position") + 2, size("usable")).alias("zones"),
            "outing_count",
        )
        next_frontier = (
            extended.where(size("zones") > 0)
            .groupBy("zone_set", "zones")
            .agg(support_count)
        )
        frontier = materialize(next_frontier, bulk=True)
    itemsets = reduce(DataFrame.union, levels).toDF(
        "zone_set", "set_size", "outing_count"
    )
    return itemsets.withColumn("support", col("outing_count") / total_baskets)
