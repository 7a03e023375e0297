"""Mergeable, bounded-size sketches for approximate queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    least,
    lit,
    xxhash64,
)

# 2 ** 16 registers: at most 64 KB per sketch, and a standard error of 0.4%.
_REGISTER_BITS = 16
# Divided by min_share to get the number of counters. Keeps the count error below 5% of that threshold.
_COUNTERS_PER_SHARE = 60


def device_sketch() -> Column:
    """Return an aggregate expression that builds a HyperLogLog sketch of the distinct MAC addresses.

    Addresses are hashed first because the sketch ignores empty strings.
    """
    return hll_sketch_agg(xxhash64("mac"), _REGISTER_BITS)


def audience_overlaps(zone_sketches: DataFrame) -> DataFrame:
    """Estimate ``union_devices`` and ``jaccard`` for each pair of zones, given one ``sketch`` per ``zone_id``."""
    # The self-join input has one row per zone, regardless of the number of visits.
    estimates = zone_sketches.select("zone_id", "sketch", hll_sketch_estimate("sketch"))
    left = estimates.repartition(
        zone_sketches.sparkSession.sparkContext.defaultParallelism
    ).toDF("zone_a", "a", "a_devices")
    zone_pairs = left.join(
        estimates.toDF("zone_b", "b", "b_devices"), col("zone_a") < col("zone_b")
    )
    union_estimates = zone_pairs.withColumn(
        "union_devices", hll_sketch_estimate(hll_union("a", "b"))
    )
    jaccard = (col("a_devices") + col("b_devices")) / col("union_devices") - 1
    clamped_jaccard = least(greatest(jaccard, lit(0.0)), lit(1.0))
    return union_estimates.select(
        "zone_a", "zone_b", "union_devices", clamped_jaccard.alias("jaccard")
    )


def frequent_devices(probes: DataFrame, min_share: float) -> DataFrame:
    """Return the devices whose ``estimated_probes`` make up at least ``min_share`` of a zone's probes.

    A frequent-items sketch keeps a fixed number of counters per zone, so memory use and shuffle size stay
    bounded even with many randomized MAC addresses.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, got {min_share}")
    k = int(2 / min_share)
    max_items_tracked = int(_COUNTERS_PER_SHARE / min_share)
    top_k = call_function("approx_top_k", col("mac"), lit(k), lit(max_items_tracked))
    zone_stats = probes.groupBy("zone_id").agg(
        count("*").alias("zone_probes"), top_k.alias("top")
    )
    devices = zone_stats.select(
        "zone_id", "zone_probes", inline("top").alias("mac", "estimated_probes")
    )
    heavy_hitters = devices.where(
        col("estimated_probes") >= min_share * col("zone_probes")
    )
    return heavy_hitters.select("zone_id", "mac", "zone_probes", "estimated_probes")
