"""Densify results so that every zone has a row, including zones with no activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, lit, pmod, sequence

ZONES_PER_BLOCK = 10_000


def cross_join_zones(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Cross join ``rows`` with each ``zone_id`` in ``zones``, for results that must include every zone.

    Zone ids are packed into arrays of bounded size. Spark broadcasts them if they are small enough and
    otherwise shuffles by block.
    """
    block_count = zones.count() // ZONES_PER_BLOCK + 1
    block = pmod(F.hash("zone_id"), lit(block_count)).alias("block")
    zone_blocks = zones.groupBy(block).agg(collect_list("zone_id").alias("zone_ids"))
    replicated = rows.withColumn(
        "block", explode(sequence(lit(0), lit(block_count - 1)))
    )
    return replicated.join(zone_blocks, "block").select(
        explode("zone_ids").alias("zone_id"), *rows.columns
    )


def fill_zone_grid(counts: DataFrame, slots: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``counts`` for every combination of zone and slot, filling missing measures with 0."""
    join_keys = ["zone_id", *slots.columns]
    measures = [column for column in counts.columns if column not in join_keys]
    return (
        cross_join_zones(slots, zones)
        .join(counts, join_keys, "left")
        .fillna(0, measures)
    )
