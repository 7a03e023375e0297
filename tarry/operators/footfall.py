"""Visit counts per zone and hour, day or week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, lit, sequence

from tarry.operators.visits import filter_known_zones, filter_zoned_visits
from tarry.sources.folders import materialize


def count_entries(
    visits: DataFrame, zones: DataFrame, *slots: Column | str, **measures: Column
) -> DataFrame:
    """Aggregate ``visit_count`` and any additional ``measures`` per known zone and entry time slot.

    The result has at most one row per zone and slot. It is materialized because callers use it twice: to
    find the observed slots, and to fill the zone-by-slot grid with counts.
    """
    agg_exprs = [
        measure.alias(name)
        for name, measure in {"visit_count": count("*"), **measures}.items()
    ]
    return materialize(
        filter_known_zones(
            filter_zoned_visits(visits).groupBy("zone_id", *slots).agg(*agg_exprs),
            zones,
        )
    )


def explode_hours(days: DataFrame) -> DataFrame:
    """Explode each row into one row per ``hour`` from 0 to 23."""
    return days.withColumn("hour", explode(sequence(lit(0), lit(23))))
