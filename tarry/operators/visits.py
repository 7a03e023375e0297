"""Filters and joins on stored visits, shared across jobs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tarry.functions.times import date_of, elapsed_seconds, timestamp_literal

# A journey consists of one device's visits on a single entry date.
JOURNEY_KEYS = ["mac", "entry_date"]


def filter_dated_visits(visits: DataFrame) -> DataFrame:
    """Return visits with a non-null entry time, adding its date as ``entry_date``."""
    return visits.where(col("entered_at").isNotNull()).withColumn(
        "entry_date", date_of("entered_at")
    )


def filter_zoned_visits(visits: DataFrame) -> DataFrame:
    """Return visits with a non-null entry time and zone id, whether or not the zone is known."""
    return filter_dated_visits(visits).where(col("zone_id").isNotNull())


def filter_valid_visits(visits: DataFrame) -> DataFrame:
    """Return visits with a zone id and an exit at or after their entry, adding the duration as ``elapsed_seconds``."""
    valid_visits = filter_zoned_visits(visits).where(
        col("exited_at") >= col("entered_at")
    )
    return valid_visits.withColumn("elapsed_seconds", elapsed_seconds())


def filter_known_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the rows whose ``zone_id`` is in ``zones``."""
    return df.join(zones.select("zone_id"), "zone_id", "left_semi")


def join_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone_name``, and drop the rows whose zone is null or unknown.

    The broadcast hint is deliberately omitted: Spark broadcasts ``zones`` automatically while it is small
    enough, and falls back to a shuffle join otherwise.
    """
    return df.join(zones.select("zone_id", "zone_name"), "zone_id")


def filter_zone(visits: DataFrame, zone_id: int) -> DataFrame:
    """Return the visits for the given zone."""
    return visits.where(col("zone_id") == zone_id)


def filter_entered_since(visits: DataFrame, start: datetime) -> DataFrame:
    """Return visits with an entry time at or after ``start``, pruning any earlier ``entry_date`` partitions."""
    if "entry_date" in visits.columns:
        visits = visits.where(col("entry_date") >= date_of(timestamp_literal(start)))
    return visits.where(col("entered_at") >= timestamp_literal(start))


def is_within_period(start: datetime, end: datetime) -> Column:
    """Check whether a visit falls entirely within the period. Both bounds are inclusive."""
    return (col("entered_at") >= timestamp_literal(start)) & (
        col("exited_at") <= timestamp_literal(end)
    )


def filter_period(visits: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return visits that fall entirely within the period, excluding those with a null entry or exit time.

    Later partitions are not pruned, since they can contain visits whose exit precedes their entry.
    """
    return filter_entered_since(visits, start).where(is_within_period(start, end))
