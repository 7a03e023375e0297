"""Estimate head counts from detected devices.

Counting distinct MAC addresses overcounts people in four detectable ways: inconsistent address formats,
staff and equipment devices, duplicate detections by neighbouring sensors, and people carrying two devices.
It undercounts when addresses are invalid, and misses people without a phone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from tarry.functions.macs import normalize_mac, is_canonical_mac, mac_to_long
from tarry.functions.times import date_of
from tarry.models.device_kinds import (
    build_device_features,
    predict_kinds,
    get_known_kind_labels,
)
from tarry.operators.companions import CompanionRules, find_companion_groups
from tarry.operators.journeys import order_journeys
from tarry.operators.visits import JOURNEY_KEYS, filter_zoned_visits
from tarry.schemas import VISITOR
from tarry.sources.folders import materialize

# Devices whose entries and exits match this closely count as one person, up to MAX_DEVICES_PER_PERSON.
SAME_PERSON_RULES = CompanionRules(tolerance_seconds=3, min_zones=3)
MAX_DEVICES_PER_PERSON = 2
# Smoothing strength: at this many detected people, a zone's calibration ratio has the same weight as the park's.
PRIOR_PEOPLE = 200

_ZONE_DATE_KEY = ["zone_id", "entry_date"]


def _clean_visits(visits: DataFrame) -> DataFrame:
    """Return zoned visits with a numeric ``mac`` (null if invalid) and its raw ``spelling`` (empty if canonical)."""
    return (
        filter_zoned_visits(visits)
        .withColumn("canonical", normalize_mac("mac"))
        .select(
            "visit_id",
            *_ZONE_DATE_KEY,
            "entered_at",
            # A visit with a missing or invalid exit time still counts, so fall back to the entry time.
            greatest("entered_at", "exited_at").alias("exited_at"),
            when(col("mac") == col("canonical"), "")
            .otherwise(col("mac"))
            .alias("spelling"),
            mac_to_long("canonical").alias("mac"),
        )
    )


def _find_non_visitor_macs(visits: DataFrame, labels: DataFrame) -> DataFrame:
    """Return staff and equipment MACs, using known labels where available and predictions otherwise."""
    known_labels = get_known_kind_labels(labels).where(is_canonical_mac("mac"))
    known_labels = known_labels.withColumn("mac", mac_to_long(normalize_mac("mac")))
    devices = materialize(
        build_device_features(visits).join(known_labels, "mac", "left")
    )
    predictions = predict_kinds(devices.dropna(subset="label"), devices)
    return predictions.where(coalesce("label", "predicted_kind") != VISITOR).select(
        "mac"
    )


def _drop_contained_visits(visits: DataFrame) -> DataFrame:
    """Drop duplicate detections by other sensors: visits fully contained in an earlier visit of the same device."""
    journeys = order_journeys(visits).with_earlier_max("seen_until", "exited_at")
    deduplicated = journeys.rows.where(
        col("seen_until").isNull() | (col("exited_at") > col("seen_until"))
    )
    return deduplicated.select(*JOURNEY_KEYS, "zone_id", "entered_at", "exited_at")


def _count_devices_and_people(visits: DataFrame) -> DataFrame:
    """Count ``visitor_devices`` and the people carrying them (``carriers``) per zone and date."""
    same_person_groups = find_companion_groups(visits, SAME_PERSON_RULES).where(
        col("group_size") <= MAX_DEVICES_PER_PERSON
    )
    stops = (
        visits.select(*JOURNEY_KEYS, "zone_id")
        .join(materialize(same_person_groups.drop("group_size")), JOURNEY_KEYS, "left")
        .distinct()
    )
    people_count = count_if(col("group_mac").isNull()) + count_distinct("group_mac")
    return stops.groupBy(_ZONE_DATE_KEY).agg(
        count("*").alias("visitor_devices"), people_count.alias("carriers")
    )


def heard_people(visits: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the raw ``device_count``, ``visitor_devices`` and detected people (``heard_people``) per zone and date.

    Visits without a valid address are extrapolated using the people-per-visit ratio of that day's other visits.
    """
    cleaned = materialize(_clean_visits(visits), bulk=True)
    visits_with_mac = cleaned.dropna(subset="mac")
    guest_visits = _drop_contained_visits(visits_with_mac).join(
        materialize(_find_non_visitor_macs(visits_with_mac, labels)), "mac", "left_anti"
    )
    visitor_counts = _count_devices_and_people(materialize(guest_visits, bulk=True))

    raw_counts = cleaned.groupBy(_ZONE_DATE_KEY).agg(
        count_distinct(coalesce("mac", lit(-1)), "spelling").alias("device_count"),
        count("mac").alias("addressed"),
        count_if(col("mac").isNull()).alias("anonymous"),
    )
    counts = materialize(
        raw_counts.join(visitor_counts, _ZONE_DATE_KEY, "left").fillna(0)
    )
    people_per_visit = coalesce(
        try_divide(F.sum("carriers"), F.sum("addressed")), lit(1.0)
    )
    daily_ratios = counts.groupBy("entry_date").agg(
        people_per_visit.alias("people_per_visit")
    )
    people_count = col("carriers") + col("anonymous") * col("people_per_visit")
    sensor_counts = counts.join(daily_ratios, "entry_date").withColumn(
        "heard_people", people_count
    )
    return sensor_counts.select(
        *_ZONE_DATE_KEY, "device_count", "visitor_devices", "heard_people"
    )


def calibrate(sensor_counts: DataFrame, manual_counts: DataFrame) -> DataFrame:
    """Add ``estimated_people`` by calibrating ``heard_people`` against attendants' manual counts.

    Zone ratios based on small samples are shrunk toward the park-wide ratio. Without manual counts the ratio is 1.
    """
    manual_by_zone_date = manual_counts.dropna().groupBy(
        "zone_id", date_of("counted_at").alias("entry_date")
    )
    paired_counts = manual_by_zone_date.agg(F.sum("people").alias("counted")).join(
        sensor_counts, _ZONE_DATE_KEY, "left"
    )
    # Exclude dates with no visits: they were not recorded, so they say nothing about sensor accuracy.
    paired_counts = paired_counts.join(
        sensor_counts.select("entry_date").distinct(), "entry_date"
    ).fillna(0, "heard_people")
    zone_totals = paired_counts.groupBy("zone_id").agg(
        F.sum("counted").alias("counted"), F.sum("heard_people").alias("heard")
    )
    zone_totals = materialize(zone_totals)
    overall_ratio = (
        zone_totals.agg(try_divide(F.sum("counted"), F.sum("heard"))).first()[0] or 1.0
    )
    zone_ratio = coalesce(
        (col("counted") + PRIOR_PEOPLE * overall_ratio) / (col("heard") + PRIOR_PEOPLE),
        lit(overall_ratio),
    )
    estimate = greatest(col("heard_people") * zone_ratio, lit(0.0))
    return sensor_counts.join(zone_totals, "zone_id", "left").select(
        *sensor_counts.columns, estimate.alias("estimated_people")
    )
