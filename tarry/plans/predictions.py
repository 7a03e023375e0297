"""Jobs that train and apply models. Jobs with a holdout set return actual values alongside predictions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    date_add,
    hour,
    lit,
    substring,
)

from tarry.functions.times import timestamp_at_hour, elapsed_seconds, timestamp_literal
from tarry.models import device_kinds
from tarry.models.dwell import predict_dwell_seconds
from tarry.models.footfall import forecast_visits
from tarry.models.head_count import calibrate, heard_people
from tarry.models.next_zone import predict_next_zones
from tarry.models.segments import assign_segments
from tarry.operators import journeys
from tarry.operators.footfall import count_entries, explode_hours
from tarry.operators.grids import fill_zone_grid
from tarry.operators.visits import JOURNEY_KEYS, join_zones, filter_valid_visits
from tarry.sources.folders import materialize
from tarry.sources.inputs import has_table, scan_table

# Default train/test split date. Models are trained on the visits before it.
DEFAULT_CUTOFF = date(2024, 4, 22)
# Labelled devices whose MAC ends in one of these characters are held out of training for evaluation.
HELD_OUT_ENDINGS = ("0", "1", "2", "3")


def forecast_zone_footfall(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, days: int = 7
) -> DataFrame:
    """Forecast hourly visits per zone for ``days`` days starting at ``cutoff``, alongside the actual counts."""
    visits = scan_table(spark, data_dir, "visits")
    zones = scan_table(spark, data_dir, "zones")
    visits = visits.where(
        col("entered_at") < timestamp_literal(cutoff + timedelta(days=days))
    )
    counts = count_entries(
        visits, zones, "entry_date", hour("entered_at").alias("hour")
    )
    forecast_dates = spark.range(days).select(
        date_add(lit(cutoff), col("id").cast("int")).alias("entry_date")
    )
    history = counts.where(col("entry_date") < cutoff)
    return forecast_visits(
        history, fill_zone_grid(counts, explode_hours(forecast_dates), zones)
    ).select(
        "zone_id",
        timestamp_at_hour("entry_date", "hour").alias("hour_start"),
        col("visit_count").alias("actual_visits"),
        "predicted_visits",
    )


def predict_dwell(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the dwell time of each visit from ``cutoff`` onward, using features available at entry."""
    visits = filter_valid_visits(scan_table(spark, data_dir, "visits"))
    is_training = col("entered_at") < timestamp_literal(cutoff)
    predictions = predict_dwell_seconds(
        visits.where(is_training), visits.where(~is_training)
    )
    actual = col("elapsed_seconds").alias("actual_seconds")
    return predictions.select("visit_id", "zone_id", actual, "predicted_seconds")


def predict_next_zone(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the destination zone of each transition from ``cutoff`` onward, to anticipate crowding."""
    ordered = journeys.order_journeys(scan_table(spark, data_dir, "visits"))
    is_training = col("entered_at") < timestamp_literal(cutoff)
    training = ordered.where(is_training)
    transitions = journeys.find_zone_transitions(
        ordered.where(~is_training)
    ).rows.select("from_visit_id", "from_zone_id", "zone_id")
    departures = transitions.toDF("visit_id", "zone_id", "actual_zone_id")
    return predict_next_zones(
        training.rows, materialize(journeys.count_transitions(training)), departures
    )


def classify_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the manually labelled devices and classify every device as visitor, staff or equipment."""
    features = device_kinds.build_device_features(scan_table(spark, data_dir, "visits"))
    labelled = features.join(
        device_kinds.get_known_kind_labels(
            scan_table(spark, data_dir, "device_labels")
        ),
        "mac",
        "left",
    )
    has_label = col("label").isNotNull()
    is_held_out = has_label & substring("mac", -1, 1).isin(*HELD_OUT_ENDINGS)
    devices = materialize(labelled.withColumn("held_out", is_held_out))
    predictions = device_kinds.predict_kinds(
        devices.where(has_label & ~col("held_out")), devices
    )
    return predictions.select("mac", "label", "held_out", "predicted_kind")


def segment_visitors(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster journeys into visitor segments by zone count, mean dwell time and total duration."""
    feature_exprs = {
        "zone_count": count_distinct("zone_id"),
        "avg_elapsed_seconds": avg("elapsed_seconds"),
        "span_seconds": elapsed_seconds(F.min("entered_at"), F.max("exited_at")),
    }
    visits = filter_valid_visits(scan_table(spark, data_dir, "visits"))
    features = visits.groupBy(JOURNEY_KEYS).agg(
        *(expr.alias(name) for name, expr in feature_exprs.items())
    )
    return assign_segments(materialize(features), list(feature_exprs), segments)


def estimate_head_count(
    spark: SparkSession, data_dir: str, detection_rate: float | None = None
) -> DataFrame:
    """Estimate how many people, rather than devices, visit each zone each day.

    ``detection_rate`` is the share of visitors whose phone is detected. By default it is calibrated per zone from
    the attendants' manual ``head_counts``, falling back to 1 if that table is missing.
    """
    if detection_rate is not None and not 0 < detection_rate <= 1:
        raise ValueError(
            f"detection_rate must be above 0 and at most 1, got {detection_rate}"
        )
    detected = heard_people(
        scan_table(spark, data_dir, "visits"),
        scan_table(spark, data_dir, "device_labels"),
    )
    if detection_rate is None and has_table(spark, data_dir, "head_counts"):
        estimates = calibrate(detected, scan_table(spark, data_dir, "head_counts"))
    else:
        estimates = detected.withColumn(
            "estimated_people", col("heard_people") / (detection_rate or 1.0)
        )
    enriched = join_zones(estimates, scan_table(spark, data_dir, "zones"))
    return enriched.select(
        "zone_id",
        "zone_name",
        "entry_date",
        "device_count",
        "visitor_devices",
        "estimated_people",
    )
