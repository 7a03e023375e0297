"""Predict a visitor's next zone with a first-order Markov chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, when

from tarry.functions.columns import make_struct


def predict_next_zones(
    training_visits: DataFrame, transition_counts: DataFrame, departures: DataFrame
) -> DataFrame:
    """Add ``predicted_zone_id`` to ``departures``: the most frequent next zone in training for each ``zone_id``.

    Zones with no outgoing transitions fall back to the most visited other zone. Ties go to the smallest id.
    """
    most_likely_zone = F.min(
        make_struct(fewer=-col("move_count"), zone_id="to_zone_id")
    )["zone_id"]
    successors = transition_counts.groupBy(col("from_zone_id").alias("zone_id")).agg(
        most_likely_zone.alias("successor")
    )

    top_zones = (
        training_visits.groupBy("zone_id")
        .count()
        .orderBy(desc("count"), "zone_id")
        .take(2)
    )
    fallbacks = [
        when(col("zone_id") != zone.zone_id, zone.zone_id) for zone in top_zones
    ]
    prediction = coalesce("successor", *fallbacks).alias("predicted_zone_id")
    return departures.join(successors, "zone_id", "left").select(
        *departures.columns, prediction
    )
