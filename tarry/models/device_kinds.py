"""Classify devices as visitors, staff or fixed equipment from behavioural features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_if,
    get,
    greatest,
    hour,
    lit,
    log,
    log1p,
    size,
    try_divide,
    when,
)

from tarry.functions.times import date_of, elapsed_seconds
from tarry.schemas import DEVICE_KINDS, VISITOR

# Visitors arrive within these hours. Staff and equipment also appear outside them.
OPENING_HOURS = (9, 17)

FEATURES = [
    "log_visits",
    "log_days",
    "log_zones",
    "log_zones_per_day",
    "mean_log_seconds",
    "off_hours_share",
]


def get_known_kind_labels(labels: DataFrame) -> DataFrame:
    """Return ``mac`` and ``label`` for the registered devices whose kind is in ``DEVICE_KINDS``."""
    return labels.where(col("kind").isin(*DEVICE_KINDS)).select(
        "mac", col("kind").alias("label")
    )


def build_device_features(visits: DataFrame) -> DataFrame:
    """Compute non-null ``FEATURES`` per ``mac``. Collected sets are bounded by the number of dates and zones."""
    duration = when(elapsed_seconds() >= 0, elapsed_seconds())
    daily_zone_stats = visits.groupBy(
        "mac", "zone_id", date_of("entered_at").alias("entry_date")
    ).agg(
        count("*").alias("visits"),
        count(duration).alias("timed"),
        F.sum(log1p(duration)).alias("log_seconds"),
        count_if(~hour("entered_at").between(*OPENING_HOURS)).alias("off_hours"),
    )
    num_days, num_zones = (
        greatest(size(collect_set(name)), lit(1)) for name in ("entry_date", "zone_id")
    )
    device_features = daily_zone_stats.groupBy("mac").agg(
        log(F.sum("visits")).alias("log_visits"),
        log(num_days).alias("log_days"),
        log(num_zones).alias("log_zones"),
        log(count("*") / num_days).alias("log_zones_per_day"),
        try_divide(F.sum("log_seconds"), F.sum("timed")).alias("mean_log_seconds"),
        (F.sum("off_hours") / F.sum("visits")).alias("off_hours_share"),
    )
    return device_features.fillna(0.0, FEATURES)


def predict_kinds(training: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``predicted_kind`` to ``devices`` using a logistic regression fitted to the ``label`` of ``training``.

    Balanced class weights correct for class imbalance. With no training examples, every device defaults to visitor.
    """
    class_counts = dict(training.groupBy("label").count().collect())
    kinds = [kind for kind in DEVICE_KINDS if kind in class_counts] or [VISITOR]
    if len(kinds) == 1:
        return devices.withColumn("predicted_kind", lit(kinds[0]))

    class_weights = [
        sum(class_counts.values()) / len(kinds) / class_counts[kind] for kind in kinds
    ]
    label_idx = (array_position(lit(kinds), col("label")) - 1).cast("int")
    examples = training.withColumns(
        {"kind_no": label_idx, "weight": get(lit(class_weights), label_idx)}
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    classifier = LogisticRegression(
        labelCol="kind_no", weightCol="weight", regParam=0.01, tol=1e-4
    )
    scored = classifier.fit(assembler.transform(examples)).transform(
        assembler.transform(devices)
    )
    predicted = get(lit(kinds), col("prediction").cast("int"))
    return scored.select(*devices.columns, predicted.alias("predicted_kind"))
