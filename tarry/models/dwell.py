"""Predict a visit's dwell time at the moment of entry.

Log duration is modelled as a global mean plus additive effects for the zone, the hour of entry and the
device. Each effect is fitted to the residuals of the previous ones and shrunk toward 0 when it is based
on few visits. An unseen zone or device has an effect of 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    rint,
)

from tarry.operators.quantiles import histogram, quantile
from tarry.sources.folders import materialize

# Shrinkage strength: an effect estimated from this many visits is halved.
PRIOR_VISITS = 5


def _median_residual(visits: DataFrame, key: str) -> DataFrame:
    """Compute the median residual per key, which minimizes absolute error. 1% duration bins keep histograms small."""
    binned = visits.withColumn("step", rint(col("residual") * 100))
    return (
        histogram(binned, [key], "step")
        .groupBy(key)
        .agg(
            (quantile("step", 50) / 100).alias("centre"), F.sum("count").alias("visits")
        )
    )


def _mean_residual(visits: DataFrame, key: str) -> DataFrame:
    """Compute the mean residual per key, which is more stable than the median for keys with few visits."""
    return visits.groupBy(key).agg(
        avg("residual").alias("centre"), count("*").alias("visits")
    )


def predict_dwell_seconds(training: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` to ``arrivals`` from zone, mac and entry hour. ``training`` must hold valid visits."""
    hour = F.hour("entered_at").alias("hour")
    log_durations = training.select(
        "zone_id", "mac", hour, log1p("elapsed_seconds").alias("residual")
    )
    residuals = materialize(log_durations, bulk=True)
    global_mean = residuals.agg(avg("residual")).first()[0] or 0.0
    residuals = residuals.withColumn("residual", col("residual") - global_mean)
    scored = arrivals.select("*", hour, lit(global_mean).alias("log_seconds"))

    shrunk_effect = (
        col("centre") * col("visits") / (col("visits") + PRIOR_VISITS)
    ).alias("effect")
    effect = coalesce("effect", lit(0.0))
    for key, estimator in (
        ("zone_id", _median_residual),
        ("hour", _median_residual),
        ("mac", _mean_residual),
    ):
        effects = materialize(estimator(residuals, key).select(key, shrunk_effect))
        residuals = residuals.join(effects, key, "left").withColumn(
            "residual", col("residual") - effect
        )
        scored = scored.join(effects, key, "left").withColumn(
            "log_seconds", col("log_seconds") + effect
        )
        residuals = residuals.drop("effect")
        scored = scored.drop("effect")
    return scored.select(
        *arrivals.columns,
        greatest(expm1("log_seconds"), lit(0.0)).alias("predicted_seconds")
    )
