"""Data quality checks and cleaning for stored visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, min_by, when

from tarry.functions.macs import is_canonical_mac
from tarry.functions.times import DAY, SECOND, elapsed_seconds
from tarry.operators.spans import as_spans, spans_to_timestamps, merge_spans
from tarry.operators.visits import filter_valid_visits
from tarry.schemas import VISIT_VALUE_COLUMNS, ZONE_DEVICE_KEYS


def deduplicate_visits(visits: DataFrame) -> DataFrame:
    """Deduplicate visits on their value columns, keeping the smallest id and the row count as ``copies``."""
    origin_aggs = (
        [min_by("origin", "visit_id").alias("origin")]
        if "origin" in visits.columns
        else []
    )
    return visits.groupBy(VISIT_VALUE_COLUMNS).agg(
        F.min("visit_id").alias("visit_id"), count("*").alias("copies"), *origin_aggs
    )


def dwell_error_reason() -> Column:
    """Return why ``dwell_seconds`` differs from exit minus entry, or null if it matches or the times are invalid.

    The reason is ``missing`` for a null dwell, ``midnight`` if it is too low by whole days, and ``mismatch`` otherwise.
    """
    shortfall = elapsed_seconds() - col("dwell_seconds")
    reason = (
        when(col("dwell_seconds").isNull(), "missing")
        .when((shortfall > 0) & (shortfall % (DAY // SECOND) == 0), "midnight")
        .when(shortfall != 0, "mismatch")
    )
    return when(col("exited_at") >= col("entered_at"), reason)


def recompute_dwell(visits: DataFrame) -> DataFrame:
    """Replace missing or incorrect ``dwell_seconds`` with exit time minus entry time."""
    corrected_dwell = when(
        dwell_error_reason().isNotNull(), elapsed_seconds()
    ).otherwise(col("dwell_seconds"))
    return visits.withColumn("dwell_seconds", corrected_dwell)


def sessionize_visits(visits: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge valid visits of the same device and zone that overlap or are less than ``gap_seconds`` apart."""
    spans = as_spans(filter_valid_visits(visits)).withColumn("visit_count", lit(1))
    session_spans = merge_spans(
        spans, ZONE_DEVICE_KEYS, gap_seconds * SECOND, {"visit_count": F.sum}
    )
    sessions = spans_to_timestamps(
        session_spans.withColumn("stay_seconds", (col("end") - col("start")) / SECOND)
    )
    return sessions.select(
        *ZONE_DEVICE_KEYS, "entered_at", "exited_at", "stay_seconds", "visit_count"
    )


def find_visit_quality_issues(visits: DataFrame) -> DataFrame:
    """Return one row per ``visit_id`` and ``problem`` that would distort a report or exclude the visit from it."""
    checks = {
        "no_zone": col("zone_id").isNull(),
        "no_entry": col("entered_at").isNull(),
        "no_exit": col("exited_at").isNull(),
        "no_dwell": col("dwell_seconds").isNull(),
        "exit_before_entry": col("exited_at") < col("entered_at"),
        "negative_dwell": col("dwell_seconds") < 0,
        "dwell_mismatch": col("dwell_seconds") != elapsed_seconds(),
        "odd_mac": ~is_canonical_mac("mac"),
    }
    problems = array(*(when(failed, name) for name, failed in checks.items()))
    return visits.select("visit_id", explode(problems).alias("problem")).dropna(
        subset="problem"
    )
