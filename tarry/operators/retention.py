"""Daily rollups that replace expired visits. They omit device identifiers and preserve each zone's mean dwell time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide

from tarry.functions.sums import FRACTIONAL_TYPE, split_seconds, sum_terms
from tarry.functions.times import date_of, timestamp_literal
from tarry.schemas import BIGINT, DATE, DOUBLE, schema

DAILY_TOTALS = schema(
    zone_id=BIGINT,
    visit_date=DATE,
    visit_count=BIGINT,
    dwell_count=BIGINT,
    whole_dwell=DOUBLE,
    fractional_dwell=FRACTIONAL_TYPE,
)

_SUM_COLUMNS = DAILY_TOTALS.names[2:]


def _latest_visit_time() -> Column:
    return greatest("entered_at", "exited_at")


def is_expired(cutoff: datetime) -> Column:
    """Check whether a visit's latest timestamp is before ``cutoff``. Visits without timestamps never expire."""
    return coalesce(_latest_visit_time() < timestamp_literal(cutoff), lit(False))


def union_expired_totals(
    visits: DataFrame, expired_totals: DataFrame | None = None
) -> DataFrame:
    """Add the rollup measures to each visit and union with ``expired_totals``, filling missing columns with nulls."""
    measures = (
        lit(1),
        col("dwell_seconds").isNotNull().cast("int"),
        *split_seconds("dwell_seconds"),
    )
    df = visits.withColumns(dict(zip(_SUM_COLUMNS, measures)))
    return (
        df
        if expired_totals is None
        else df.unionByName(expired_totals, allowMissingColumns=True)
    )


def daily_totals(visits: DataFrame) -> DataFrame:
    """Aggregate visits by zone and the date of each visit's latest timestamp."""
    grouped = union_expired_totals(visits).groupBy(
        "zone_id", date_of(_latest_visit_time()).alias("visit_date")
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))


def mean_dwell() -> Column:
    """Return an aggregate over :func:`union_expired_totals` for the untruncated mean of non-null dwell times."""
    return try_divide(
        sum_terms("whole_dwell", "fractional_dwell"), F.sum("dwell_count")
    )
