"""Exact quantiles computed from histograms, which avoids sorting a group's rows in a single task.

The quantile for ``percent`` is the smallest value whose cumulative frequency reaches that percentage.
The median of an even count is therefore the lower of the two middle values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, shiftright, when

from tarry.functions.columns import ColumnOrName, as_column
from tarry.sources.folders import materialize


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "up_to": F.sum("count").over(ordered_window),
            "total": F.sum("count").over(group_window),
        }
    )


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count``, cumulative count (``up_to``) and group ``total`` per group and distinct value.

    Intended for low-cardinality values, such as whole seconds or signal levels.
    """
    return _with_cumulative_counts(
        df.groupBy(*keys, value_col).count(), keys, value_col
    )


def _reaches_percentile(
    cumulative_count: ColumnOrName, percent: int | Column
) -> Column:
    return as_column(cumulative_count) * 100 >= col("total") * percent


def quantile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression that computes a quantile from a :func:`histogram`."""
    return F.min(when(_reaches_percentile("up_to", percent), col(value_col)))


def share(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of a :func:`histogram`'s total count matching ``condition``."""
    return F.sum(when(condition, col("count")).otherwise(0)) / F.sum("count")


def high_cardinality_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: dict[str, int],
    bucket_bits: int = 17,
) -> DataFrame:
    """Compute per-group quantiles of a high-cardinality integer column, one column per entry in ``percentiles``.

    The first pass counts rows in buckets of ``2 ** bucket_bits`` values and finds the bucket containing each
    quantile. The second pass aggregates only those buckets. ``df`` is read twice.
    """
    bucketed = df.withColumn("band", shiftright(value_col, bucket_bits))
    buckets = histogram(bucketed, keys, "band").withColumn(
        "below", col("up_to") - col("count")
    )
    has_quantile = exists(
        lit(list(percentiles.values())),
        lambda p: _reaches_percentile("up_to", p) & ~_reaches_percentile("below", p),
    )
    target_buckets = materialize(
        buckets.where(has_quantile).select(*keys, "band", "below", "total")
    )

    counts = (
        bucketed.join(target_buckets, [*keys, "band"])
        .groupBy(*target_buckets.columns, value_col)
        .count()
    )
    cumulative_count = col("below") + F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    ranked = counts.withColumn("up_to", cumulative_count)
    return ranked.groupBy(*keys).agg(
        *(
            quantile(value_col, percent).alias(name)
            for name, percent in percentiles.items()
        )
    )
