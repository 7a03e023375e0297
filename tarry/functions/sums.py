"""Deterministic sums and means of durations in seconds, independent of row order.

Floating-point addition is not associative, so row order affects the low-order bits. Reports compare means for equality
and truncate them to integers, which would expose those differences. Whole values are summed as doubles and fractional
values as decimals, so both sums are exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, rint, try_divide, when
from pyspark.sql.types import DecimalType

from tarry.functions.columns import ColumnOrName, as_column

FRACTIONAL_TYPE = DecimalType(38, 18)


def split_seconds(seconds: ColumnOrName) -> tuple[Column, Column]:
    """Return two terms for exact summation: ``(double, null)`` for a whole value, otherwise ``(null, decimal)``."""
    value = as_column(seconds)
    is_whole = value == rint(value)
    return when(is_whole, value), when(~is_whole, value.cast(FRACTIONAL_TYPE))


def sum_terms(whole: ColumnOrName, fractional: ColumnOrName) -> Column:
    """Sum the terms from :func:`split_seconds`, or their partial sums. Return null if there are none."""
    whole_sum = F.sum(whole)
    fractional_sum = F.sum(fractional).cast("double")
    return coalesce(whole_sum + fractional_sum, whole_sum, fractional_sum)


def sum_seconds(seconds: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or null if there are none."""
    return sum_terms(*split_seconds(seconds))


def mean_seconds(seconds: ColumnOrName) -> Column:
    """Return the mean of the non-null values, or null if there are none."""
    return try_divide(sum_seconds(seconds), count(seconds))


def truncate_to_long(number: ColumnOrName) -> Column:
    """Truncate toward zero to a bigint: 20.67 becomes 20 and -20.67 becomes -20."""
    return as_column(number).try_cast("bigint")
