"""Arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

``timestampdiff``, ``date_trunc``, ``date_format`` and ``unix_micros`` all use the session time zone and are
off by an hour around DST transitions. These helpers do not depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    extract,
    floor,
    lit,
    pmod,
    rint,
    sequence,
    substring_index,
    timestamp_add,
    trunc,
    unix_micros,
    weekday,
    when,
)

from tarry.functions.columns import ColumnOrName, as_column

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def elapsed_seconds(
    start: ColumnOrName = "entered_at", end: ColumnOrName = "exited_at"
) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, exact for intervals of any length."""
    interval = as_column(end) - as_column(start)
    micros_of_minute = rint(
        extract(lit("SECOND"), interval).cast("double") * SECOND
    ).cast("bigint")
    return interval.cast("bigint") * SECOND + micros_of_minute % SECOND


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00:00."""
    return elapsed_micros(expr(_EPOCH), timestamp)


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp. The inverse of :func:`to_micros`."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def floor_to(micros: ColumnOrName, step: int | Column) -> Column:
    """Round ``micros`` down to a multiple of ``step``."""
    return as_column(micros) - pmod(as_column(micros), lit(step))


def ceil_to(micros: ColumnOrName, step: int) -> Column:
    """Round ``micros`` up to a multiple of ``step``."""
    return floor_to(as_column(micros) + (step - 1), step)


def overlapping_slot_starts(
    start: ColumnOrName, end: ColumnOrName, step: int | Column
) -> Column:
    """Return the start of each clock-aligned slot of length ``step`` that overlaps ``[start, end]``."""
    return sequence(
        floor_to(start, step), floor_to(end, step), lit(step).cast("bigint")
    )


def multiples_between(lower: ColumnOrName, upper: ColumnOrName, step: int) -> Column:
    """Return the multiples of ``step`` from ``lower`` to ``upper`` inclusive, or null if there are none."""
    start = ceil_to(lower, step)
    stop = as_column(upper)
    return when(start <= stop, sequence(start, stop, lit(step).cast("bigint")))


def truncate_to_second(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return from_micros(floor_to(to_micros(timestamp), SECOND))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def seconds_of_day(timestamp: ColumnOrName) -> Column:
    """Return the whole seconds since midnight, from 0 to 86399."""
    return floor(pmod(to_micros(timestamp), lit(DAY)) / SECOND).cast("int")


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def week_start_date(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the week."""
    return trunc(date_of(timestamp), "week")


def iso_weekday(timestamp: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_of(timestamp)) + 1


def timestamp_at_hour(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return timestamp_add("HOUR", hour, as_column(day).cast("timestamp_ntz"))


def to_utc_timestamp_ntz(instant: ColumnOrName) -> Column:
    """Convert an instant to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return from_micros(unix_micros(instant))
