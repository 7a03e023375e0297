"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def explode_structs(*structs: Column) -> Column:
    """Return a generator expression that explodes each input row into one row per struct."""
    return inline(array(*structs))


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse the same
    string repeatedly. Generator output is not inlined.
    """
    return rows.select("*", explode_structs(make_struct(**columns)))
