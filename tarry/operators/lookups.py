"""Dropping rows by their keys. Null keys are equal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tarry.functions.columns import all_of


def _filter_by_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    listed = others.select(*(col(key).alias(f"listed_{key}") for key in keys))
    return rows.join(
        listed, all_of(col(key).eqNullSafe(col(f"listed_{key}")) for key in keys), how
    )


def anti_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose ``keys`` do not occur in ``others``."""
    return _filter_by_keys(rows, others, keys, "left_anti")


def anti_join_history(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The same as :func:`without_keys`, for a ``history`` that is far larger than the ``batch``.

    An anti-join cannot broadcast its left side. Narrowing the history to the batch's keys first can, so
    for a small batch the history is only scanned and never shuffled.
    """
    return anti_join(batch, _filter_by_keys(history, batch, keys, "left_semi"), keys)
