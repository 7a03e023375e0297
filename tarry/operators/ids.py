"""Generate consecutive surrogate keys without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
)

from tarry.sources.folders import materialize

# ``monotonically_increasing_id`` stores the row position in this many low bits and the partition id above them.
_POSITION_BITS = 33


def assign_ids(
    df: DataFrame, id_column: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1``, in ascending ``order_by`` order with nulls first.

    Rows are range-partitioned on all sort columns, so a skewed leading value is also split across partitions.
    Each id is the row's position in its partition plus the row count of all preceding partitions. Positions
    are materialized before counting, so recomputation after an executor failure cannot change them.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        partitioned.withColumn("place", monotonically_increasing_id()), bulk=True
    ).withColumns(
        {
            "range_no": shiftright("place", _POSITION_BITS),
            "position": col("place").bitwiseAND((1 << _POSITION_BITS) - 1),
        }
    )
    # One row per shuffle partition regardless of input size, so the global window and broadcast are safe.
    partition_offset = F.sum("count").over(Window.orderBy("range_no")) - col("count")
    offsets = (
        indexed.groupBy("range_no")
        .count()
        .select("range_no", partition_offset.alias("rows_before"))
    )
    new_id = col("rows_before") + col("position") + (after + 1)
    return indexed.join(broadcast(offsets), "range_no").select(
        new_id.alias(id_column), *df.columns
    )
