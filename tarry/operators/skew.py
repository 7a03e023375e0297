"""Skew handling for ordered groups that may be too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    greatest,
    lag,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tarry.sources.folders import materialize

# Groups up to this size are never split.
MAX_GROUP_ROWS = 50_000
# This many narrow rows fit in about 100 MB of task memory.
ROWS_PER_TASK = 500_000

_NUM_HASH_BUCKETS = 1 << 15


def profile_key_skew(
    rows: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> tuple[int, Column | None]:
    """Compute the row count and the :func:`detect_hot_keys` predicate in one pass.

    Rows are counted per hash bucket of the key, so the pass shuffles and returns a bounded number of rows
    regardless of key cardinality. A bucket is hot if it exceeds both ``max_rows`` and twice the mean size.
    """
    bucket = pmod(xxhash64(*keys), lit(_NUM_HASH_BUCKETS))
    bucket_counts = rows.groupBy(bucket.alias("bucket")).count()
    large_buckets = collect_list(
        when(col("count") > max_rows, struct("bucket", "count"))
    )
    row_count, candidates = bucket_counts.agg(F.sum("count"), large_buckets).first()
    hot_buckets = [
        bucket_id
        for bucket_id, size in candidates
        if size * _NUM_HASH_BUCKETS > 2 * row_count
    ]
    return row_count or 0, bucket.isin(hot_buckets) if hot_buckets else None


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> Column | None:
    """Return a predicate matching all hot keys, with possible false positives, or ``None`` if no key is hot."""
    return profile_key_skew(rows, keys, max_rows)[1]


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``row_count`` narrow rows, keeping task size bounded."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, ceil(row_count / ROWS_PER_TASK)), *keys)


def distinct_rows(rows: DataFrame, max_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Deduplicate ``rows`` in bounded memory. The input is read more than once, so it should be cheap to compute.

    A plain ``distinct`` makes each map task track every row it reads, which gains nothing when duplicates are
    rare. Here only heavily duplicated rows are deduplicated before the shuffle, and the rest after it.
    """
    row_count, is_hot = profile_key_skew(rows, rows.columns, max_rows)
    if is_hot is not None:
        rows = rows.where(~is_hot).union(rows.where(is_hot).distinct())
    return repartition_by_size(rows, rows.columns, row_count).distinct()


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-tolerant window functions over rows grouped by ``keys`` and strictly ordered by ``order``.

    If any group is oversized, all rows get a ``slice`` column that splits such groups into contiguous
    ranges. Each slice is processed independently, and one summary row per slice passes state to the
    later slices. Without oversized groups, plain window functions are used.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool = False

    @classmethod
    def split(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slice_exprs: Sequence[Column],
        max_rows: int = MAX_GROUP_ROWS,
    ) -> "OrderedGroups":
        """Split oversized groups by each of ``slice_exprs`` in turn, subdividing slices that are still too large.

        Each expression must be a bigint that is non-decreasing along ``order`` among rows that match on the
        preceding expressions. The first pass counts all rows. Later passes read only the oversized groups.
        """
        completed_parts = []
        remaining = rows.withColumn("slice", array().cast("array<bigint>"))
        for slice_expr in slice_exprs:
            is_hot = detect_hot_keys(remaining, [*keys, "slice"], max_rows)
            if is_hot is None:
                break
            completed_parts.append(remaining.where(~is_hot))
            subdivided = remaining.where(is_hot).withColumn(
                "slice", array_append("slice", slice_expr)
            )
            remaining = materialize(subdivided, bulk=True)
        if not completed_parts:
            return cls(rows, keys, order)
        return cls(
            reduce(DataFrame.union, completed_parts, remaining),
            keys,
            order,
            sliced=True,
        )

    @property
    def partition(self) -> list[str]:
        """The window partition columns, including ``slice`` if the groups were split."""
        return [*self.keys, "slice"] if self.sliced else list(self.keys)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by ``condition``, preserving the grouping and ordering."""
        return replace(self, rows=self.rows.where(condition))

    def with_previous(self, **columns: str) -> "OrderedGroups":
        """Add lagged columns from the group's previous row, specified as ``new_name="column"``."""
        values = struct(*columns.values())
        within_slice = lag(values).over(self._rows_in_order())
        carryover = lag("summary").over(self._slices_in_order())
        rows = self._look_back(
            within_slice, max_by(values, struct(*self.order)), carryover
        )
        lagged_cols = {
            name: coalesce("within", "carried")[column]
            for name, column in columns.items()
        }
        return replace(
            self, rows=rows.withColumns(lagged_cols).drop("within", "carried")
        )

    def with_earlier_max(self, name: str, column: str) -> "OrderedGroups":
        """Add ``name``, the running maximum of ``column`` within the group, excluding the current row."""
        preceding_frame = (Window.unboundedPreceding, -1)
        within_slice = F.max(column).over(
            self._rows_in_order().rowsBetween(*preceding_frame)
        )
        carryover = F.max("summary").over(
            self._slices_in_order().rowsBetween(*preceding_frame)
        )
        rows = self._look_back(within_slice, F.max(column), carryover)
        return replace(
            self,
            rows=rows.withColumn(name, greatest("within", "carried")).drop(
                "within", "carried"
            ),
        )

    def _rows_in_order(self) -> WindowSpec:
        return Window.partitionBy(self.partition).orderBy(*self.order)

    def _slices_in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("slice")

    def _look_back(
        self, within_slice: Column, summary: Column, carryover: Column
    ) -> DataFrame:
        """Add ``within``, computed over the row's own slice, and ``carried``, from the summaries of earlier slices."""
        rows = self.rows.withColumn("within", within_slice)
        if not self.sliced:
            return rows.withColumn("carried", lit(None))
        summaries = (
            self.rows.where(F.size("slice") > 0)
            .groupBy(self.partition)
            .agg(summary.alias("summary"))
        )
        return rows.join(
            summaries.select(*self.partition, carryover.alias("carried")),
            self.partition,
            "left",
        )
