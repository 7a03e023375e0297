"""Time-partitioned streaming history, laid out so that a micro-batch reads only the time ranges it needs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit
from pyspark.sql.types import StructType

from tarry.functions.times import HOUR, SECOND, floor_to, to_micros
from tarry.schemas import BIGINT, schema
from tarry.sources.table import Table

# Maximum number of time spans per scan. Above this, the spans separated by the smallest gaps are merged.
_MAX_SCAN_SPANS = 32

Span = tuple[int, int]


def _coalesce_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge ``spans`` into at most ``_MAX_SCAN_SPANS`` covering spans. No input span may contain another."""
    starts, ends = map(sorted, zip(*spans))
    widest_gaps = sorted(range(1, len(starts)), key=lambda i: ends[i - 1] - starts[i])
    splits = sorted(widest_gaps[: _MAX_SCAN_SPANS - 1])
    return [
        (starts[lo], ends[hi - 1]) for lo, hi in zip([0, *splits], [*splits, len(ends)])
    ]


class History(Table):
    """A table partitioned by the ``hour`` of ``time_column`` and sorted by time within each file.

    ``micros`` stores the timestamp as an integer so that Parquet can skip files and pages. A late row goes to
    the partition of its event time, so it neither widens the min/max statistics of recent files nor forces its
    batch to scan the hours in between.
    """

    def __init__(
        self, spark: SparkSession, path: str, data_schema: StructType, time_column: str
    ) -> None:
        super().__init__(
            spark, path, schema(data_schema, micros=BIGINT, hour=BIGINT), "hour"
        )
        self.columns = data_schema.names
        self.time = time_column

    def filed(self, df: DataFrame) -> DataFrame:
        """Add the ``micros`` sort column and the ``hour`` partition column to ``df``."""
        with_micros = df.withColumn("micros", to_micros(self.time))
        return with_micros.withColumn(
            "hour", call_function("div", floor_to("micros", HOUR), lit(HOUR))
        )

    def _arrange(self, rows: DataFrame, partition_cols: list[str]) -> DataFrame:
        return (
            super()
            ._arrange(rows, partition_cols)
            .sortWithinPartitions("hour", "micros")
        )

    def add(self, df: DataFrame, label: str) -> None:
        """Append ``df`` and compact the hourly partitions that have too many files."""
        self.append(self.filed(df), label)
        self.compact()

    def everything(self) -> DataFrame:
        """Return all rows without the ``micros`` and ``hour`` columns."""
        return self.read().select(self.columns)

    def between(self, start: int, end: int) -> DataFrame:
        """Return the rows from ``start`` to ``end`` inclusive, both given in epoch microseconds."""
        return self._during(
            [(start, end)],
            {hour for hour in self.dates() if start // HOUR <= hour <= end // HOUR},
        )

    def near(self, df: DataFrame, margin_seconds: int = 0) -> DataFrame:
        """Return a superset of the stored rows within ``margin_seconds`` of any row in ``df``.

        For each hour in ``df``, the scan covers its min-to-max time range plus the margin. If the table is
        empty, ``df`` is not evaluated, which saves a new stream a pass over its backlog.
        """
        if not self.dates():
            return self.everything()
        bounds = (
            F.min("micros") - margin_seconds * SECOND,
            F.max("micros") + margin_seconds * SECOND,
        )
        spans = [
            row[1:]
            for row in self.filed(df).groupBy("hour").agg(*bounds).dropna().collect()
        ]
        return self._during(
            spans,
            {
                hour
                for start, end in spans
                for hour in range(start // HOUR, end // HOUR + 1)
            },
        )

    def newest(self) -> int | None:
        """Return the latest timestamp in epoch microseconds, or ``None`` if the table is empty."""
        return self.read(sorted(self.dates())[-1:]).agg(F.max("micros")).first()[0]

    def _during(self, spans: list[Span], hours: set[int]) -> DataFrame:
        predicates = (
            [
                f"micros BETWEEN {start} AND {end}"
                for start, end in _coalesce_spans(spans)
            ]
            if spans
            else ["false"]
        )
        return self.read(hours).where(" OR ".join(predicates)).select(self.columns)
