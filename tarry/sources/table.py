"""Tables with atomic, retry-safe commits, built only on Spark's file writer.

Spark's ``append`` mode duplicates rows when a job is retried, and ``overwrite`` loses the table when a job
fails mid-write. Each commit is therefore staged under a hidden name and renamed to the next commit directory::

    visits/commit=1/entry_date=2024-03-04/part-....parquet
    visits/commit=1/_commit.json

A commit that replaces rows gets a negative number, so that a stream can read only the appends.
Committed files are never modified or deleted, so a job can read the partitions that it is overwriting.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from tarry.operators.lookups import anti_join
from tarry.sources.exports import empty_dataframe
from tarry.sources.folders import Draft, Folder, find_last_sequence_number

# A table is partitioned by date, or by epoch hour where daily partitions are too coarse.
PartitionValue = date | int | None
PartitionValues = Collection[PartitionValue]
# Identifies one data directory as (commit number, partition value).
CommitPartition = tuple[int, PartitionValue]

MAX_PARTS_PER_DATE = 50
# Every Nth commit marker embeds the preceding snapshot, so opening a table reads at most N markers.
MARKERS_PER_SUMMARY = 100
APPENDS_PATTERN = "commit=[0-9]*"

_COMMIT_MARKER = "_commit.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class _Snapshot:
    """Table state built by replaying commits. Partition values are strings, formatted as in directory names."""

    numbers: dict[str, list[int]] = field(default_factory=dict)
    replaced: list[str] = field(default_factory=list)
    labelled: dict[str, dict] = field(default_factory=dict)
    last_change: dict | None = None

    def add(self, commit: dict) -> None:
        for partition in commit["replaces"]:
            self.numbers.pop(partition, None)
        for partition in commit["writes"]:
            self.numbers.setdefault(partition, []).append(commit["number"])
        self.replaced = sorted({*self.replaced, *commit["replaces"]})
        if commit["label"]:
            self.labelled[_label_prefix(commit["label"])] = commit
        if commit["writes"] or commit["replaces"]:
            self.last_change = commit


def _label_prefix(label: str) -> str:
    return label.partition("#")[0]


def _format_partition_value(day: PartitionValue) -> str:
    return _NULL_PARTITION if day is None else str(day)


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether a :class:`Table` has been written at ``path``."""
    return Folder(spark, path).has("commit=1")


class Table:
    """A single-writer table stored as a directory of commits, optionally partitioned by a date column.

    Every write accepts a ``label`` as an idempotency key. A write whose label is already committed is a no-op,
    so job retries and micro-batch replays are safe. For a sequence such as ``stream#1``, ``stream#2``, only
    the latest label is tracked. An instance sees the commits that existed when it was created, plus its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.date_column = date_column
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.version = find_last_sequence_number(
            lambda version: self._marker_name(version) is not None
        )
        self._contents = _Snapshot()
        for version in range(
            max(self.version - self.version % MARKERS_PER_SUMMARY, 1), self.version + 1
        ):
            commit = self._marker(version)
            if "before" in commit:
                self._contents = _Snapshot(**commit.pop("before"))
            self._contents.add(commit)

    def _marker_name(self, version: int) -> str | None:
        return next(
            filter(
                self._folder.has,
                (f"commit={number}/{_COMMIT_MARKER}" for number in (version, -version)),
            ),
            None,
        )

    def _marker(self, version: int) -> dict:
        return json.loads(self._folder.read_text(self._marker_name(version)))

    def _day(self, raw_value: str) -> PartitionValue:
        if raw_value == _NULL_PARTITION:
            return None
        return (
            date.fromisoformat(raw_value)
            if self.schema[self.date_column].dataType == DateType()
            else int(raw_value)
        )

    def _parts_of(self, commit: dict) -> list[CommitPartition]:
        return [
            (commit["number"], self._day(partition)) for partition in commit["writes"]
        ]

    def labels(self) -> list[str]:
        """Return the committed labels that are still tracked."""
        return [commit["label"] for commit in self._contents.labelled.values()]

    def has(self, label: str | None) -> bool:
        """Return whether ``label`` is tracked as committed."""
        return label in self.labels()

    def parts(self, partitions: PartitionValues | None = None) -> list[CommitPartition]:
        """List the active data directories, optionally limited to ``partitions``, oldest commit first."""
        commit_numbers = self._contents.numbers
        selected = (
            commit_numbers
            if partitions is None
            else commit_numbers.keys() & set(map(_format_partition_value, partitions))
        )
        active = sorted(
            (abs(number), partition, number)
            for partition in selected
            for number in commit_numbers[partition]
        )
        return [(number, self._day(partition)) for _, partition, number in active]

    def dates(self) -> set[PartitionValue]:
        """Return the table's current partition values."""
        return set(map(self._day, self._contents.numbers))

    def replaced_dates(self) -> set[PartitionValue]:
        """Return the values of the partitions that any commit has overwritten or emptied."""
        return set(map(self._day, self._contents.replaced))

    def dates_of(self, rows: DataFrame) -> set[PartitionValue]:
        """Collect the distinct partition values in ``rows``. They are calendar-based, so cardinality is bounded."""
        return {row[0] for row in rows.select(self.date_column).distinct().collect()}

    def part_path(self, commit_number: int, day: date | None) -> str:
        """Return the directory path for an entry of :meth:`parts`."""
        commit_dir = f"{self.path}/commit={commit_number}"
        return (
            f"{commit_dir}/{self.date_column}={_format_partition_value(day)}"
            if self.date_column
            else commit_dir
        )

    def part_at(self, relative_path: str) -> CommitPartition:
        """Parse the commit number and partition value from a path relative to the table root."""
        values = dict(segment.split("=") for segment in relative_path.split("/"))
        return int(values["commit"]), self._day(
            values.get(self.date_column, _NULL_PARTITION)
        )

    def read(self, partitions: PartitionValues | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions``."""
        return self._scan(self.parts(partitions))

    def read_change(self, label: str) -> DataFrame:
        """Read the rows written by the commit with this label."""
        return self._scan(
            self._parts_of(self._contents.labelled[_label_prefix(label)])
            if self.has(label)
            else []
        )

    def read_last_append(self) -> DataFrame:
        """Read the latest non-empty append, or the whole table if partitions have been overwritten since."""
        commit = self._contents.last_change
        return (
            self._scan(self._parts_of(commit))
            if commit and not commit["replaces"]
            else self.read()
        )

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` to the table."""
        self.replace(rows, [], label)

    def rewrite(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the whole table with ``rows``."""
        self.replace(rows, self.dates(), label)

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        label: str | None = None,
        remove: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` on ``keys`` and delete the stored rows whose keys appear in ``remove``.

        Only the partitions present in either input are rewritten. Both are evaluated several times, so they
        should be cheap to compute.
        """
        if self.has(label):
            return
        lookup_cols = list(dict.fromkeys([*keys, self.date_column]))
        affected_keys = (
            rows.select(lookup_cols)
            if remove is None
            else rows.select(lookup_cols).union(remove.select(lookup_cols))
        )
        partitions = self.dates_of(affected_keys)
        if partitions:
            unchanged = anti_join(self.read(partitions), affected_keys, keys)
            self.replace(
                unchanged.unionByName(rows.select(self.schema.names)), partitions, label
            )

    def replace(
        self, rows: DataFrame, partitions: PartitionValues, label: str | None = None
    ) -> None:
        """Drop ``partitions`` and add ``rows`` in one atomic commit."""
        if self.has(label):
            return
        version = self.version + 1
        commit_number = -version if self.parts(partitions) else version
        partition_cols = [self.date_column] if self.date_column else []
        with Draft(self.spark, f"{self.path}/commit={commit_number}") as draft:
            self._arrange(rows.to(self.schema), partition_cols).write.partitionBy(
                *partition_cols
            ).parquet(draft.content)
            staging_dir = Folder(self.spark, draft.content)
            written = (
                [name.partition("=")[2] for name in staging_dir.names() if "=" in name]
                if partition_cols
                else [_NULL_PARTITION]
            )
            commit = {
                "number": commit_number,
                "label": label,
                "writes": written,
                "replaces": sorted(map(_format_partition_value, partitions)),
            }
            checkpoint = (
                {}
                if version % MARKERS_PER_SUMMARY
                else {"before": vars(self._contents)}
            )
            staging_dir.write_text(_COMMIT_MARKER, json.dumps(commit | checkpoint))
            if self._marker_name(version):
                raise FileExistsError(
                    f"Change {version} of {self.path} already exists: the table has another writer"
                )
            draft.publish()
        self._contents.add(commit)
        self.version = version

    def _arrange(self, rows: DataFrame, partition_cols: list[str]) -> DataFrame:
        """Rebalance so that a small partition is written as one file and a skewed one is split across tasks."""
        return rows.hint("rebalance", *partition_cols)

    def compact(self) -> None:
        """Compact partitions that repeated appends have fragmented into small files. The data is unchanged."""
        commit_numbers = self._contents.numbers
        if fragmented := {
            self._day(partition)
            for partition in commit_numbers
            if len(commit_numbers[partition]) > MAX_PARTS_PER_DATE
        }:
            self.replace(self.read(fragmented), fragmented)

    def replaced_paths(self) -> list[str]:
        """Return the paths of superseded data directories. A retention policy may delete their data files."""
        active = set(self.parts())
        commits = map(self._marker, range(1, self.version + 1))
        return [
            self.part_path(*part)
            for commit in commits
            for part in self._parts_of(commit)
            if part not in active
        ]

    def _scan(self, parts: Sequence[CommitPartition]) -> DataFrame:
        if not parts:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(self.part_path(*part) for part in parts)).select(
            self.schema.names
        )
