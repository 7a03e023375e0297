"""Totals and distinct counts that are stored in tables and updated incrementally for each batch.

Late rows are added to the existing totals, so the results are exact regardless of delay.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tarry.operators.lookups import anti_join_history
from tarry.schemas import BIGINT, STRING, TIME, schema
from tarry.sources.table import PartitionValues, Table
from tarry.streaming.runner import StreamJob


def upsert_totals(
    table: Table,
    increments: DataFrame,
    keys: Sequence[str],
    dates: PartitionValues,
    label: str,
) -> None:
    """Add ``increments``, which must fall in the ``dates`` partitions, to a table whose non-key columns are sums."""
    measures = [name for name in table.schema.names if name not in keys]
    combined = table.read(dates).unionByName(increments)
    table.replace(
        combined.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures)),
        dates,
        label,
    )


class DistinctDeviceCounter:
    """Maintains an exact distinct device count per zone and timestamp.

    ``counted_devices`` stores the devices already counted. Each batch appends its counts of new devices to
    ``device_counts``. These are summed on read, so a batch never rewrites existing data.
    """

    def __init__(self, job: StreamJob, time_column: str) -> None:
        key_schema = schema(zone_id=BIGINT, **{time_column: TIME})
        self._place = key_schema.names
        self._counted = job.history(
            "counted_devices", schema(key_schema, mac=STRING), time_column
        )
        self._increments = job.history(
            "device_counts", schema(key_schema, device_count=BIGINT), time_column
        )

    def add(self, devices: DataFrame, label: str) -> None:
        """Count the devices not yet counted. ``devices`` must hold distinct (zone, timestamp, mac) rows."""
        self._counted.add(
            anti_join_history(devices, self._counted.near(devices), devices.columns),
            label,
        )
        new_devices = self._counted.read_change(label).groupBy(self._place)
        self._increments.add(new_devices.agg(count("*").alias("device_count")), label)

    def totals(self, near: DataFrame | None = None) -> DataFrame:
        """Return ``device_count`` per zone for all timestamps, or for at least those in ``near`` if given."""
        increments = (
            self._increments.everything()
            if near is None
            else self._increments.near(near)
        )
        return increments.groupBy(self._place).agg(
            F.sum("device_count").alias("device_count")
        )
