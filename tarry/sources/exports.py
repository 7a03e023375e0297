"""File exports for external consumers. Each folder is published atomically and never overwritten."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tarry.sources.folders import Draft, Folder

_log = logging.getLogger(__name__)

_FORMAT_OPTIONS = {
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    # Without this the reader would also split lines at a carriage return inside a value.
    "text": {"lineSep": "\n"},
}


def format_options(file_format: str) -> dict[str, str]:
    """Return the reader and writer options needed for a lossless round trip through ``file_format``."""
    return _FORMAT_OPTIONS.get(file_format, {})


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).where(lit(False))


def _write(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    df.write.format(file_format).options(**format_options(file_format)).partitionBy(
        *partition_by
    ).save(path)


def _read(
    spark: SparkSession, path: str, schema: StructType, file_format: str
) -> DataFrame:
    reader = spark.read.format(file_format).options(**format_options(file_format))
    return reader.schema(schema).load(path).select(schema.names)


def export(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to a new folder and read it back. A failed write leaves no output folder."""
    if Folder(df.sparkSession, path).has("."):
        raise FileExistsError(f"{path} already exists")
    with Draft(df.sparkSession, path) as staging:
        _write(df, staging.content, file_format, partition_by)
        staging.publish()
    return _read(df.sparkSession, path, df.schema, file_format)


def export_once(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Run :func:`export` unless ``path`` exists, so a retried multi-output job reuses its completed outputs."""
    if not Folder(df.sparkSession, path).has("."):
        return export(df, path, file_format, partition_by)
    _log.warning("Keeping %s as an earlier run wrote it", path)
    return _read(df.sparkSession, path, df.schema, file_format)


def export_compacted(df: DataFrame, path: str) -> DataFrame:
    """Export a small subset of a large table once, rebalancing to avoid one small file per input split."""
    return export_once(df.hint("rebalance"), path)


class Outbox:
    """Append-only streaming sink with one numbered folder per batch, so readers see each row exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.file_format = file_format
        self._folder = Folder(spark, path)

    def post(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Publish ``df`` unless it is empty or ``batch_id`` already exists. Return the batch's published rows."""
        path = f"{self._folder.path}/batch={batch_id}"
        if not self._folder.has(f"batch={batch_id}"):
            with Draft(self.spark, path) as staging:
                _write(df.to(self.schema), staging.content, self.file_format)
                if _read(
                    self.spark, staging.content, self.schema, self.file_format
                ).isEmpty():
                    return empty_dataframe(self.spark, self.schema)
                staging.publish()
        return _read(self.spark, path, self.schema, self.file_format)

    def read(self) -> DataFrame:
        """Read all published batches."""
        if not self._folder.has("."):
            return empty_dataframe(self.spark, self.schema)
        return _read(self.spark, self._folder.path, self.schema, self.file_format)
