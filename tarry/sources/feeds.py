"""Streaming file sources for the input tables."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tarry import schemas
from tarry.functions.times import to_utc_timestamp_ntz
from tarry.sources.exports import format_options
from tarry.sources.folders import Folder
from tarry.sources.table import APPENDS_PATTERN, is_table

MAX_BYTES_PER_BATCH = 16 * 2**30


def _to_glob_pattern(path: str) -> str:
    """Return a glob matching only ``path``. A streaming file source accepts a single file only as a glob."""
    parent, slash, name = re.sub(
        r"([{}\[\]*?\\,])", r"\\\1", path.rstrip("/")
    ).rpartition("/")
    return f"{parent}{slash}{{{name}}}"


@dataclass(frozen=True)
class Feed:
    """Streaming source for existing and new files at ``path``. ``table`` is a schema or an input table name.

    ``path`` can be another stream's output folder or a table that it appends to. Lines and visit messages can
    also arrive as plain ``text``; those rows get a null ID and the file modification time, in UTC, as their
    timestamp. Micro-batch size is limited by ``max_files`` if set, otherwise by ``max_bytes``.
    """

    spark: SparkSession
    path: str
    table: str | StructType
    file_format: str = "parquet"
    max_files: int | None = None
    max_bytes: int = MAX_BYTES_PER_BATCH

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads the oldest files first."""
        limit = (
            ("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else ("maxBytesPerTrigger", self.max_bytes)
        )
        schema = (
            schemas.TABLES[self.table] if isinstance(self.table, str) else self.table
        )
        if is_table(self.spark, self.path):
            pattern = f"{_to_glob_pattern(self.path)}/{APPENDS_PATTERN}"
            is_partitioned = False
        else:
            partition_columns = {
                name.partition("=")[0]
                for name in Folder(self.spark, self.path).names()
                if "=" in name
            }
            pattern = _to_glob_pattern(self.path)
            is_partitioned = bool(partition_columns & set(schema.names))
        reader = self.spark.readStream.format(self.file_format).option(*limit)
        reader = reader.options(
            recursiveFileLookup=not is_partitioned, **format_options(self.file_format)
        )
        if self.file_format != "text":
            return reader.schema(schema).load(pattern).select(schema.names)
        if schema not in (schemas.LINES, schemas.VISIT_MESSAGES):
            raise ValueError(f"{self.table} cannot be read from plain text")
        modified_at = to_utc_timestamp_ntz("_metadata.file_modification_time")
        return (
            reader.load(pattern)
            .select(lit(None).cast("bigint"), modified_at, "value")
            .toDF(*schema.names)
        )
