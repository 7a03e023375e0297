"""Read the input tables with their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tarry import schemas
from tarry.sources.folders import Folder
from tarry.sources.jdbc import read_jdbc_table
from tarry.sources.store import STORE_TABLES, VisitStore
from tarry.sources.table import is_table

CATALOG_PREFIX = "catalog:"


def scan_table(
    spark: SparkSession,
    source: str,
    table_name: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table_name`` from ``source``, the value that every job takes as its ``data_dir``.

    ``source`` is a directory containing ``<table_name>.parquet``, a visit store directory,
    ``catalog:<database>`` or a JDBC URL. ``options`` are passed to Spark's Parquet or JDBC reader.
    """
    source = str(source)
    if source.startswith("jdbc:"):
        return read_jdbc_table(spark, source, table_name, options)
    if source.startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table_name}")
    if table_name in STORE_TABLES and is_table(spark, f"{source}/{table_name}"):
        return VisitStore(spark, source).tables[table_name].read()
    reader = spark.read.schema(schemas.TABLES[table_name]).options(**(options or {}))
    return reader.parquet(f"{source}/{table_name}.parquet")


def scan_expired(spark: SparkSession, source: str) -> DataFrame | None:
    """Return the daily totals of expired visits, or ``None`` if ``source`` is not a store with that table."""
    is_directory = not str(source).startswith(("jdbc:", CATALOG_PREFIX))
    if is_directory and is_table(spark, f"{source}/expired_totals"):
        return VisitStore(spark, source).expired_totals()
    return None


def has_table(spark: SparkSession, source: str, table_name: str) -> bool:
    """Return whether ``source`` is a directory containing ``table_name``. Used for optional inputs."""
    return not str(source).startswith(("jdbc:", CATALOG_PREFIX)) and Folder(
        spark, source
    ).has(f"{table_name}.parquet")


def open_store(spark: SparkSession, source: str, path: str) -> VisitStore:
    """Open the store at ``path``, seeding it with the visits from ``source`` if it has none yet."""
    store = VisitStore(spark, path)
    store.load("visits", scan_table(spark, source, "visits"))
    return store
