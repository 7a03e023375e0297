"""JDBC reads and writes for a relational database that uses Portuguese table and column names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarry import schemas

# Mappings from internal table and column names to their database names.
DATABASE_TABLES = {"animals": "animal", "zones": "recinto", "visits": "dados"}
DATABASE_COLUMNS = {
    "animals": {"animal_id": "Id", "breed": "Raca"},
    "zones": {"zone_id": "Id", "zone_name": "Nome", "animal_id": "AnimalId"},
    "visits": {
        "visit_id": "Id",
        "mac": "Mac",
        "entered_at": "MomentoEntrada",
        "exited_at": "MomentoSaida",
        "dwell_seconds": "Permanencia",
        "zone_id": "RecintoId",
    },
}

_IDS_PER_CONNECTION = 1_000_000
_MAX_CONNECTIONS = 32


def from_database_names(df: DataFrame, table_name: str) -> DataFrame:
    """Rename and cast database columns to match the internal schema."""
    column_map = DATABASE_COLUMNS[table_name]
    fields = schemas.TABLES[table_name]
    return df.select(
        *(
            col(column_map[field.name]).cast(field.dataType).alias(field.name)
            for field in fields
        )
    )


def to_database_names(df: DataFrame, table_name: str) -> DataFrame:
    """Reverse the renaming of :func:`from_database_names`. Without an id column, the database generates the ids."""
    name_pairs = DATABASE_COLUMNS[table_name].items()
    return df.select(
        *(
            col(name).alias(db_name)
            for name, db_name in name_pairs
            if name in df.columns
        )
    )


def id_range_options(min_id: int | None, max_id: int | None) -> dict[str, str]:
    """Return JDBC partitioning options that scale the number of connections with the id range."""
    if min_id is None or max_id - min_id < _IDS_PER_CONNECTION:
        return {}
    num_partitions = min((max_id - min_id) // _IDS_PER_CONNECTION + 1, _MAX_CONNECTIONS)
    bounds = {"lowerBound": str(min_id), "upperBound": str(max_id)}
    return {"partitionColumn": "Id", "numPartitions": str(num_partitions), **bounds}


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table_name: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a database table in parallel, partitioned by primary key range."""
    base_options = {
        "url": url,
        "dbtable": DATABASE_TABLES[table_name],
        "preferTimestampNTZ": "true",
        **(options or {}),
    }
    bounds_query = f"(SELECT MIN(Id) AS first_id, MAX(Id) AS last_id FROM {base_options['dbtable']}) id_bounds"
    min_id, max_id = (
        spark.read.format("jdbc")
        .options(**{**base_options, "dbtable": bounds_query})
        .load()
        .first()
    )
    df = (
        spark.read.format("jdbc")
        .options(**{**id_range_options(min_id, max_id), **base_options})
        .load()
    )
    return from_database_names(df, table_name)


def append_jdbc_table(
    df: DataFrame, url: str, table_name: str, options: Mapping[str, str] | None = None
) -> None:
    """Append ``df`` to a database table.

    Each task commits independently, so a retry can insert duplicates. Include the id column to have the
    primary key reject them.
    """
    base_options = {
        "url": url,
        "dbtable": DATABASE_TABLES[table_name],
        "numPartitions": str(_MAX_CONNECTIONS),
    }
    writer = to_database_names(df, table_name).write.format("jdbc").mode("append")
    writer.options(**{**base_options, **(options or {})}).save()
