"""Validate the key, not-null and length constraints of stored tables, which Parquet does not enforce."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, length, lit, when

from tarry.functions.columns import make_struct, explode_structs
from tarry.operators.messages import is_ok, parse_visit_messages
from tarry.schemas import MAX_MAC_LENGTH, MAX_NAME_LENGTH


@dataclass(frozen=True)
class TableConstraints:
    """Constraints for one table. The primary key and length-limited columns must not be null."""

    primary_key: str
    max_lengths: Mapping[str, int]
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


CONSTRAINTS = {
    "animals": TableConstraints("animal_id", {"breed": MAX_NAME_LENGTH}),
    "zones": TableConstraints(
        "zone_id", {"zone_name": MAX_NAME_LENGTH}, {"animal_id": "animals"}
    ),
    "visits": TableConstraints(
        "visit_id", {"mac": MAX_MAC_LENGTH}, {"zone_id": "zones"}
    ),
}


class ForeignKeyCheckResult(NamedTuple):
    """Accepted and orphaned rows from a foreign key check. Each input row is in exactly one of the two."""

    accepted: DataFrame
    orphans: DataFrame


def flag_orphans(
    df: DataFrame, parents: DataFrame, key: str, flag_column: str = "is_orphan"
) -> DataFrame:
    """Flag rows whose non-null ``key`` has no match in ``parents``. Parent keys must be unique."""
    joined = df.join(parents.select(key, lit(True).alias("has_parent")), key, "left")
    return joined.select(
        *df.columns,
        (col(key).isNotNull() & col("has_parent").isNull()).alias(flag_column),
    )


def _check_foreign_key(
    df: DataFrame, parents: DataFrame, key: str
) -> ForeignKeyCheckResult:
    flagged = flag_orphans(df, parents, key)
    is_orphan = col("is_orphan")
    return ForeignKeyCheckResult(
        flagged.where(~is_orphan).drop("is_orphan"),
        flagged.where(is_orphan).drop("is_orphan"),
    )


def check_visit_zones(visits: DataFrame, zones: DataFrame) -> ForeignKeyCheckResult:
    """Split visits by whether their zone exists. A null ``zone_id`` is accepted."""
    return _check_foreign_key(visits, zones, "zone_id")


def check_zone_animals(zones: DataFrame, animals: DataFrame) -> ForeignKeyCheckResult:
    """Split zones by whether their animal exists. A null ``animal_id`` is accepted."""
    return _check_foreign_key(zones, animals, "animal_id")


def check_constraints(tables: Mapping[str, DataFrame], table_name: str) -> DataFrame:
    """Return ``rows_checked`` and ``violations`` for each column and rule of ``table_name``.

    All rules are evaluated in one pass. ``tables`` must also contain the tables referenced by its foreign keys.
    """
    constraints = CONSTRAINTS[table_name]
    df = tables[table_name]
    key = constraints.primary_key
    violations: dict[tuple[str, str], Column] = {
        (key, "unique"): F.count(key) - count_distinct(key)
    }
    for column in [key, *constraints.max_lengths]:
        violations[column, "not_null"] = count_if(col(column).isNull())
    for column, max_length in constraints.max_lengths.items():
        violations[column, "max_length"] = count_if(length(column) > max_length)
    for column, parent_table in constraints.foreign_keys.items():
        df = flag_orphans(
            df,
            tables[parent_table].select(column).distinct(),
            column,
            f"orphan_{column}",
        )
        violations[column, "foreign_key"] = count_if(f"orphan_{column}")

    rule_results = [
        make_struct(
            column_name=lit(column),
            rule=lit(rule),
            rows_checked=F.count("*"),
            violations=count,
        )
        for (column, rule), count in violations.items()
    ]
    return df.select(
        lit(table_name).alias("table_name"), explode_structs(*rule_results)
    )


def check_visit_messages(
    messages: DataFrame, zones: DataFrame, need_identity: bool = False
) -> DataFrame:
    """Parse visit messages and validate them against the fact table's constraints.

    ``status`` is the first match among ``malformed``, ``mac_too_long``, ``unknown_zone`` and ``ok``.
    With ``need_identity``, a null ``zone_id`` or ``entered_at`` yields ``no_identity`` instead of ``ok``.
    """
    lacks_identity = col("zone_id").isNull() | col("entered_at").isNull()
    status = (
        when(~is_ok(), col("status"))
        .when(length("mac") > MAX_MAC_LENGTH, "mac_too_long")
        .when(col("is_orphan"), "unknown_zone")
        .when(lit(need_identity) & lacks_identity, "no_identity")
        .otherwise(col("status"))
    )
    flagged = flag_orphans(parse_visit_messages(messages), zones, "zone_id")
    return flagged.withColumn("status", status).drop("is_orphan")
