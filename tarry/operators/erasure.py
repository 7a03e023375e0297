"""Find and remove rows that reference devices on the erasure list, including otherwise malformed rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_distinct,
    explode,
    length,
    lit,
    split,
)

from tarry.functions.macs import find_mac_addresses, read_mac
from tarry.operators.frames import SENDER_OFFSET
from tarry.sources.folders import materialize

# Maps each table to the column that may contain a MAC address.
ADDRESS_COLUMNS = {
    "visits": "mac",
    "visit_messages": "body",
    "probes": "mac",
    "probe_lines": "value",
    "sighting_lines": "value",
    "frames": "frame",
}
_ADDRESS_LENGTH = 17


def get_listed_addresses(devices: DataFrame) -> DataFrame:
    """Return the distinct ``address`` of each ``mac`` that is exactly one MAC address (any case, colons or hyphens)."""
    candidates = devices.where(length("mac") == _ADDRESS_LENGTH)
    return candidates.select(
        explode(find_mac_addresses("mac")).alias("address")
    ).distinct()


def _extract_addresses(column: str) -> Column:
    return (
        array(read_mac(column, SENDER_OFFSET))
        if column == "frame"
        else find_mac_addresses(column)
    )


@dataclass(frozen=True)
class Mentions:
    """Erasure list matches in a table: each address set found in a row, paired with each listed address in it."""

    column: str
    found: DataFrame

    @classmethod
    def find(
        cls, df: DataFrame, column: str, listed_addresses: DataFrame
    ) -> "Mentions":
        """Find listed addresses in ``column``, counting rows per address set before the join to avoid skew."""
        address_sets = df.groupBy(
            array_join(_extract_addresses(column), " ").alias("addresses")
        ).count()
        exploded = address_sets.withColumn("address", explode(split("addresses", " ")))
        return cls(
            column, materialize(exploded.join(listed_addresses, "address", "left_semi"))
        )

    def count(self) -> tuple[int, int]:
        """Return the number of matching rows and the number of distinct listed devices they reference."""
        row_count = (
            self.found.select("addresses", "count")
            .distinct()
            .agg(F.sum("count"))
            .scalar()
        )
        return tuple(
            self.found.agg(count_distinct("address"))
            .select(coalesce(row_count, lit(0)), "*")
            .first()
        )

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Return the non-matching rows unchanged. No shuffle is needed if the matched address sets can be broadcast."""
        return df.join(
            self.found,
            array_join(_extract_addresses(self.column), " ") == col("addresses"),
            "left_anti",
        )
