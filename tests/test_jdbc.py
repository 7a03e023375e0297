"""Test the calls made to Spark's JDBC source, using a dummy URL and no database."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tarry.sources import jdbc
from tarry.sources.inputs import scan_table
from tests.compare import rows
from tests.tables import at

JDBC_URL = "jdbc:example://db.invalid/park"
STORED_TABLES = {
    "visits": [(40, "aa", at(0), at(30), 30.0, 1), (7, "bb", None, None, None, None)],
    "zones": [(1, "North", None)],
    "animals": [(1, "Falcon")],
}


def record_options(monkeypatch, builder_cls):
    calls = []

    def fake_options(self, **kwargs):
        calls.append(kwargs)
        return self

    monkeypatch.setattr(builder_cls, "options", fake_options)
    return calls


@pytest.mark.parametrize("name", STORED_TABLES)
def test_column_name_mapping_round_trips(table, name):
    database_df = jdbc.to_database_names(table(name, STORED_TABLES[name]), name)
    assert database_df.columns == list(jdbc.DATABASE_COLUMNS[name].values())
    assert rows(jdbc.from_database_names(database_df, name)) == STORED_TABLES[name]


def test_only_large_tables_use_partitioned_reads():
    assert jdbc.id_range_options(None, None) == jdbc.id_range_options(1, 68) == {}
    assert jdbc.id_range_options(1, 10**12)["numPartitions"] == "32"


def test_read_is_partitioned_by_id_bounds(spark, table, monkeypatch):
    id_bounds = spark.sql("SELECT 5, 2500000")
    load_results = iter(
        [
            id_bounds,
            jdbc.to_database_names(table("visits", STORED_TABLES["visits"]), "visits"),
        ]
    )
    calls = record_options(monkeypatch, DataFrameReader)
    monkeypatch.setattr(DataFrameReader, "load", lambda _: next(load_results))

    assert (
        rows(scan_table(spark, JDBC_URL, "visits", {"fetchsize": "500"}))
        == STORED_TABLES["visits"]
    )
    expected = {
        "url": JDBC_URL,
        "dbtable": "dados",
        "lowerBound": "5",
        "numPartitions": "3",
        "fetchsize": "500",
    }
    assert expected.items() <= calls[-1].items()


def test_append_limits_concurrent_connections(table, monkeypatch):
    zones = table("zones", STORED_TABLES["zones"])
    calls = record_options(monkeypatch, DataFrameWriter)
    monkeypatch.setattr(DataFrameWriter, "save", lambda _: None)
    jdbc.append_jdbc_table(zones, JDBC_URL, "zones")
    assert calls == [{"url": JDBC_URL, "dbtable": "recinto", "numPartitions": "32"}]
