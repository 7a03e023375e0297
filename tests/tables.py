"""Helpers for writing small input tables. All rows, addresses and names in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tarry import schemas

START = datetime(2024, 1, 1, 10)


def at(seconds: float | None, start: datetime = START) -> datetime | None:
    """Return the timestamp ``seconds`` after ``start``, or None if ``seconds`` is None."""
    return None if seconds is None else start + timedelta(seconds=seconds)


def mac(number: int) -> str:
    """Return a locally administered MAC address that ends in ``number``."""
    return "02:00:00:" + ":".join(f"{byte:02x}" for byte in number.to_bytes(3, "big"))


def numbered(rows: Iterable[tuple]) -> list[tuple]:
    """Prepend a sequential ID, starting at 1, to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def make_visit_rows(visits: Iterable[tuple], start: datetime = START) -> list[tuple]:
    """Build ``visits`` rows from (mac, zone, entry offset, exit offset) tuples, with offsets in seconds."""
    return numbered(
        (
            device,
            at(entry_offset, start),
            at(exit_offset, start),
            float(exit_offset - entry_offset),
            zone,
        )
        for device, zone, entry_offset, exit_offset in visits
    )


def make_visit_message(
    device: str, zone: int | None, entry_offset: float, exit_offset: float
) -> str:
    """Build the JSON request body for posting a visit, given entry and exit offsets in seconds."""
    timestamps = {
        "momentoChegada": str(at(entry_offset)),
        "momentoSaida": str(at(exit_offset)),
    }
    return json.dumps(
        {
            "idRecinto": zone,
            "mac": device,
            **timestamps,
            "tempoPermanencia": exit_offset - entry_offset,
        }
    )


def make_capture(
    rssi: int = -60,
    control: int = 0x40,
    sender: int = 1,
    ssid: bytes = b"",
    stated: int | None = None,
) -> bytes:
    """Build a complete 128-byte frame capture, a probe request by default."""
    data = bytearray(128)
    data[0] = rssi % 256
    data[12:14] = control.to_bytes(2, "little")
    data[22:28] = bytes.fromhex(mac(sender).replace(":", ""))
    data[37] = len(ssid) if stated is None else stated
    data[38 : 38 + len(ssid)] = ssid
    return bytes(data)


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write one Parquet file with the schema of ``table``."""
    schema = schemas.TABLES[table]
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(directory: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables, empty unless provided, and return the directory for use as a ``data_dir``."""
    for name in schemas.TABLES:
        write_rows(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)
