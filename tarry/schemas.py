"""Schemas of the input tables. All timestamps are timezone-naive and use the park's local time."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIME = TimestampNTZType()

# Maximum string lengths, in characters, declared by the stored tables.
MAX_MAC_LENGTH = 45
MAX_NAME_LENGTH = 120


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


FRAMES = schema(frame_id=BIGINT, zone_id=BIGINT, ts=TIME, frame=BINARY)
LINES = schema(line_id=BIGINT, ts=TIME, value=STRING)
PROBES = schema(
    probe_id=BIGINT, zone_id=BIGINT, mac=STRING, rssi=INT, ts=TIME, received_at=TIME
)
SIGHTINGS = schema(
    zone_id=BIGINT, mac=STRING, seen_at=TIME, mean_rssi=DOUBLE, probe_count=BIGINT
)
VISIT_MESSAGES = schema(message_id=BIGINT, received_at=TIME, body=STRING)
VISITS = schema(
    visit_id=BIGINT,
    mac=STRING,
    entered_at=TIME,
    exited_at=TIME,
    dwell_seconds=DOUBLE,
    zone_id=BIGINT,
)
UNNUMBERED_VISITS = schema(
    zone_id=BIGINT, mac=STRING, entered_at=TIME, exited_at=TIME, dwell_seconds=DOUBLE
)
ZONES = schema(zone_id=BIGINT, zone_name=STRING, animal_id=BIGINT)
ANIMALS = schema(animal_id=BIGINT, breed=STRING)
REPORT_REQUESTS = schema(request_id=BIGINT, received_at=TIME, route=STRING, body=STRING)
DEVICE_LABELS = schema(mac=STRING, kind=STRING)
HEAD_COUNTS = schema(count_id=BIGINT, zone_id=BIGINT, counted_at=TIME, people=INT)

TABLES = {
    "frames": FRAMES,
    "probe_lines": LINES,
    "probes": PROBES,
    "sighting_lines": LINES,
    "visit_messages": VISIT_MESSAGES,
    "visits": VISITS,
    "zones": ZONES,
    "animals": ANIMALS,
    "report_requests": REPORT_REQUESTS,
    "device_labels": DEVICE_LABELS,
    "head_counts": HEAD_COUNTS,
}

# Devices are keyed per zone, because the same device can be detected in two zones at once.
ZONE_DEVICE_KEYS = ["zone_id", "mac"]
# A visit's natural key, and all of its columns except the surrogate ID.
VISIT_NATURAL_KEY = ["zone_id", "mac", "entered_at"]
VISIT_VALUE_COLUMNS = [*VISIT_NATURAL_KEY, "exited_at", "dwell_seconds"]

# Values of the ``kind`` column in ``device_labels``.
VISITOR = "visitor"
NON_VISITOR_KINDS = ("staff", "fixed")
DEVICE_KINDS = (VISITOR, *NON_VISITOR_KINDS)
