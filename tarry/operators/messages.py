"""Parse and format probe lines, sighting lines and visit messages.

Parsers preserve all input rows and columns and add a ``status``, so callers can quarantine rejected rows
with their raw text. They support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    get,
    lit,
    replace,
    split,
    to_json,
    when,
)

from tarry.functions import text
from tarry.functions.columns import all_of, make_struct, with_columns_computed_once
from tarry.functions.times import format_timestamp, truncate_to_second

STATUS_OK = "ok"
STATUS_MALFORMED = "malformed"

# Punctuation stripped from a sighting line, in removal order.
SIGHTING_PUNCTUATION = ("(", ")", "u'", "'", " ")

# Maps each visit column to its JSON key in a visit message.
VISIT_MESSAGE_KEYS = {
    "zone_id": "idRecinto",
    "mac": "mac",
    "entered_at": "momentoChegada",
    "exited_at": "momentoSaida",
    "dwell_seconds": "tempoPermanencia",
}
# Parse ``mac`` as a variant because a string column would also accept JSON numbers.
_VISIT_MESSAGE_TYPES = {
    "zone_id": "bigint",
    "mac": "variant",
    "entered_at": "string",
    "exited_at": "string",
    "dwell_seconds": "double",
}


def is_ok() -> Column:
    """Return whether the row passed parsing or validation."""
    return col("status") == STATUS_OK


def _with_status(parsed: DataFrame, status: Column, fields: list[str]) -> DataFrame:
    """Add ``status`` and set the parsed ``fields`` of rejected rows to null."""
    masked_fields = {field: when(is_ok(), col(field)) for field in fields}
    return parsed.withColumn("status", status).withColumns(masked_fields)


def format_probe_line() -> Column:
    """Format a probe as ``<zone> <mac> <rssi>``."""
    return concat_ws(" ", "zone_id", "mac", "rssi")


def parse_probe_lines(lines: DataFrame) -> DataFrame:
    """Parse ``zone_id``, ``mac`` and ``rssi`` from ``value``. Tokens after the third are ignored.

    ``status`` is the first match among ``too_short``, ``bad_zone``, ``bad_mac``, ``bad_rssi`` and ``ok``.
    """
    fields = {
        "zone_id": text.parse_integer(get("tokens", 0)),
        "mac": get("tokens", 1),
        "rssi": text.parse_integer(get("tokens", 2), "int"),
    }
    tokenized = lines.withColumn("tokens", split("value", " ", 4))
    parsed = with_columns_computed_once(
        tokenized, too_short=get("tokens", 2).isNull(), **fields
    )
    status = (
        when(col("too_short"), "too_short")
        .when(col("zone_id").isNull(), "bad_zone")
        .when(col("mac") == "", "bad_mac")
        .when(col("rssi").isNull(), "bad_rssi")
        .otherwise(STATUS_OK)
    )
    return _with_status(parsed, status, list(fields)).drop("tokens", "too_short")


def format_sighting_line() -> Column:
    """Format a sighting as ``((u'<zone>', u'<mac>'), <mean>, <count>)``."""
    mean = text.format_decimal(col("mean_rssi"))
    return format_string(
        "((u'%d', u'%s'), %s, %d)", "zone_id", "mac", mean, "probe_count"
    )


def parse_sighting_lines(lines: DataFrame) -> DataFrame:
    """Parse ``zone_id``, ``mac``, ``mean_rssi`` and ``probe_count`` from ``value``.

    Fields after the fourth are ignored. ``status`` is ``ok`` or ``malformed``.
    """
    stripped = col("value")
    for punctuation in SIGHTING_PUNCTUATION:
        stripped = replace(stripped, lit(punctuation))
    fields = {
        "zone_id": text.parse_integer(get("tokens", 0)),
        "mac": when(get("tokens", 1) != "", get("tokens", 1)),
        "mean_rssi": text.parse_decimal(get("tokens", 2)),
        "probe_count": text.parse_integer(get("tokens", 3)),
    }
    parsed = with_columns_computed_once(
        lines.withColumn("tokens", split(stripped, ",", 5)), **fields
    ).drop("tokens")
    status = when(
        all_of(col(field).isNotNull() for field in fields), STATUS_OK
    ).otherwise(STATUS_MALFORMED)
    return _with_status(parsed, status, list(fields))


def add_sighting_timestamps(sightings: DataFrame, time_column: str = "ts") -> DataFrame:
    """Add ``seen_at``, the timestamp truncated to seconds, and its string form ``seen_at_text``."""
    return sightings.withColumns(
        {
            "seen_at": truncate_to_second(time_column),
            "seen_at_text": format_timestamp(time_column),
        }
    )


def read_sightings(lines: DataFrame) -> DataFrame:
    """Parse sighting lines, drop malformed rows and add the timestamp columns."""
    return add_sighting_timestamps(parse_sighting_lines(lines).where(is_ok()))


def format_visit_message() -> Column:
    """Serialize a visit as a JSON object with all five ``VISIT_MESSAGE_KEYS``, including nulls."""
    timestamps = {
        column: format_timestamp(column) for column in ("entered_at", "exited_at")
    }
    json_fields = {
        key: timestamps.get(column, column)
        for column, key in VISIT_MESSAGE_KEYS.items()
    }
    return to_json(make_struct(**json_fields), {"ignoreNullFields": "false"})


def parse_visit_messages(messages: DataFrame, body_column: str = "body") -> DataFrame:
    """Parse the five visit columns from JSON. The reported dwell time is used as is and extra keys are ignored.

    ``status`` is ``ok`` if all five keys are present and each value has the expected type or, except for
    ``mac``, is null. Otherwise it is ``malformed``.
    """
    field_types = {
        key: _VISIT_MESSAGE_TYPES[column] for column, key in VISIT_MESSAGE_KEYS.items()
    }
    documents = with_columns_computed_once(
        messages, members=text.parse_json_object(body_column, field_types)
    )
    raw_fields = {
        column: col("members")[key] for column, key in VISIT_MESSAGE_KEYS.items()
    }
    fields = {
        "zone_id": raw_fields["zone_id"],
        "mac": text.variant_to_string(raw_fields["mac"]),
        "entered_at": text.parse_timestamp(raw_fields["entered_at"]),
        "exited_at": text.parse_timestamp(raw_fields["exited_at"]),
        "dwell_seconds": when(
            F.abs(raw_fields["dwell_seconds"]) < float("inf"),
            raw_fields["dwell_seconds"],
        ),
    }
    is_parsable = all_of(
        col(column).isNotNull() | raw_fields[column].isNull() for column in fields
    )
    # Explicit nulls and missing keys both parse as null, so recheck the keys of the few messages with nulls.
    has_no_nulls = all_of(value.isNotNull() for value in raw_fields.values())
    has_all_keys = when(
        col("members").isNotNull(),
        has_no_nulls | text.has_json_keys(body_column, field_types),
    )
    status = when(
        col("complete") & is_parsable & col("mac").isNotNull(), STATUS_OK
    ).otherwise(STATUS_MALFORMED)
    parsed = with_columns_computed_once(documents, complete=has_all_keys, **fields)
    return _with_status(parsed, status, list(fields)).drop("members", "complete")


def nullify_accepted_bodies(messages: DataFrame) -> DataFrame:
    """Set ``body`` to null for parsed messages that are ``ok``. Only rejected messages need it downstream."""
    return messages.withColumn("body", when(~is_ok(), col("body")))
