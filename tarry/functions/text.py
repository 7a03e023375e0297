"""Strict parsers for numbers, timestamps and JSON values. They return null for invalid input and never raise.

Spark's built-in casts and JSON parser are lenient: they trim whitespace, accept ``NaN``, ``1e3`` and single
quotes, and ignore trailing content after a document. Such messages must be rejected.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    concat,
    format_string,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)

from tarry.functions.columns import ColumnOrName

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed string of ASCII digits that fits in ``data_type``."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and an optional fractional part as a double."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in exactly the format ``yyyy-MM-dd HH:mm:ss``."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_decimal(number: Column) -> Column:
    """Format a double without scientific notation so that :func:`parse_decimal` can parse it."""
    default_text = number.cast("string")
    fixed_point_text = regexp_replace(
        format_string("%.40f", number), r"(?<=[0-9])0+\z", ""
    )
    return when(default_text.contains("E"), fixed_point_text).otherwise(default_text)


def parse_json_object(text: ColumnOrName, field_types: Mapping[str, str]) -> Column:
    """Parse a JSON object into a struct, given a mapping of field names to Spark types.

    Return null unless the text is exactly one object whose fields match their types. Missing fields are
    null. A ``string`` field accepts any value and returns its JSON text.

    The text is parsed as the first element of a two-element array. The second is a sentinel containing the
    text's hash, which appears at index 1 only if the text contains a single value.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(lit('{"items":['), text, lit(',{"seal":"'), checksum, lit('"}]}'))
    fields = ", ".join(
        f"`{name}`: {data_type}"
        for name, data_type in {**field_types, "seal": "string"}.items()
    )
    parsed = from_json(
        wrapped, f"items array<struct<{fields}>>, broken string", _STRICT_JSON_OPTIONS
    )

    def extract_valid_object(document: Column) -> Column:
        items = document["items"]
        return when(
            document["broken"].isNull() & (get(items, 1)["seal"] == checksum),
            get(items, 0),
        )

    # Bind the document to a lambda argument so it is parsed once despite being referenced three times.
    return transform(array(parsed), extract_valid_object)[0]


def has_json_keys(text: ColumnOrName, keys: Iterable[str]) -> Column:
    """Check whether a JSON object contains all ``keys``. Keys with ``null`` values count as present."""
    return size(array_except(lit(list(keys)), json_object_keys(text))) == 0


def variant_to_string(variant: Column) -> Column:
    """Return the value of a variant if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))
