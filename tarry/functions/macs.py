"""MAC address formatting, classification and pseudonymization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    concat_ws,
    conv,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sha2,
    substring,
    transform,
    translate,
    trim,
    when,
)

from tarry.functions.binary import read_bytes
from tarry.functions.columns import ColumnOrName, as_column

_CANONICAL_MAC_PATTERN = r"\A[0-9a-f]{2}(:[0-9a-f]{2}){5}\z"
_CASE_INSENSITIVE_MAC_PATTERN = "(?i)" + _CANONICAL_MAC_PATTERN
# Use a lookahead to capture overlapping matches.
_MAC_SEARCH_PATTERN = r"(?=(\p{XDigit}{2}(?:[:-]\p{XDigit}{2}){5}))"
# Hex digits with the U/L bit (0x2) set. As the second digit, they indicate a locally administered address.
_LOCALLY_ADMINISTERED_DIGITS = list("2367abef")


def read_mac(data: ColumnOrName, offset: int) -> Column:
    """Read six bytes as a lowercase, colon-separated MAC address."""
    return lower(
        concat_ws(":", *(F.hex(read_bytes(data, offset + index)) for index in range(6)))
    )


def is_canonical_mac(mac: ColumnOrName) -> Column:
    """Check whether the entire string is six lowercase, colon-separated hex pairs."""
    return as_column(mac).rlike(_CANONICAL_MAC_PATTERN)


def normalize_mac(mac: ColumnOrName) -> Column:
    """Normalize a MAC address to trimmed, lowercase, colon-separated form. Return null if the result is invalid."""
    cleaned = replace(lower(trim(mac)), lit("-"), lit(":"))
    return when(is_canonical_mac(cleaned), cleaned)


def mac_to_long(mac: ColumnOrName) -> Column:
    """Convert a canonical MAC address to a bigint, which preserves sort order and uses much less space."""
    return conv(replace(mac, lit(":")), 16, 10).cast("bigint")


def find_mac_addresses(text: ColumnOrName) -> Column:
    """Extract distinct MAC addresses in canonical form. Matching is case-insensitive and accepts colons or hyphens."""
    matches = regexp_extract_all(text, lit(_MAC_SEARCH_PATTERN), 1)
    return array_distinct(
        transform(matches, lambda address: translate(lower(address), "-", ":"))
    )


def address_kind(mac: ColumnOrName) -> Column:
    """Classify a MAC address as ``local`` (locally administered), ``global`` (vendor-assigned) or ``malformed``."""
    return (
        when(~as_column(mac).rlike(_CASE_INSENSITIVE_MAC_PATTERN), "malformed")
        .when(lower(substring(mac, 2, 1)).isin(_LOCALLY_ADMINISTERED_DIGITS), "local")
        .otherwise("global")
    )


def daily_pseudonym(mac: ColumnOrName, day: Column, secret: str) -> Column:
    """Return a pseudonym that rotates daily: the SHA-256 of ``secret|date|mac``, or null if the date is null."""
    return sha2(concat(lit(f"{secret}|"), day.cast("string"), lit("|"), mac), 256)
