"""Helpers for decoding binary columns. Offsets are zero-based, and bit 0 is the least significant bit."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    conv,
    lit,
    shiftright,
    substring,
)

from tarry.functions.columns import ColumnOrName


def read_bytes(data: ColumnOrName, offset: int, size: int | Column = 1) -> Column:
    """Read ``size`` bytes starting at ``offset``."""
    return substring(data, offset + 1, size)


def read_uint_le(data: ColumnOrName, offset: int, size: int = 1) -> Column:
    """Read a little-endian unsigned integer of up to seven bytes as a bigint."""
    big_endian_bytes = concat(
        *(read_bytes(data, offset + index) for index in reversed(range(size)))
    )
    return conv(F.hex(big_endian_bytes), 16, 10).cast("bigint")


def extract_bits(word: ColumnOrName, first_bit: int, width: int) -> Column:
    """Extract ``width`` bits starting at ``first_bit`` as an int."""
    return shiftright(word, first_bit).bitwiseAND((1 << width) - 1).cast("int")


def as_signed_byte(value: Column) -> Column:
    """Interpret an unsigned byte (0 to 255) as two's complement (-128 to 127)."""
    return (value.bitwiseXOR(128) - 128).cast("int")


def bit_mask(position: Column) -> Column:
    """Return a bigint mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position)
