"""Decode radio captures from the binary ``frame`` column and simulate the sensor buffer."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    row_number,
    when,
    window,
)

from tarry.functions.binary import (
    as_signed_byte,
    extract_bits,
    read_bytes,
    read_uint_le,
)
from tarry.functions.macs import read_mac
from tarry.operators.skew import MAX_GROUP_ROWS, profile_key_skew, repartition_by_size

# Capture layout: a 12-byte radio header, the first 112 bytes of the 802.11 frame, and two counters.
CAPTURE_BYTES = 128
RSSI_OFFSET = 0
FRAME_CONTROL_OFFSET = 12
SENDER_OFFSET = 22
SSID_LENGTH_OFFSET = 37
SSID_OFFSET = 38
COUNTER_OFFSETS = {"cnt": 124, "len": 126}
MAX_SSID_BYTES = COUNTER_OFFSETS["cnt"] - SSID_OFFSET

BitLayout = Sequence[tuple[str | None, int]]

# The radio header's three little-endian words, keyed by byte offset. Each lists (field, bit width) pairs,
# least significant bit first. ``None`` marks unused bits.
RADIO_HEADER: dict[int, BitLayout] = {
    0: (
        ("rssi", 8),
        ("rate", 4),
        ("is_group", 1),
        (None, 1),
        ("sig_mode", 2),
        ("legacy_length", 12),
        ("damatch0", 1),
        ("damatch1", 1),
        ("bssidmatch0", 1),
        ("bssidmatch1", 1),
    ),
    4: (
        ("mcs", 7),
        ("cwb", 1),
        ("ht_length", 16),
        ("smoothing", 1),
        ("not_sounding", 1),
        (None, 1),
        ("aggregation", 1),
        ("stbc", 2),
        ("fec_coding", 1),
        ("sgi", 1),
    ),
    8: (("rxend_state", 8), ("ampdu_cnt", 8), ("channel", 4), (None, 12)),
}
RADIO_FIELDS = [
    name for word in RADIO_HEADER.values() for name, _ in word if name
] + list(COUNTER_OFFSETS)

# The low bits of the 802.11 frame control word.
FRAME_CONTROL: BitLayout = (
    ("version", 2),
    ("frame_type", 2),
    ("subtype", 4),
    ("to_ds", 1),
    ("from_ds", 1),
)
FRAME_CONTROL_FIELDS = [name for name, _ in FRAME_CONTROL]
# Range of the first frame control byte in a probe request: subtype 4, type 0 (management), any version.
PROBE_REQUEST_BYTES = (b"\x40", b"\x43")

# A sensor buffers up to 30 probes and flushes every 3 seconds.
BUFFER_SIZE = 30
FLUSH_SECONDS = 3
_FLUSH = ["zone_id", "flush"]
_FLOOD_LANES = 1_024


def _decode_bit_fields(word: str, layout: BitLayout) -> Iterator[tuple[str, Column]]:
    bit_offset = 0
    for name, width in layout:
        if name:
            yield name, extract_bits(word, bit_offset, width)
        bit_offset += width


def _is_complete_capture() -> Column:
    return length("frame").eqNullSafe(CAPTURE_BYTES)


def filter_complete_captures(frames: DataFrame) -> DataFrame:
    """Keep captures of exactly ``CAPTURE_BYTES`` bytes, as the decoders in this module require."""
    return frames.where(_is_complete_capture())


def filter_valid_captures(frames: DataFrame) -> DataFrame:
    """Keep complete captures with a non-null ``zone_id``."""
    return filter_complete_captures(frames).where(col("zone_id").isNotNull())


def rejected_captures(frames: DataFrame) -> DataFrame:
    """Return invalid captures with their raw bytes and a rejection ``reason``."""
    reason = when(~_is_complete_capture(), "wrong_size").when(
        col("zone_id").isNull(), "no_zone"
    )
    return frames.withColumn("reason", reason).where(col("reason").isNotNull())


def decode_radio_header(captures: DataFrame) -> DataFrame:
    """Add the ``RADIO_FIELDS`` as integer columns. Only ``rssi`` is signed."""
    words = {
        f"word_{offset}": read_uint_le("frame", offset, 4) for offset in RADIO_HEADER
    }
    fields: dict[str, Column] = {}
    for word, layout in zip(words, RADIO_HEADER.values()):
        fields.update(_decode_bit_fields(word, layout))
    fields["rssi"] = as_signed_byte(fields["rssi"])
    counters = {
        name: read_uint_le("frame", offset, 2).cast("int")
        for name, offset in COUNTER_OFFSETS.items()
    }
    return captures.withColumns(words).withColumns(fields | counters).drop(*words)


def decode_frame_control(captures: DataFrame) -> DataFrame:
    """Add the ``FRAME_CONTROL_FIELDS`` as integer columns."""
    with_word = captures.withColumn(
        "control", read_uint_le("frame", FRAME_CONTROL_OFFSET, 2)
    )
    return with_word.withColumns(
        dict(_decode_bit_fields("control", FRAME_CONTROL))
    ).drop("control")


def filter_probe_requests(captures: DataFrame) -> DataFrame:
    """Keep probe requests by checking a single byte, without decoding the frame."""
    return captures.where(
        read_bytes("frame", FRAME_CONTROL_OFFSET).between(
            *map(lit, PROBE_REQUEST_BYTES)
        )
    )


def extract_mac(captures: DataFrame, offset: int = SENDER_OFFSET) -> DataFrame:
    """Add the ``mac`` address at ``offset``, which defaults to the sender's address."""
    return captures.withColumn("mac", read_mac("frame", offset))


def extract_ssid(probe_requests: DataFrame) -> DataFrame:
    """Add the requested SSID as ``ssid_hex`` and ``ssid``, along with its ``stated_length``.

    The SSID is truncated if its stated length exceeds the captured bytes. Invalid UTF-8 is replaced with U+FFFD.
    """
    with_length = probe_requests.withColumn(
        "stated_length", read_uint_le("frame", SSID_LENGTH_OFFSET).cast("int")
    )
    ssid = read_bytes("frame", SSID_OFFSET, least("stated_length", lit(MAX_SSID_BYTES)))
    return with_length.withColumns(
        {"ssid_hex": lower(F.hex(ssid)), "ssid": make_valid_utf8(ssid.cast("string"))}
    )


def frames_to_probes(frames: DataFrame, zone_id: int | None = None) -> DataFrame:
    """Return valid probe requests with their ``mac`` and ``rssi``.

    Pass ``zone_id`` for captures from a single sensor, which do not include a zone.
    """
    if zone_id is not None:
        frames = frames.withColumn("zone_id", lit(zone_id).cast("bigint"))
    requests = extract_mac(filter_probe_requests(filter_valid_captures(frames)))
    return requests.withColumn(
        "rssi", as_signed_byte(read_uint_le("frame", RSSI_OFFSET))
    )


def flush_start(flush_seconds: int = FLUSH_SECONDS) -> Column:
    """Return the start of the clock-aligned tumbling window in which the sensor buffered a probe."""
    return window("ts", f"{flush_seconds} seconds")["start"]


def cap_recent_probes(
    probes: DataFrame,
    id_column: str,
    size: int = BUFFER_SIZE,
    flush_seconds: int = FLUSH_SECONDS,
) -> DataFrame:
    """Simulate the sensor buffer by keeping the latest ``size`` probes per zone and flush window.

    Timestamp ties are broken by highest id. Spark also applies the limit in each map task, which reduces
    hot keys before the shuffle.
    """
    recency_window = Window.partitionBy("zone_id", "flush").orderBy(
        desc("ts"), desc(id_column)
    )
    ranked = probes.withColumn("flush", flush_start(flush_seconds)).withColumn(
        "recency", row_number().over(recency_window)
    )
    return ranked.where(col("recency") <= size).drop("flush", "recency")


def rank_in_flush(
    probes: DataFrame, id_column: str, max_rank: int, flush_seconds: int = FLUSH_SECONDS
) -> DataFrame:
    """Add each probe's ``flush`` window and 1-based ``recency`` rank within it, or null beyond ``max_rank``.

    Skew detection takes an extra pass, so ``probes`` should be cheap to compute. Non-skewed keys are ranked in one
    shuffle. Hot keys are salted and only the top rows per salt are re-ranked, so no task processes an entire hot key.
    """

    def recency_rank(*salt_columns: Column) -> Column:
        recency_window = Window.partitionBy(*_FLUSH, *salt_columns).orderBy(
            desc("ts"), desc(id_column)
        )
        rank = row_number().over(recency_window)
        return when(rank <= max_rank, rank)

    with_flush = probes.withColumn("flush", flush_start(flush_seconds))
    size, is_hot_key = profile_key_skew(with_flush, _FLUSH, MAX_GROUP_ROWS)
    non_skewed = with_flush if is_hot_key is None else with_flush.where(~is_hot_key)
    ranked = repartition_by_size(non_skewed, _FLUSH, size).withColumn(
        "recency", recency_rank()
    )
    if is_hot_key is None:
        return ranked

    salt = pmod(F.hash(id_column), lit(_FLOOD_LANES))
    ranked_by_salt = with_flush.where(is_hot_key).withColumn(
        "recency", recency_rank(salt)
    )
    is_pruned = col("recency").isNull()
    return ranked.union(
        ranked_by_salt.withColumn(
            "recency", when(~is_pruned, recency_rank(when(is_pruned, salt)))
        )
    )
