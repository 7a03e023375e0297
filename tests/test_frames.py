"""Tests for frame capture decoding and the sensor buffer."""

from pathlib import Path

import pyarrow.parquet as pq

from tarry.operators import frames
from tarry.plans import radio
from tests.compare import assert_same_rows, rows
from tests.tables import at, make_capture, mac, numbered


def make_frame_rows(*captures):
    return numbered((2, at(0), data) for data in captures)


def test_rssi_is_signed(table):
    captures_df = table(
        "frames",
        make_frame_rows(
            make_capture(-70), make_capture(-128), make_capture(127), make_capture(0)
        ),
    )
    assert rows(frames.frames_to_probes(captures_df), "frame_id", "rssi") == [
        (1, -70),
        (2, -128),
        (3, 127),
        (4, 0),
    ]


def test_only_management_frames_of_subtype_four_are_probe_requests(table):
    captures_df = table(
        "frames",
        [(control, 2, at(0), make_capture(control=control)) for control in range(256)],
    )
    probe_requests_df = frames.decode_frame_control(
        frames.filter_probe_requests(captures_df)
    )
    assert rows(probe_requests_df, "version", "frame_type", "subtype") == [
        (version, 0, 4) for version in range(4)
    ]


def test_every_header_bit_belongs_to_one_field_or_is_unused(table):
    single_bit_rows = [
        (bit, 2, at(0), (1 << bit).to_bytes(128, "little")) for bit in range(96)
    ]
    decoded_rows = rows(
        frames.decode_radio_header(table("frames", single_bit_rows)),
        "frame_id",
        *frames.RADIO_FIELDS,
    )
    nonzero_field_counts = {
        bit: sum(value != 0 for value in values) for bit, *values in decoded_rows
    }
    unused_bits = {13, 58, *range(84, 96)}
    assert nonzero_field_counts == {
        bit: int(bit not in unused_bits) for bit in range(96)
    }


def test_uses_explicit_zone_id_for_single_sensor(table):
    captures_df = table("frames", [(1, None, at(0), make_capture(sender=0xAB))])
    assert rows(frames.frames_to_probes(captures_df, zone_id=2), "zone_id", "mac") == [
        (2, "02:00:00:00:00:ab")
    ]


def test_truncates_ssids_to_capture_and_replaces_invalid_utf8(spark, tables):
    frame_rows = make_frame_rows(
        make_capture(),
        make_capture(ssid="Café Zoo ".encode()),
        make_capture(ssid=b"n" * 86, stated=255),
        make_capture(ssid=b"a\xe2\x82b\xff\xed\xa0\x80"),
    )
    assert rows(
        radio.extract_requested_networks(spark, tables(frames=frame_rows)),
        "frame_id",
        "ssid",
    ) == [
        (1, ""),
        (2, "Café Zoo "),
        (3, "n" * 86),
        (4, "a�b" + "�" * 4),
    ]


def test_requested_networks_match_plain_python(spark, data_dir):
    expected = []
    for row in pq.read_table(Path(data_dir, "frames.parquet")).to_pylist():
        data = row["frame"] or b""
        if len(data) == 128 and data[12] >> 2 == 0b010000:
            ssid_bytes = data[38:124][: data[37]]
            ssid = ssid_bytes.decode(errors="replace")
            expected.append(
                (
                    row["frame_id"],
                    data[22:28].hex(":"),
                    data[37],
                    ssid_bytes.hex(),
                    ssid,
                )
            )
    assert_same_rows(rows(radio.extract_requested_networks(spark, data_dir)), expected)


def test_sensor_job_publishes_retained_probes_and_quarantines_invalid_captures(
    spark, tables, output_dir
):
    burst_rows = [(2, at(1), make_capture(sender=sender)) for sender in range(32)]
    other_rows = [(2, at(3), make_capture(sender=0))] * 2 + [
        (2, at(0), b"\x01\x02"),
        (2, at(0), None),
        (None, at(0), make_capture()),
    ]
    radio.frames_to_probe_lines(
        spark, tables(frames=numbered(burst_rows + other_rows)), output_dir
    )

    expected_lines = [(f"2 {mac(sender)} -60",) for sender in [0, 0, *range(2, 32)]]
    assert rows(spark.read.text(f"{output_dir}/lines")) == expected_lines
    assert_same_rows(
        rows(spark.read.parquet(f"{output_dir}/rejected_captures"), "frame", "reason"),
        [
            (b"\x01\x02", "wrong_size"),
            (None, "wrong_size"),
            (make_capture(), "no_zone"),
        ],
    )
