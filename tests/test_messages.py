"""Test the three message formats. Malformed messages are synthetic and deliberately corrupted."""

import json

from hypothesis import given
from hypothesis import strategies as st

from tarry import schemas
from tarry.operators import messages
from tests.compare import assert_same_rows, rows
from tests.tables import at, numbered

ZONE_IDS = st.integers(-(2**63), 2**63 - 1)
MACS = st.text("0123456789abcdefABCDEF:*é", min_size=1)

VISIT_PAYLOAD = {
    "idRecinto": 2,
    "mac": "02:00:00:00:00:0a",
    "momentoChegada": "2024-01-01 10:00:10",
    "momentoSaida": "2024-01-01 10:00:40",
    "tempoPermanencia": 30.0,
}


def collect_statuses(parsed_df, id_column):
    return [status for _, status in rows(parsed_df, id_column, "status")]


def test_probe_lines_report_first_validation_failure(table):
    expected = {
        "2 aa -70": "ok",
        "+2 aa -70 extra": "ok",
        None: "too_short",
        "2 aa": "too_short",
        "2\taa\t-70": "too_short",
        " 2 aa -70": "bad_zone",
        "gate  x": "bad_zone",
        "2  aa -70": "bad_mac",
        "2 aa -70.5": "bad_rssi",
        "2 aa -70\n": "bad_rssi",
        "2 aa 2147483648": "bad_rssi",
    }
    lines = table("probe_lines", numbered((at(0), text) for text in expected))
    assert collect_statuses(messages.parse_probe_lines(lines), "line_id") == list(
        expected.values()
    )


def test_sighting_lines_parse_with_and_without_unicode_prefixes(table):
    texts = [
        "((u'2', u'AA'), -70.5, 4)",
        "(('2', 'AA'), -70.5, 4)",
        "((u'2' ,u'AA'),-70.5,4, u'extra')",
    ]
    parsed_df = messages.read_sightings(
        table("sighting_lines", numbered((at(1.9), text) for text in texts))
    )
    expected = (2, "AA", at(1), -70.5, 4, "2024-01-01 10:00:01")
    assert rows(parsed_df, *schemas.SIGHTINGS.names, "seen_at_text") == [expected] * 3


def test_visit_message_must_be_a_single_strict_json_object(table):
    valid_json = json.dumps(VISIT_PAYLOAD)
    valid_bodies = [
        valid_json,
        f"\n {valid_json} \n",
        json.dumps(VISIT_PAYLOAD | {"idRecinto": None, "seal": "0", "broken": [1]}),
    ]
    malformed_bodies = [
        valid_json + "x",
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        valid_json + ',{"seal":"0"}]}',
        valid_json.replace('"', "'"),
        valid_json.replace("30.0", "1e999"),
        valid_json.replace("30.0", '"30.0"'),
        valid_json.replace("30.0", '"NaN"'),
        valid_json.replace(": 2,", ": 02,"),
        valid_json.replace(": 2,", ': "",'),
        valid_json.replace("}", ', "other": tru}'),
        valid_json.replace("}", ', "other": "raw\ttab"}'),
        valid_json.replace('"idRecinto": 2, ', ""),
    ]
    input_df = table(
        "visit_messages",
        numbered((at(0), body) for body in valid_bodies + malformed_bodies),
    )
    expected = ["ok"] * len(valid_bodies) + ["malformed"] * len(malformed_bodies)
    assert (
        collect_statuses(messages.parse_visit_messages(input_df), "message_id")
        == expected
    )


def test_visit_is_serialized_with_five_keys_in_order(table):
    visits = table("visits", [(1, VISIT_PAYLOAD["mac"], at(10), at(40), 30.0, 2)])
    assert rows(visits.select(messages.format_visit_message())) == [
        (json.dumps(VISIT_PAYLOAD, separators=(",", ":")),)
    ]


@given(
    probes=st.lists(
        st.tuples(ZONE_IDS, MACS, st.integers(-(2**31), 2**31 - 1)), min_size=10
    )
)
def test_probe_lines_round_trip(spark, probes):
    input_df = spark.createDataFrame(probes, "zone_id bigint, mac string, rssi int")
    parsed_df = messages.parse_probe_lines(
        input_df.select(messages.format_probe_line().alias("value"))
    )
    assert rows(parsed_df, *input_df.columns) == sorted(probes)


@given(
    totals=st.lists(
        st.tuples(ZONE_IDS, MACS, st.integers(-(10**9), 10**9), st.integers(1, 10**9)),
        min_size=10,
    )
)
def test_sighting_lines_round_trip(spark, totals):
    sightings = [
        (zone, device, rssi_sum / count, count)
        for zone, device, rssi_sum, count in totals
    ]
    sightings += [(1, "tiny", 1 / 30_000, 30_000), (1, "huge", 2e9, 1)]
    input_df = spark.createDataFrame(
        sightings, "zone_id bigint, mac string, mean_rssi double, probe_count bigint"
    )
    parsed_df = messages.parse_sighting_lines(
        input_df.select(messages.format_sighting_line().alias("value"))
    )
    assert sorted(rows(parsed_df, *input_df.columns)) == sorted(sightings)


TIMES = st.none() | st.datetimes().map(lambda time: time.replace(microsecond=0, fold=0))
DWELL_TIMES = st.none() | st.floats(allow_nan=False, allow_infinity=False)


@given(
    visits=st.lists(
        st.tuples(st.none() | ZONE_IDS, st.text(), TIMES, TIMES, DWELL_TIMES),
        min_size=10,
    )
)
def test_visit_messages_round_trip(spark, visits):
    input_df = spark.createDataFrame(visits, schemas.UNNUMBERED_VISITS)
    parsed_df = messages.parse_visit_messages(
        input_df.select(messages.format_visit_message().alias("body"))
    )
    assert_same_rows(rows(parsed_df, *input_df.columns), visits)
