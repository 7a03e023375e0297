"""Small synthetic input tables with a high density of edge cases.

Values are drawn from narrow ranges to produce ties, duplicates and exact boundary values. Timestamps
span midnight and a daylight saving time gap. The malformed messages are intentional.
"""

import json
import random
from datetime import datetime

from tests.tables import at, make_capture, mac, numbered

ZONES = [
    (1, "North", 1),
    (2, "North", 1),
    (3, "north ", None),
    (4, 'The "Long" Walk, east\\west\t🐢', 2),
    (5, "Pavilhão", 3),
    (6, "Pavilhão", 99),
    (7, "é" * 120, 4),
    (8, "x" * 121, 1),
    (-3, "", 2),
    (2**40, "Ｚ far away", 2),
]
ANIMALS = [
    (1, "Falcon"),
    (2, "Falcon"),
    (3, "falcon "),
    (4, "🦦" * 121),
    (5, "Homeless"),
]

ZONE_IDS = [1, 1, 2, 2, 2, 3, 4, 5, 6, -3, 2**40, 77]
EDGE_CASE_MACS = [
    "",
    " ",
    mac(10).upper(),
    mac(1) + "\n",
    "é" * 45,
    "x" * 46,
    "ａ",
    "🐢",
    "00:11:22:33:44:55",
]

MALFORMED_PROBE_LINES = [
    None,
    "",
    " ",
    "  ",
    "1 aa",
    "1  aa -60",
    " 1 aa -60",
    "1\taa\t-60",
    "1 aa -60\n",
    "1 aa -60.0",
    "1 aa −60",
    "١ aa -60",
    "1e1 aa -60",
    "1 aa 2147483648",
    "1 aa -2147483648",
    "9223372036854775808 aa -60",
    "+01 aa +007 trailing words",
    "1 aa -60 " + "pad " * 500,
]
MALFORMED_SIGHTING_LINES = [
    None,
    "",
    ",,,",
    "((u'1', u''), -60.0, 4)",
    "((u'1', u'aa'), None, 4)",
    "((u'1', u'aa'), -6e1, 4)",
    "((u'1', u'aa'), -60., 4)",
    "((u'1', u'aa'), .5, 4)",
    "((u'1', u'aa'), NaN, 4)",
    "((u'1', u'aa'), -60.0, 3.5)",
    "((u'1', u'aa'), -60.0, 4)\n",
    "((u'1', u'aa'), -60.0, -4)",
    "((u'1', u'menu'), +60, 4, u'extra')",
    "u('1,u 'a a',-6 0.5,4",
    "((u'1', u'aa'), -60.0",
]


def _random_zone_id(rng: random.Random) -> int | None:
    return None if rng.random() < 0.03 else rng.choice(ZONE_IDS)


def _generate_bursts(
    rng: random.Random, start: datetime, num_sessions: int
) -> list[tuple]:
    """Generate (zone, device number, rssi, time) readings in bursts whose gaps often equal a threshold."""
    readings = []
    for _ in range(num_sessions):
        zone, device, second = (
            _random_zone_id(rng),
            rng.randrange(6),
            rng.randrange(0, 400, 10),
        )
        for _ in range(rng.randrange(1, 14)):
            second += rng.choice([10, 10, 20, 30, 50, 50, 50, 60, 70])
            for _ in range(rng.choice([1, 2, 3, 3, 3, 4, 5])):
                offset = rng.choice([0, 0, 1, 2.5, 9.999999])
                readings.append(
                    (
                        zone,
                        device,
                        rng.choice([-60, -79, -80, -80, -81]),
                        at(second + offset, start),
                    )
                )
    readings += [
        (2, 100 + rng.randrange(50), -50, at(rng.choice([30, 31, 32.999999]), start))
        for _ in range(70)
    ]
    readings += [(1, 0, -55, at(second, start)) for second in range(0, 900, 3)]
    readings += [
        (3, 7, -55, at(second, start)) for second in (2000, 2900, 3799.999999, 9000)
    ]
    rng.shuffle(readings)
    return readings


def _generate_signal_readings(rng: random.Random) -> list[tuple]:
    starts = [
        datetime(2024, 3, 10, 1, 55),
        datetime(2024, 3, 10, 23, 54),
        datetime(2024, 5, 1, 13, 54),
    ]
    return [row for start in starts for row in _generate_bursts(rng, start, 25)]


def _generate_probes(rng: random.Random) -> list[tuple]:
    def make_probe(zone: int | None, device: int, rssi: int, time: datetime) -> tuple:
        address = (
            rng.choice([None, "", mac(device).upper() + "x"])
            if rng.random() < 0.02
            else mac(device)
        )
        lag = rng.choice(
            [-2, 0, 0.5, 1, 2, 3, 10, 10, rng.random(), rng.random(), 10.000001, 90_000]
        )
        return zone, address, None if rng.random() < 0.01 else rssi, time, at(lag, time)

    probes = numbered(make_probe(*row) for row in _generate_signal_readings(rng))
    return probes + rng.choices(probes, k=100) + probes[:1] * 40


def _generate_frames(rng: random.Random) -> list[tuple]:
    def make_frame(device: int, rssi: int) -> bytes | None:
        frame_control = rng.choice(
            [0x40] * 12 + [0x43, 0x4140, 0x44, 0x48, 0x80, 0x3F, 0xFFFF]
        )
        capture = make_capture(
            rssi,
            frame_control,
            device,
            rng.randbytes(rng.choice([0, 4, 86])),
            rng.choice([None, 255]),
        )
        capture = capture[:1] + rng.randbytes(11) + capture[12:124] + rng.randbytes(4)
        return rng.choice(
            [None, b"", capture[:127], capture + b"\0", rng.randbytes(128)]
            + [capture] * 100
        )

    return numbered(
        (zone, time, make_frame(device, rssi))
        for zone, device, rssi, time in _generate_signal_readings(rng)
    )


def _generate_probe_lines(rng: random.Random) -> list[tuple]:
    lines = [
        (time, f"{zone} {mac(device)} {rssi}")
        for zone, device, rssi, time in _generate_signal_readings(rng)
    ]
    return numbered(
        lines + [(rng.choice(lines)[0], text) for text in MALFORMED_PROBE_LINES]
    )


def _generate_sighting_lines(rng: random.Random) -> list[tuple]:
    def format_sighting(zone: int | None, device: int, rssi: int) -> str:
        mean_rssi = rssi + rng.choice([0, 0, 0.25, -0.000001, -30])
        return f"((u'{zone}', u'{mac(device)}'), {mean_rssi}, {rng.choice([2, 3, 3, 3, 9])})"

    lines = [
        (time, format_sighting(*reading))
        for *reading, time in _generate_signal_readings(rng)
        if rng.random() < 0.7
    ]
    return numbered(
        lines + [(rng.choice(lines)[0], text) for text in MALFORMED_SIGHTING_LINES]
    )


def _generate_visits(rng: random.Random) -> list[tuple]:
    starts = [
        datetime(2024, 3, 10, 1, 50),
        datetime(2024, 3, 16, 13, 50),
        datetime(2024, 3, 17, 23, 45),
    ]
    starts += [datetime(2024, 4, day, 13, 50) for day in (6, 13, 20, 21, 22, 27)]
    intervals = []
    for _ in range(110):
        start, second = rng.choice(starts), rng.randrange(0, 600, 30)
        group_macs = [
            rng.choice(EDGE_CASE_MACS) if rng.random() < 0.2 else mac(rng.randrange(60))
            for _ in range(3)
        ]
        group_macs = group_macs[: rng.randrange(1, 4)]
        for _ in range(rng.randrange(1, 6)):
            zone, duration = _random_zone_id(rng), rng.choice(
                [0, 30, 30, 59, 60, 120, 120, 4000, -30]
            )
            for device in group_macs:
                entry_offset = second + rng.choice([0, 0, 0, 1, 15, 16])
                intervals.append(
                    (
                        device,
                        at(entry_offset, start),
                        at(entry_offset + duration, start),
                        zone,
                    )
                )
            second += duration + rng.choice([-20, 0, 30, 30, 45, 299, 300])
    intervals += [(mac(70), start, at(600, start), 5) for start in starts]
    intervals += [
        (mac(71), starts[0], starts[2], 1),
        (mac(72), starts[4], starts[1], 2),
    ]
    intervals += [
        (
            "",
            at(rng.randrange(90), starts[3]),
            at(120, starts[3]),
            rng.choice([1, 2, 3]),
        )
        for _ in range(150)
    ]

    def make_visit(
        device: str, entry_time: datetime, exit_time: datetime, zone: int | None
    ) -> tuple:
        dwell = (exit_time - entry_time).total_seconds() + rng.choice(
            [0] * 20 + [-86_400, -172_800, 86_400, 0.5]
        )
        return (
            device,
            *(
                None if rng.random() < 0.02 else value
                for value in (entry_time, exit_time, dwell)
            ),
            zone,
        )

    visits = [make_visit(*interval) for interval in intervals]
    visits += rng.choices(visits, k=40) + [(mac(73), starts[0], None, None, 7)]
    return [
        (visit_id, *row)
        for visit_id, row in zip(rng.sample(range(-50, 2**42), len(visits)), visits)
    ]


def _generate_visit_messages(rng: random.Random, visits: list[tuple]) -> list[tuple]:
    def to_payload(row: tuple) -> dict:
        _, device, entry_time, exit_time, dwell, zone = row
        times = {
            "momentoChegada": entry_time and str(entry_time),
            "momentoSaida": exit_time and str(exit_time),
        }
        return {"idRecinto": zone, "mac": device, **times, "tempoPermanencia": dwell}

    overrides = [
        {},
        {},
        {"mac": mac(80)},
        {"mac": mac(81)},
        {"tempoPermanencia": 7},
        {"momentoSaida": None},
    ]
    bodies = [
        json.dumps(to_payload(row) | rng.choice(overrides))
        for row in rng.choices(visits[:300], k=400)
    ]

    valid_payload = to_payload(
        (0, mac(1), datetime(2024, 4, 29, 10), datetime(2024, 4, 29, 10, 1), 60.0, 2)
    )
    bodies += [
        json.dumps(
            {key: value for key, value in valid_payload.items() if key != missing}
        )
        for missing in valid_payload
    ]
    edge_case_values = {
        "idRecinto": ["2", 2.0, True, 2**63, [2], None],
        "mac": [None, 5, {"mac": "x"}, 'quote " and \\ and \n'],
        "momentoChegada": [
            "2024-02-30 10:00:00",
            "2024-04-29T10:00:00",
            "2024-4-29 10:00:00",
            20240429,
            None,
        ],
        "momentoSaida": [
            "2024-04-29 24:00:00",
            "2024-04-29 10:00:60",
            "2024-04-29 10:01:00.0",
            "",
        ],
        "tempoPermanencia": ["60", 60, False, float("nan"), float("inf"), 0.0, -0.0],
        "extra": [{"mac": None, "list": [1, {"idRecinto": "x"}]}, "x" * 5000],
    }
    bodies += [
        json.dumps(valid_payload | {key: value})
        for key, values in edge_case_values.items()
        for value in values
    ]
    valid_json = json.dumps(valid_payload)
    bodies += [
        None,
        "",
        "null",
        "7",
        valid_json[:-1],
        valid_json[:-1] + ",}",
        valid_json.replace('"', "'"),
        f"[{valid_json}]",
    ]
    bodies += [
        valid_json + " x",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        valid_json + "]}",
        valid_json.replace("60.0", "6e1"),
    ]
    bodies += [
        json.dumps(valid_payload, indent=2),
        f" \n{valid_json}\r\n",
        valid_json.replace("idRecinto", "IDRECINTO"),
    ]
    rng.shuffle(bodies)
    return numbered(
        (at(rng.randrange(5), datetime(2024, 4, 29)), body) for body in bodies
    )


def _generate_report_requests(rng: random.Random, visits: list[tuple]) -> list[tuple]:
    times = sorted({time for row in visits for time in row[2:4] if time})
    routes = [
        "/recintos",
        "/recinto/tempo",
        "/recintos/mediapermanencia",
        "/recinto/mediapermanencia",
    ]

    def make_body() -> str:
        start_index = rng.randrange(len(times))
        end_index = (start_index + rng.choice([-200, -5, -1, 0, 1, 5, 20, 200])) % len(
            times
        )
        start, end = (
            at(rng.choice([-1, 0, 0, 1]), times[index])
            for index in (start_index, end_index)
        )
        zone = rng.choice([*ZONE_IDS, 7, 8, "2", "+2", "2 OR 1=1", " 2", 2.0, None])
        return json.dumps({"recinto": zone, "inicio": str(start), "fim": str(end)})

    requests = [(rng.choice(routes + routes[:2]), make_body()) for _ in range(300)]
    malformed_bodies = [
        None,
        "",
        "{}",
        "[]",
        make_body()[:-1],
        make_body() + "x",
        '{"recinto": 2, "inicio": "yesterday"}',
    ]
    requests += [
        (route, text)
        for route in [*routes, "/RECINTOS", "/recintos/"]
        for text in malformed_bodies
    ]
    return numbered(
        (datetime(2024, 4, 29), *request) for request in requests + requests[:20]
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    visits = _generate_visits(rng)
    labels = ["visitor", "visitor", "visitor", "staff", "fixed", "Staff", None]
    return {
        "frames": _generate_frames(rng),
        "probe_lines": _generate_probe_lines(rng),
        "probes": _generate_probes(rng),
        "sighting_lines": _generate_sighting_lines(rng),
        "visit_messages": _generate_visit_messages(rng, visits),
        "visits": visits,
        "zones": ZONES,
        "animals": ANIMALS,
        "report_requests": _generate_report_requests(rng, visits),
        "device_labels": [
            (address, rng.choice(labels))
            for address in [*map(mac, range(30, 90)), *EDGE_CASE_MACS[:3]]
        ],
    }
