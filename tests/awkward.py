"""Generators for a small synthetic dataset dominated by edge cases and dirty data."""

import json
import math
from random import Random

from skyvigil import schemas
from skyvigil.schemas import Table
from tests.support import Point, at, moved, position, report

OBSERVATION_WINDOW_S = 4 * 3600

PLACES = [
    (0.0, 0.0),
    (179.9995, -20.0),
    (-0.0001, 51.5),
    (10.0, 89.9995),
    (-60.0, -89.999),
]
DRONE_IDS = [0, -1, -9, 2**63 - 1, -(2**63), *range(1, 26)]
BUSY_DRONE = 7
NAMES = [
    "a",
    "A",
    " a ",
    "é",
    "é",
    "🛩",
    "ｚ",
    'say "hi"',
    "x,y",
    "back\\",
    "null",
    "007",
    "two\nlines",
]
GAPS_S = [
    1e-6,
    1,
    5,
    5,
    10,
    10,
    10,
    10,
    30,
    59.999999,
    60,
    120,
    120.000001,
    180,
    300,
    700,
]
DELAYS_S = [0, 0, 0, 0.1, 0.1, 2, 90, 300, -300, 300.000001, -300.000001, 5000]


def generate_edge_case_tables(seed: int = 17) -> dict[Table, list[tuple]]:
    rng = Random(seed)
    history, archive, drones = _generate_store_rows(rng)
    reports = _generate_reports(rng, history + archive)
    return {
        schemas.REPORTS: reports,
        schemas.MESSAGES: _generate_messages(rng, reports),
        schemas.ZONES: _generate_zones(rng),
        schemas.ZONE_UPDATES: _generate_zone_updates(rng, reports),
        schemas.DRONES: drones,
        schemas.HISTORY: history,
        schemas.ARCHIVE: archive,
        schemas.TRACK_REQUESTS: _generate_requests(rng, history + archive),
        schemas.EXPORT_LINES: _generate_export_lines(rng),
    }


def _random_point_near(rng: Random, origin: Point, radius_m: float) -> Point:
    return moved(origin, rng.uniform(0, radius_m), rng.uniform(0, 360))


def _generate_track(
    rng: Random, drone_id: int, offset_s: float, num_points: int
) -> list[tuple]:
    """Generate (drone_id, seconds, point) rows with occasional long legs and outlier positions."""
    point = _random_point_near(rng, PLACES[drone_id % len(PLACES)], 500)
    track = []
    for _ in range(num_points):
        is_outlier = rng.random() < 0.03
        track.append(
            (drone_id, round(offset_s, 6), rng.choice(PLACES) if is_outlier else point)
        )
        offset_s += rng.choice(GAPS_S)
        point = _random_point_near(
            rng, PLACES[drone_id % len(PLACES)], rng.choice([40, 400, 1500, 9000])
        )
    return track


def _generate_store_rows(rng: Random) -> tuple[list, list, list]:
    history, archive, drones = [], [], [(404, at(30))]
    for drone_id in DRONE_IDS[:-3]:
        track = _generate_track(rng, drone_id, 0, rng.choice([1, 9, 14, 40]))
        offset_s = rng.choice([0, 0, 60, 119, 300, 420, 90_000]) + track[-1][1]
        rows = [
            position(drone_id, seconds - offset_s, point) for _, seconds, point in track
        ]
        num_retained = rng.choice([10, 10, 11, 25])
        history += rows[-num_retained:]
        archive += rows[:-num_retained] + rng.choices(rows, k=3)
        deadline = rows[-1][1] + (at(120) - at(0))
        if drone_id % 7 != 3:
            drones.append(
                (
                    drone_id,
                    rng.choice(
                        [deadline, deadline, deadline, None, at(-5000), at(110)]
                    ),
                )
            )
    # Add a backlog to one shard that takes several capped passes to drain, and a live drone to another.
    for n in range(700):
        drones.append(
            (8000 + 8 * n, at(119.9 - rng.choice([0, 0, 0.25, 0.5, 0.500001, 0.9, 3])))
        )
        history.append(
            position(8000 + 8 * n, -1, _random_point_near(rng, (100.0, 40.0), 3e6))
        )
    drones.append((8003, at(900)))
    history.append(position(8003, -1))
    return (
        history,
        archive,
        [
            (d, at(119) if d % 8 == 0 and deadline == at(120) else deadline)
            for d, deadline in drones
        ],
    )


def _generate_reports(rng: Random, stored_positions: list[tuple]) -> list[tuple]:
    observations = _generate_track(rng, BUSY_DRONE, -200, 170)
    observations += [
        (BUSY_DRONE, 4795 + n / 50, _random_point_near(rng, PLACES[2], 700))
        for n in range(600)
    ]
    for drone_id in [*DRONE_IDS, 8003]:
        observations += _generate_track(
            rng,
            drone_id,
            rng.choice([-250, 0, 4500, 9300, OBSERVATION_WINDOW_S - 900]),
            25,
        )
    # Add three drones in convoy over the pole, and some that only report around the end of the window.
    for n in range(3):
        observations += [
            (900 + n, 10 * t, moved((0.0, 89.999), 30 * t + 40 * n)) for t in range(9)
        ]
    observations += [
        (950 + n, OBSERVATION_WINDOW_S + s, PLACES[0])
        for n, s in enumerate([-120.000001, -120, 0, 60])
    ]
    observations += [
        (d, (event_time - at(0)).total_seconds(), point)
        for d, event_time, point, _, _ in stored_positions[:150:3]
    ]

    rows = []
    for drone_id, seconds, point in observations:
        for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
            received_s = min(
                max(seconds + rng.choice(DELAYS_S), 0), OBSERVATION_WINDOW_S - 1e-6
            )
            speed = rng.choice([0, 3, 12, -1, 2**31 - 1])
            report_id = rng.getrandbits(62)
            row = report(
                drone_id,
                seconds,
                point,
                speed=speed,
                received=received_s,
                report_id=report_id,
            )
            if rng.random() < 0.06:
                column_index, invalid_value = rng.choice(
                    [
                        *((n, None) for n in range(1, 6)),
                        (3, math.nan),
                        (3, 90.0001),
                        (4, -math.inf),
                    ]
                )
                row = (*row[:column_index], invalid_value, *row[column_index + 1 :])
            rows += [row] * rng.choice([1, 1, 1, 1, 2])
            point = _random_point_near(rng, point, 300)
    return rng.sample(rows, len(rows))


def _generate_messages(rng: Random, reports: list[tuple]) -> list[tuple]:
    messages = []
    for index, (_, drone_id, event_time, lat, lon, speed, received_at) in enumerate(
        reports[:900]
    ):
        iso_timestamp = event_time and event_time.isoformat().replace("+00:00", "Z")
        fields = dict(
            drone_id=drone_id,
            event_timestamp=iso_timestamp,
            latitude=lat,
            longitude=lon,
            speed_mps=speed,
        )
        payload = json.dumps(fields, indent=rng.choice([None, 1]))
        malformed = [
            None,
            "",
            payload[:-3],
            payload + "x",
            f"[{payload}]",
            json.dumps({**fields, "speed_mps": "3"}),
        ]
        messages.append(
            (-index, received_at, None, rng.choice([payload] * 30 + malformed))
        )
    return messages


def _generate_zones(rng: Random) -> list[tuple]:
    radii = [0, -5, 1, 60, 150, 300, 300, 900, 9000]
    zones = [
        (name, _random_point_near(rng, PLACES[n % 5], 600), rng.choice(radii[3:]))
        for n, name in enumerate(NAMES)
    ]
    zones += [(f"zone {n}", PLACES[n % 5], radii[n % 9]) for n in range(20)]
    return zones + [("twin 1", (0.0, 90.0), 200), ("twin 2", (0.0, 90.0), 200)]


def _generate_zone_updates(rng: Random, reports: list[tuple]) -> list[tuple]:
    names = [
        *NAMES,
        *["restless"] * 20,
        *(f"new {n}" for n in range(25)),
        "",
        "x" * 21,
        None,
    ]
    malformed = [None, "POINT(181 0)", "POINT(1e1 2)", "POINT(1 2)\n"]
    updates = []
    for index in range(220):
        lon, lat = _random_point_near(rng, rng.choice(PLACES), 3000)
        name = rng.choice(names)
        well_formed = [
            f"POINT({lon:.7f} {lat:.7f})",
            f" point ( {lon:.4f}  {lat:.4f} ) ",
        ]
        wkt = rng.choice(well_formed * 8 + malformed)
        radius = rng.choice([None, 0, -50, 120, 400, 400, 2500, 2500])
        update_time = rng.choice(
            [rng.choice(reports)[-1], at(4800), at(rng.uniform(4790, 4810))]
        )
        updates.append((index * 7919 % 1009, update_time, name, wkt, radius))
    return updates + [(2000, at(9000), "continent", "POINT(100 40)", 2_000_000)]


def _generate_requests(rng: Random, stored_positions: list[tuple]) -> list[tuple]:
    requests = [(None, None), (None, at(0)), (12345, at(0)), *[(BUSY_DRONE, None)] * 20]
    for drone_id, event_time, *_ in rng.choices(
        [row for row in stored_positions if row[0] in DRONE_IDS], k=120
    ):
        requests.append(
            (
                drone_id,
                rng.choice(
                    [
                        None,
                        event_time,
                        event_time,
                        event_time - (at(1e-6) - at(0)),
                        at(120),
                        at(-1e6),
                    ]
                ),
            )
        )
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _generate_export_lines(rng: Random) -> list[tuple]:
    lines = []
    for index in range(150):
        target = rng.choice(["incursions", "missing", "archive", "Archive"])
        if target == "incursions":
            extra_fields = [rng.choice([*NAMES, ""]), "12"]
        else:
            extra_fields = [rng.choice(["", "1", "x"])]
        timestamp = f"2024-02-{28 + index % 3} 23:59:59.001"
        fields = [
            str(index % 9 - 3),
            timestamp,
            "POINT (-0.5 89.0)",
            "4",
            *extra_fields,
        ]
        line = ",".join('"' + field.replace('"', '""') + '"' for field in fields)
        lines.append(
            (
                index,
                target,
                rng.choice([line] * 8 + ["", line[:-1], line * 2, line + ',""']),
            )
        )
    return lines
