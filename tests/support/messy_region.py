"""A small, seeded synthetic region with every kind of data quality issue, at much higher rates than real data."""

import random
from itertools import product

from linkshed.defaults import HUB, HUB_STOP
from tests.support.tables import box, format_gtfs_time, ring

# About 100 metres. A power of two keeps boundary coordinates exact in floating point.
GRID_UNIT = 2.0**-10
WEST, SOUTH = 150, -30

LOCALITY_NAMES = [
    HUB,
    HUB,
    "orvane city",
    'The "Old" Mill, North',
    "Élan ",
    "",
    None,
    "Twin",
    "Twin",
    "#1\nQuay",
    "NA",
    "\\N",
]
LOCALITY_CODES = ["001", "1", "007", "7", "A", "a", "B", "C", "D", "", "E", "E"]
ROUTE_NAMES = ["007", "7", "7", "r1", "R1", "R1 ", "a/b", "Öv 2", "", None, "7"]
DATES = ["20251201", "20260111", "20260112", "20260118", "20260119", "20260331"]
BAD_DATES = [None, "", "20260230", "2026-01-12", "2026011", " 20260112", "20260112\n"]
BAD_TIMES = [None, None, "", "TBA", "08:15", "-1:00:00", "08:00:00\n", "1000:00:00"]
# Points on a corner, on boundaries (2), in a hole, in an overlap (3), in a feature with a null code, and far outside.
EDGE_CASE_POSITIONS = [
    (8, 8),
    (8, 3),
    (16, 6),
    (4, 20),
    (6, 6),
    (6, 6),
    (5, 5),
    (36, 8),
    (90, 90),
]


def generate_messy_region(seed=1):
    rng = random.Random(seed)
    stops = _stops(rng)
    routes = [
        (f"r{n}", name, rng.choice([0, 1, 2, 3, 3, 3, 712]))
        for n, name in enumerate(ROUTE_NAMES)
    ]
    shape_ids = [None, "lost", "p0", "p1", "p2"]
    block_ids = [None, "b1", "b1", "b1", "b2"]
    trips = [
        (
            f"t{n}",
            f"r{rng.randrange(12)}",
            f"s{rng.randrange(19)}",
            rng.choice(shape_ids),
            block_ids[n % 5],
        )
        for n in range(160)
    ]
    calendar_dates = [
        (f"s{rng.randrange(21)}", rng.choice(DATES + BAD_DATES), rng.randint(1, 3))
        for _ in range(80)
    ]
    return {
        "localities": _generate_localities(),
        "stops": stops,
        "routes": routes,
        "trips": trips,
        "calendar": _generate_calendar(rng),
        "calendar_dates": calendar_dates,
        "stop_times": _calls(rng, [stop[0] for stop in stops]),
        "shapes": _generate_shapes(rng),
        "published_links": _generate_links(rng),
        "frequencies": _generate_frequency_windows(rng),
    }


def _at(x, y):
    return WEST + x * GRID_UNIT, SOUTH + y * GRID_UNIT


def _generate_localities():
    geoms = [
        [[box(8 * x, 8 * y, 8 * x + 8, 8 * y + 8)]]
        for x, y in product(range(4), range(3))
    ]
    geoms[2][0].append(box(2, 18, 6, 22))
    geoms[3][0][0].reverse()
    geoms[4].append([box(34, 0, 38, 4)])
    features = list(zip(LOCALITY_CODES, LOCALITY_NAMES, geoms)) + [
        ("enclave", "Enclave", [[box(2, 18, 6, 22)]]),
        ("overlap", "Overlap", [[ring((4, 4), (20, 4), (12, 8), (20, 12), (4, 12))]]),
        ("001", HUB, geoms[0]),
        (None, "No code", [[box(34, 6, 38, 12)]]),
        ("nowhere", "Nowhere", None),
    ]
    councils = ["North", "South", "South", "Coast", None]
    return [
        (10 + n, code, name, _to_map_coordinates(geom), councils[n % 5])
        for n, (code, name, geom) in enumerate(features)
    ]


def _to_map_coordinates(geom):
    return geom and [
        [[list(_at(*vertex)) for vertex in vertices] for vertices in polygon]
        for polygon in geom
    ]


def _stops(rng):
    positions = [_at(rng.randrange(78) / 2, rng.randrange(50) / 2) for _ in range(40)]
    positions += [_at(*grid_point) for grid_point in EDGE_CASE_POSITIONS]
    positions += [(None, None), (150.0, None), (0.0, 0.0), (-30.0, 150.0)]
    parent_ids = [None] * 12 + ["unknown", "x1", "x2", "x49"]
    return [(HUB_STOP, *_at(2, 2))] + [
        (f"x{n}", *coords, rng.choice(parent_ids)) for n, coords in enumerate(positions)
    ]


def _generate_calendar(rng):
    periods = [(DATES[0], DATES[-1])] * 10 + [
        (rng.choice(DATES), rng.choice(DATES)) for _ in range(7)
    ]
    periods += [(bad_date, DATES[-1]) for bad_date in BAD_DATES]
    patterns = [
        "1111100",
        "1111100",
        "0010000",
        "1111111",
        "0000011",
        "0000010",
        "0000000",
        "1011001",
    ]
    return [
        (f"s{n}", *map(int, patterns[n % len(patterns)]), *period)
        for n, period in enumerate(periods)
    ]


def _calls(rng, stop_ids):
    stop_times = []
    for trip in range(2, 165):
        arrival_secs, stop_id = (
            rng.choice([28_000, 30_000, 32_000, 86_000]) + rng.randrange(1500),
            None,
        )
        allow_decreasing_times = rng.random() < 0.3
        for sequence in range(rng.choice([1, 2, 4, 6, 9, 25])):
            if rng.random() < 0.7:
                stop_id = rng.choice(
                    [*stop_ids, *[HUB_STOP] * 6, "x44", "x45", "x46", None, "unknown"]
                )
            arrival_secs += rng.randrange(-700 if allow_decreasing_times else 0, 400)
            departure_secs = arrival_secs + rng.choice(
                [0, 0, 7, 20, -5 * allow_decreasing_times]
            )
            times = [
                rng.choice(
                    BAD_TIMES
                    if rng.random() < 0.1
                    else [text, text, f" {text} ", text.lstrip("0")]
                )
                for text in (
                    format_gtfs_time(arrival_secs),
                    format_gtfs_time(departure_secs),
                )
            ]
            if rng.random() < 0.1:
                times = [None, None]
            pickup_drop_off_types = [rng.choice([None, 0, 0, 1, 2]) for _ in range(2)]
            stop_time = (
                f"t{trip}",
                stop_id,
                5 * (sequence - (rng.random() < 0.1)),
                *times,
                *pickup_drop_off_types,
            )
            stop_times += [stop_time] * rng.choice([1] * 12 + [2, 8])
            arrival_secs = departure_secs
    rng.shuffle(stop_times)
    return stop_times


def _generate_shapes(rng):
    points = [
        (f"p{n % 3}", rng.randrange(12), *_at(rng.randrange(40), rng.randrange(25)))
        for n in range(36)
    ]
    boundary_points = [
        ("p0", 20, *_at(8, 0)),
        ("p0", 21, *_at(8, 24)),
        ("p1", 20, *_at(20, 4)),
        ("p1", 21, *_at(4, 12)),
    ]
    invalid_points = [
        ("p1", 3, None, -30.0),
        ("p2", 4, 0.0, 0.0),
        ("p2", 5, -30.0, 150.0),
        ("void", 1, None, None),
    ]
    return (
        points
        + points[:4]
        + boundary_points
        + invalid_points
        + [("dot", 1, *_at(1, 1))]
    )


def _generate_links(rng):
    localities = [
        (code, name if name is not None else "not found")
        for code, name in zip(LOCALITY_CODES, LOCALITY_NAMES)
    ]
    localities += [("nowhere", "Nowhere"), ("unmapped", "Unmapped")]
    edges = [
        (rng.choice(localities), rng.choice(localities + localities[:2] * 8))
        for _ in range(260)
    ]
    chain = [localities[3]] + [(f"far{n}", f"Far {n}") for n in range(9)]
    edges += [
        *zip(chain[1:], chain),
        (("isle1", "Isle"), ("isle2", "Isle")),
        (("isle2", "Isle"), ("isle1", "Isle")),
    ] * 4
    links = {}
    for (from_code, from_name), (to_code, to_name) in edges:
        day_flags = rng.choice([(1, 0), (1, 0), (1, 1), (1, 1), (0, 1), (0, 0)])
        key = (
            rng.choice([0, 1, 2, 2, 3, 3, 3, 4]),
            from_code,
            to_code,
            from_name,
            to_name,
            *day_flags,
        )
        if from_code != to_code:
            links[key] = (
                rng.randint(1, 4),
                rng.choice([1, 2, 15, 16, 40, 80]),
                1,
                90,
                rng.randint(1, 70),
            )
    return [key + measures for key, measures in links.items()]


def _generate_frequency_windows(rng):
    times = [
        *BAD_TIMES[2:5],
        "0:00:00",
        "06:00:00",
        " 6:30:00 ",
        "07:00:00",
        "25:00:00",
    ]
    headways = [None, 0, -60, 1800, 1800, 7200, 7200, 7200]
    windows = [
        (f"t{rng.randrange(170)}", *rng.choices(times, k=2), rng.choice(headways))
        for _ in range(400)
    ]
    return windows + windows[:40]
