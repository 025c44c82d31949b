"""Test dataset of seven trips between four square localities, with a hand-computed expected summary."""

from tests.support.tables import box

TABLES = {
    "localities": [
        (1, "A", "Alder", [[box(0, 0, 1, 1)]]),
        (2, "B", "Birch", [[box(1, 0, 2, 1)]]),
        (3, "H", "Hub", [[box(2, 0, 3, 1)]]),
        (4, "C", "Cedar", [[box(0, 1, 1, 2)]]),
    ],
    "stops": [
        ("a1", 0.25, 0.5),
        ("a2", 0.75, 0.5),
        ("edge", 1.0, 0.5),
        ("b1", 1.5, 0.5),
        ("h1", 2.5, 0.5),
        ("c1", 0.1, 1.1),
    ],
    "routes": [("r1", "100", 3), ("r1b", "100", 3), ("r2", "RL", 2), ("r3", "F1", 4)],
    "calendar": [
        ("MT", 1, 1, 1, 1, 0, 0, 0, "20260101", "20261231"),
        ("FR", 0, 0, 0, 0, 1, 0, 0, "20260101", "20261231"),
        ("SA", 0, 0, 0, 0, 0, 1, 0, "20260101", "20261231"),
        ("ALL", 1, 1, 1, 1, 1, 1, 1, "20260118", "20261231"),
        ("OLD", 1, 1, 1, 1, 1, 1, 1, "20250101", "20260111"),
    ],
    "trips": [
        ("t1", "r1", "MT"),
        ("t2", "r1", "MT"),
        ("t3", "r1b", "FR"),
        ("t4", "r1", "SA"),
        ("t5", "r2", "ALL"),
        ("t6", "r3", "FR"),
        ("t7", "r2", "OLD"),
    ],
    "stop_times": [
        ("t1", "a1", 1, "08:00:00", "08:00:00"),
        ("t1", "a2", 2, "08:04:00", "08:04:00"),
        ("t1", "edge", 3, "08:06:00", "08:06:00"),
        ("t1", "b1", 9, "08:10:00", "08:11:00"),
        ("t1", "h1", 10, "08:20:00", "08:20:00"),
        ("t2", "a1", 1, "09:00:00", "09:00:00"),
        ("t2", "b1", 2, "09:12:00", "09:12:00"),
        ("t2", "h1", 3, "09:24:00", "09:24:00"),
        ("t3", "a1", 1, "23:50:00", "23:50:00"),
        ("t3", "h1", 2, "24:15:00", "24:15:00"),
        ("t4", "a1", 1, "10:00:00", "10:00:00"),
        ("t4", "h1", 2, "10:18:00", "10:18:00"),
        ("t5", "a2", 1, "07:00:00", "07:00:00"),
        ("t5", "b1", 2, "06:59:00", "07:00:00"),
        ("t5", "h1", 3, "07:12:30", "07:12:30"),
        ("t6", "c1", 1, "06:00:00", "06:00:00", 1),
        ("t6", "h1", 2, "06:40:00", "06:40:00"),
        ("t7", "a1", 1, "05:00:00", "05:00:00"),
        ("t7", "h1", 2, "05:05:00", "05:05:00"),
    ],
}

EXPECTED_SUMMARY = [
    # A negative travel time is clamped to 0, then published as 1.
    (2, "A", "B", "Alder", "Birch", 1, 1, 1, 1, 1, 1, 1),
    # 12.5 minutes rounds half to even. A service valid on only one day of the week keeps all its day flags.
    (2, "A", "H", "Alder", "Hub", 1, 1, 1, 1, 12, 12, 12),
    (2, "B", "H", "Birch", "Hub", 1, 1, 1, 1, 12, 12, 12),
    # The mean of travel times of 10, 6 and 12 minutes across two trips.
    (3, "A", "B", "Alder", "Birch", 1, 0, 1, 2, 9, 9, 9),
    (3, "A", "H", "Alder", "Hub", 0, 1, 1, 1, 18, 18, 18),
    # Two day patterns: the floored median of 2 and 1 trips, and the mean of 20 and 25 minutes.
    (3, "A", "H", "Alder", "Hub", 1, 0, 1, 1, 22, 22, 22),
    # Dwell time at the origin is excluded.
    (3, "B", "H", "Birch", "Hub", 1, 0, 1, 2, 10, 10, 10),
    # A stop time with no pickup (pickup_type 1) still counts as an origin.
    (4, "C", "H", "Cedar", "Hub", 1, 0, 1, 1, 40, 40, 40),
]
