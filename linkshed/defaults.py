"""Default job parameters. Each can be overridden through an argument on the queries that use it."""

from datetime import date

AS_OF = date(2026, 1, 7)
HUB = "Orvane City"
HUB_STOP = "000001"
TYPICAL_DAY = "wednesday"
TIME_BUDGET_MINUTES = 30
WALK_METRES = 400.0
RELEASE_MODES = {0: "Tram", 1: "Metro", 2: "Train", 3: "Bus", 712: "Bus", 4: "Ferry"}
RELEASE_COMPARED_MODES = ("Bus", "Train")
# Number of bucket directories for tables that are read by key. Allow roughly one per gigabyte.
STORAGE_BUCKETS = 32
