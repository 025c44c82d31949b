"""Helpers for reading and writing small Parquet tables without Spark."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linkshed.functions.days import DAYS

TEXT = pa.string()
INT = pa.int32()
BIGINT = pa.int64()
DOUBLE = pa.float64()
BYTES = pa.binary()


def columns(data_type, names):
    return dict.fromkeys(names.split(), data_type)


TABLE_SCHEMAS = {
    "stops": {
        "stop_id": TEXT,
        **columns(DOUBLE, "stop_lon stop_lat"),
        "parent_station": TEXT,
    },
    "routes": {**columns(TEXT, "route_id route_short_name"), "route_type": INT},
    "trips": {
        **columns(TEXT, "trip_id route_id service_id shape_id block_id"),
        "direction_id": INT,
    },
    "calendar": {
        "service_id": TEXT,
        **dict.fromkeys(DAYS, INT),
        **columns(TEXT, "start_date end_date"),
    },
    "calendar_dates": {
        **columns(TEXT, "service_id exception_date"),
        "exception_type": INT,
    },
    "stop_times": {
        **columns(TEXT, "trip_id stop_id"),
        "stop_sequence": INT,
        **columns(TEXT, "arrival_time departure_time"),
        **columns(INT, "pickup_type drop_off_type"),
    },
    "frequencies": {
        **columns(TEXT, "trip_id start_time end_time"),
        "headway_secs": INT,
    },
    "shapes": {
        "shape_id": TEXT,
        "shape_pt_sequence": INT,
        **columns(DOUBLE, "shape_pt_lon shape_pt_lat"),
    },
    "localities": {
        "feature_id": BIGINT,
        **columns(TEXT, "loc_code locality"),
        "geom": pa.list_(pa.list_(pa.list_(pa.list_(DOUBLE)))),
        "council": TEXT,
    },
    "published_links": {
        "route_type": INT,
        **columns(TEXT, "from_loc_code to_loc_code from_locality to_locality"),
        **columns(INT, "weekday weekend"),
        **columns(BIGINT, "number_of_routes number_of_trips_per_day"),
        **columns(BIGINT, "travel_time_min travel_time_max travel_time_median"),
    },
    "feed_archives": {
        "archive_id": BIGINT,
        "feed_id": TEXT,
        "fetched_at": pa.timestamp("us"),
        "zip_bytes": BYTES,
    },
    "boundary_archives": {"archive_id": BIGINT, "zip_bytes": BYTES},
}


def write_file(path, table, rows):
    """Write tuples to Parquet in ``TABLE_SCHEMAS`` column order. Missing trailing columns are null."""
    schema = TABLE_SCHEMAS[table]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        ),
        path,
    )


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        write_file(f"{data_dir}/{name}.parquet", name, rows)
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def ring(*vertices):
    return [[float(x), float(y)] for x, y in (*vertices, vertices[0])]


def box(west, south, east, north):
    return ring((west, south), (east, south), (east, north), (west, north))


def format_gtfs_time(seconds):
    return f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def make_link(
    origin, destination, trips=1, minutes=10, route_type=3, weekday=1, weekend=0
):
    """Build a ``published_links`` row, using each locality's code as its name."""
    return (
        route_type,
        origin,
        destination,
        origin,
        destination,
        weekday,
        weekend,
        1,
        trips,
        minutes,
        minutes,
        minutes,
    )
