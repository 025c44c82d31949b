"""Builders for zipped GTFS feeds and shapefiles."""

import csv
import io
import struct
import zipfile
from itertools import accumulate

from tests.support.tables import TABLE_SCHEMAS

FEED_TABLES = ("stops", "routes", "trips", "calendar", "stop_times")


def make_zip(files):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in files.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_gtfs_csv(table, rows, quirky=False):
    """Build a GTFS CSV file. ``quirky`` uses a BOM, reversed columns, fully quoted fields, CRLF and blank lines."""
    header = list(TABLE_SCHEMAS[table])
    records = [header] + [list(row) + [None] * (len(header) - len(row)) for row in rows]
    buffer = io.StringIO()
    if quirky:
        buffer.write("\N{BYTE ORDER MARK}")
        csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="\r\n\r\n").writerows(
            record[::-1] for record in records
        )
    else:
        csv.writer(buffer, lineterminator="\n").writerows(records)
    return buffer.getvalue().encode()


def make_feed_files(tables, quirky=False):
    """Build the five required GTFS files. Tables missing from ``tables`` get a header-only file."""
    return {
        f"{name}.txt": make_gtfs_csv(name, tables.get(name, []), quirky)
        for name in FEED_TABLES
    }


def signed_area(ring):
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(ring, ring[1:])) / 2


def orient_rings(geom):
    """Return a geometry's rings in shapefile winding order: exterior rings clockwise, holes counter-clockwise."""
    return [
        ring if (signed_area(ring) < 0) == (index == 0) else ring[::-1]
        for polygon in geom or []
        for index, ring in enumerate(polygon)
    ]


def make_shapefile(records, crs="GCS_WGS_1984", encoding="UTF-8", stem="areas"):
    """Build polygon shapefile components from (code, name, rings) records. Omit ``.cpg`` if ``encoding`` is None."""
    shp = b""
    for record_number, (_, _, rings) in enumerate(records, 1):
        coords = [value for ring in rings for vertex in ring for value in vertex]
        ring_offsets = [0, *accumulate(map(len, rings))][:-1]
        record_format = f"<i32x2i{len(rings)}i{len(coords)}d"
        shape = (
            struct.pack(
                record_format, 5, len(rings), len(coords) // 2, *ring_offsets, *coords
            )
            if rings
            else bytes(4)
        )
        shp += struct.pack(">2i", record_number, len(shape) // 2) + shape
    shp = (
        struct.pack(">i20xi", 9994, 50 + len(shp) // 2)
        + struct.pack("<2i64x", 1000, 5)
        + shp
    )

    dbf = struct.pack("<B3xIHH20x", 3, len(records), 97, 51)
    dbf += (
        struct.pack("11sc4xB15x", b"Locality", b"C", 40)
        + struct.pack("11sc4xB15x", b"LOC_CODE", b"C", 10)
        + b"\r"
    )
    for code, name, _ in records:
        dbf += (
            b" "
            + (name or "").encode(encoding or "latin-1").ljust(40)
            + (code or "").encode().ljust(10)
        )

    prj = f'PROJCS["{crs}",UNIT["Meter",1.0]]'.encode()
    files = {"shp": shp, "dbf": dbf, "prj": prj, "cpg": (encoding or "").encode()}
    return {
        f"{stem}.{extension}": content
        for extension, content in files.items()
        if content
    }
