"""Reader for zipped or extracted polygon shapefiles, following the published ESRI and dBASE specifications.

Shapefiles are not splittable, so each is decoded by one task and parallelism is limited to the number of files.
Convert them to a table once. Reprojection and cleaning are implemented as column expressions.
"""

import codecs
import re
import struct
from collections import deque
from collections.abc import Iterator
from posixpath import splitext

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, shiftleft, when

from linkshed.functions.labels import UNNAMED_LOCALITY
from linkshed.functions.projections import (
    is_supported_crs,
    to_lon_lat,
    wgs84_equivalent_crs,
)
from linkshed.sources.downloads import flat_map_rows, open_zip
from linkshed.sources.schemas import GEOMETRY_TYPE
from linkshed.toolkit.files import literal_pattern
from linkshed.toolkit.ordered import number_rows
from linkshed.toolkit.workspace import save_with_metrics, pickle_module_by_value, stash

REQUIRED_EXTENSIONS = (".shp", ".dbf", ".prj")
SHAPEFILE_EXTENSIONS = (*REQUIRED_EXTENSIONS, ".cpg")
DEFAULT_ENCODING = "iso-8859-1"
# ESRI shape type codes: Null, then Polygon, PolygonZ and PolygonM.
NULL_SHAPE = 0
POLYGON_SHAPES = (5, 15, 25)
SHP_HEADER_BYTES = 100
DBF_FIELD_BYTES = 32

LABEL_FIELDS = ("loc_code", "locality", "council")
RECORD_SCHEMA = (
    "archive_id bigint, problem string, field_names array<string>, crs string, record_number int, "
    f"loc_code string, locality string, geom {GEOMETRY_TYPE}, council string, other_fields map<string, string>"
)
FEATURES_PER_BATCH = 256

pickle_module_by_value(__name__)


def decode_archives(archives_df: DataFrame) -> DataFrame:
    """Decode each zipped shapefile into a metadata row followed by its records in the source CRS.

    Split the result with :func:`boundaries` and :func:`get_rejected_archives`.
    """
    return flat_map_rows(
        archives_df.select("archive_id", "zip_bytes"),
        _decode_zip,
        RECORD_SCHEMA,
        FEATURES_PER_BATCH,
    )


def decode_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the extracted shapefiles under ``folder`` into the same format as :func:`decode_archives`."""
    components_df = (
        spark.read.load(literal_pattern(folder), "binaryFile", recursiveFileLookup=True)
        .withColumn("ending", expr("lower(right(path, 4))"))
        .filter(col("ending").isin(*SHAPEFILE_EXTENSIONS))
        .groupBy(expr("xxhash64(left(path, length(path) - 4)) AS archive_id"))
        .agg(expr("map_from_entries(collect_list(struct(ending, content))) AS parts"))
    )
    return flat_map_rows(
        components_df,
        lambda archive_id, files: _decode_shapefile(archive_id, dict(files)),
        RECORD_SCHEMA,
        FEATURES_PER_BATCH,
    )


def accept_aligned_datums(decoded_df: DataFrame) -> DataFrame:
    """Treat national datums within about two metres of WGS 84 as WGS 84 instead of rejecting them."""
    return decoded_df.withColumn("crs", wgs84_equivalent_crs(col("crs")))


def boundaries(decoded_df: DataFrame) -> DataFrame:
    """Return valid records in longitude and latitude, with blank codes set to null and missing names defaulted."""
    return decoded_df.filter(
        col("record_number").isNotNull() & is_supported_crs("crs")
    ).select(
        *{"feature_id"}.intersection(decoded_df.columns),
        "archive_id",
        "record_number",
        expr("nullif(loc_code, '') AS loc_code"),
        coalesce(expr("nullif(locality, '')"), lit(UNNAMED_LOCALITY)).alias("locality"),
        to_lon_lat("geom", "crs").alias("geom"),
        expr("nullif(council, '') AS council"),
    )


def get_rejected_archives(decoded_df: DataFrame) -> DataFrame:
    """Return the ``archive_id`` and rejection ``reason`` of each invalid or unsupported shapefile."""
    crs_error = when(
        ~is_supported_crs("crs"), concat(lit("unsupported coordinate system: "), "crs")
    )
    metadata_df = decoded_df.filter("record_number IS NULL")
    return metadata_df.select(
        "archive_id", coalesce("problem", crs_error).alias("reason")
    ).dropna()


def with_feature_ids(decoded_df: DataFrame) -> DataFrame:
    """Materialize the decoded rows and add a ``feature_id`` ordered by archive, then by record number."""
    materialized_df, has_large_ids = save_with_metrics(
        stash, decoded_df, "bool_or(try_cast(archive_id AS int) IS NULL)"
    )
    if has_large_ids:
        materialized_df = materialized_df.join(
            number_rows(
                materialized_df.select("archive_id").distinct(), ["archive_id"], "place"
            ),
            "archive_id",
        )
    feature_id = shiftleft("place" if has_large_ids else "archive_id", 32) + col(
        "record_number"
    )
    return materialized_df.withColumn("feature_id", feature_id).drop("place")


def _decode_zip(archive_id: int, content: bytes | None) -> Iterator[dict]:
    archive = open_zip(content)
    if archive is None:
        return iter([{"archive_id": archive_id, "problem": "not a readable ZIP"}])
    names = [name for name in archive.namelist() if not name.startswith("__MACOSX/")]
    stem = next(
        (splitext(name)[0].lower() for name in names if name.lower().endswith(".shp")),
        None,
    )
    members = {
        splitext(name)[1].lower(): name
        for name in names
        if splitext(name)[0].lower() == stem
    }
    return _decode_shapefile(
        archive_id,
        {
            ext: archive.read(name)
            for ext, name in members.items()
            if ext in SHAPEFILE_EXTENSIONS
        },
    )


def _decode_shapefile(archive_id: int, components: dict[str, bytes]) -> Iterator[dict]:
    missing_extensions = [ext for ext in REQUIRED_EXTENSIONS if ext not in components]
    if missing_extensions:
        yield {"archive_id": archive_id, "problem": f"no {missing_extensions[0]} file"}
        return

    def iter_records() -> Iterator[tuple]:
        attributes = _read_dbf_records(
            components[".dbf"], _resolve_encoding(components.get(".cpg", b""))
        )
        return zip(attributes, _read_shapes(components[".shp"]), strict=True)

    try:
        # Validate all records first, without buffering them, so a malformed file emits no partial output.
        deque(iter_records(), maxlen=0)
    except (ValueError, struct.error) as error:
        yield {"archive_id": archive_id, "problem": f"malformed shapefile: {error}"}
        return
    crs_match = re.search(r'"([^"]*)"', components[".prj"].decode(DEFAULT_ENCODING))
    metadata = {"archive_id": archive_id, "crs": crs_match[1] if crs_match else ""}
    yield {
        **metadata,
        "field_names": [name for name, _ in _read_dbf_fields(components[".dbf"])],
    }
    for record_number, (fields, rings) in enumerate(iter_records(), 1):
        if fields is not None:
            labels = {name: fields.pop(name, None) for name in LABEL_FIELDS}
            yield {
                **metadata,
                "record_number": record_number,
                **labels,
                "other_fields": fields,
                "geom": _assemble_polygons(rings),
            }


def _resolve_encoding(code_page: bytes) -> str:
    name = code_page.decode("ascii", "ignore").strip()
    try:
        return codecs.lookup(f"cp{name}" if name.isdigit() else name).name
    except LookupError:
        return DEFAULT_ENCODING


def _read_dbf_fields(dbf: bytes) -> Iterator[tuple[str, int]]:
    """Yield the lowercase name and byte width of each field."""
    (header_bytes,) = struct.unpack_from("<8xH", dbf)
    for offset in range(
        DBF_FIELD_BYTES, header_bytes - DBF_FIELD_BYTES, DBF_FIELD_BYTES
    ):
        name, width = struct.unpack_from("11s5xB", dbf, offset)
        if name.startswith(b"\r"):
            break
        yield name.split(b"\0")[0].decode(DEFAULT_ENCODING).strip().lower(), width


def _read_dbf_records(dbf: bytes, encoding: str) -> Iterator[dict[str, str] | None]:
    """Yield each record as a dict of trimmed strings keyed by field name, or None if it is marked as deleted."""
    record_count, header_bytes, record_bytes = struct.unpack_from("<4xIHH", dbf)
    field_names = [name for name, _ in _read_dbf_fields(dbf)]
    record_format = "c" + "".join(f"{width}s" for _, width in _read_dbf_fields(dbf))
    for index in range(record_count):
        deletion_flag, *values = struct.unpack_from(
            record_format, dbf, header_bytes + index * record_bytes
        )
        decoded_values = (
            value.decode(encoding, "replace").strip(" \0") for value in values
        )
        yield None if deletion_flag == b"*" else dict(zip(field_names, decoded_values))


def _read_shapes(shp: bytes) -> Iterator[list[np.ndarray]]:
    """Yield each record's rings as arrays of (x, y) points, or an empty list for a null shape."""
    offset = SHP_HEADER_BYTES
    while offset < len(shp):
        (content_words,), (shape_type,) = struct.unpack_from(
            ">4xI", shp, offset
        ), struct.unpack_from("<8xi", shp, offset)
        if shape_type == NULL_SHAPE:
            yield []
        elif shape_type in POLYGON_SHAPES:
            ring_count, point_count = struct.unpack_from("<44xII", shp, offset)
            ring_starts = np.frombuffer(shp, "<i4", ring_count, offset + 52)
            points = np.frombuffer(
                shp, "<f8", 2 * point_count, offset + 52 + ring_starts.nbytes
            ).reshape(-1, 2)
            yield [ring for ring in np.split(points, ring_starts[1:]) if len(ring)]
        else:
            raise ValueError(f"shape type {shape_type} is not a polygon")
        offset += 8 + 2 * content_words


def _assemble_polygons(rings: list[np.ndarray]) -> list | None:
    """Group rings into polygons: clockwise rings are shells, and the rest are holes in the smallest enclosing shell."""
    areas = [_clockwise_area(ring) for ring in rings]
    polygons = {index: [rings[index]] for index, area in enumerate(areas) if area > 0}
    shells_by_area = sorted(polygons, key=areas.__getitem__)
    for index in (index for index, area in enumerate(areas) if area <= 0):
        larger_shells = (
            shell_index
            for shell_index in shells_by_area
            if areas[shell_index] > -areas[index]
        )
        enclosing_shells = (
            shell_index
            for shell_index in larger_shells
            if _encloses(rings[shell_index], rings[index])
        )
        # Treat a hole with no enclosing shell as a shell with the wrong winding order.
        polygons.setdefault(next(enclosing_shells, index), []).append(rings[index])
    return [
        [ring.tolist() for ring in polygon] for polygon in polygons.values()
    ] or None


def _clockwise_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(x[1:] @ y[:-1] - x[:-1] @ y[1:]) / 2


def _encloses(shell: np.ndarray, hole: np.ndarray) -> bool:
    """Test containment by ray casting from the midpoint of the hole's first edge, as a vertex may touch the shell."""
    x, y = (shell - hole[:2].mean(axis=0)).T
    crosses_x_axis = (y[:-1] > 0) != (y[1:] > 0)
    crosses_to_east = (x[:-1] * y[1:] > x[1:] * y[:-1]) == (y[1:] > y[:-1])
    return bool(np.count_nonzero(crosses_x_axis & crosses_to_east) % 2)
