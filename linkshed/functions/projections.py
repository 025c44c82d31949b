"""Reprojection of boundary geometries to WGS 84 longitude and latitude.

A coordinate reference system (CRS) is identified by the ESRI or EPSG name in its well-known text (WKT).
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, regexp_replace, when

WGS84_CRS_NAMES = ("GCS_WGS_1984", "WGS 84")
WEB_MERCATOR_CRS_NAMES = (
    "WGS_1984_Web_Mercator_Auxiliary_Sphere",
    "WGS 84 / Pseudo-Mercator",
)
UTM_ZONE_PATTERN = (
    "^(?:WGS_1984_UTM_Zone_|WGS 84 / UTM zone )(0?[1-9]|[1-5][0-9]|60)[NS]$"
)

# ESRI and EPSG names of national datums that lie within about two metres of WGS 84.
WGS84_COMPATIBLE_DATUMS = (
    "GDA94",
    "GDA_1994",
    "GDA2020",
    "ETRS89",
    "ETRS_1989",
    "NAD83",
    "NAD_1983",
    "North_American_1983",
    "NZGD2000",
    "NZGD_2000",
)

# WGS 84 ellipsoid and UTM grid parameters.
SEMI_MAJOR_AXIS_M = 6378137.0
FLATTENING = 1 / 298.257223563
UTM_SCALE = 0.9996
FALSE_EASTING_M = 500_000
SOUTHERN_FALSE_NORTHING_M = 10_000_000

# Krueger's series for the transverse Mercator projection, to fourth order in the third flattening.
# They are accurate to well under a millimetre within a zone.
N = FLATTENING / (2 - FLATTENING)
RECTIFYING_RADIUS_M = SEMI_MAJOR_AXIS_M / (1 + N) * (1 + N**2 / 4 + N**4 / 64)
KRUGER_BETA_COEFFS = (
    N / 2 - 2 * N**2 / 3 + 37 * N**3 / 96 - N**4 / 360,
    N**2 / 48 + N**3 / 15 - 437 * N**4 / 1440,
    17 * N**3 / 480 - 37 * N**4 / 840,
    4397 * N**4 / 161280,
)
KRUGER_DELTA_COEFFS = (
    2 * N - 2 * N**2 / 3 - 2 * N**3 + 116 * N**4 / 45,
    7 * N**2 / 3 - 8 * N**3 / 5 - 227 * N**4 / 45,
    56 * N**3 / 15 - 136 * N**4 / 35,
    4279 * N**4 / 630,
)


def is_supported_crs(crs: str) -> Column:
    """Check whether the CRS named in column ``crs`` is supported by :func:`to_lon_lat`."""
    return col(crs).isin(*WGS84_CRS_NAMES, *WEB_MERCATOR_CRS_NAMES) | col(crs).rlike(
        UTM_ZONE_PATTERN
    )


def wgs84_equivalent_crs(crs: Column) -> Column:
    """Map a CRS on a WGS 84-compatible datum to the WGS 84 CRS with the same grid. Other names are unchanged.

    Map Grid of Australia (MGA) zones correspond to the southern UTM zones.
    """
    datum_regex = f"(?i)^(?:GCS_)?(?:{'|'.join(WGS84_COMPATIBLE_DATUMS)})"
    replacements = {
        f"{datum_regex}$": "GCS_WGS_1984",
        f"{datum_regex}(?:_| / )UTM[_ ]Zone[_ ]([0-9]+[NS])$": "WGS_1984_UTM_Zone_$1",
        f"{datum_regex}(?:_| / )MGA[_ ]Zone[_ ]([0-9]+)$": "WGS_1984_UTM_Zone_$1S",
    }
    for pattern, replacement in replacements.items():
        crs = regexp_replace(crs, pattern, replacement)
    return crs


def to_lon_lat(geom: str, crs: str) -> Column:
    """Reproject column ``geom`` to WGS 84 degrees; null if the CRS in column ``crs`` is unsupported."""
    return (
        when(col(crs).isin(*WGS84_CRS_NAMES), col(geom))
        .when(
            col(crs).isin(*WEB_MERCATOR_CRS_NAMES),
            _transform_vertices(geom, _web_mercator_steps()),
        )
        .when(
            col(crs).rlike(UTM_ZONE_PATTERN), _transform_vertices(geom, _utm_steps(crs))
        )
    )


def _transform_vertices(geom: str, steps: list[tuple[str, str]]) -> Column:
    """Apply each step's x and y expressions to every vertex ``v``. Separate steps avoid repeating subexpressions."""
    ring_sql = "ring"
    for x, y in steps:
        ring_sql = f"transform({ring_sql}, v -> array({x}, {y}))"
    return expr(f"transform({geom}, part -> transform(part, ring -> {ring_sql}))")


def _web_mercator_steps() -> list[tuple[str, str]]:
    return [
        (
            f"degrees(v[0] / {SEMI_MAJOR_AXIS_M}D)",
            f"degrees(atan(sinh(v[1] / {SEMI_MAJOR_AXIS_M}D)))",
        )
    ]


def _utm_steps(crs: str) -> list[tuple[str, str]]:
    def build_series(coefficients: tuple[float, ...], term: str) -> str:
        return " + ".join(
            f"{coeff!r}D * {term.format(k=2 * j)}"
            for j, coeff in enumerate(coefficients, 1)
        )

    radius = f"{UTM_SCALE * RECTIFYING_RADIUS_M!r}D"
    false_northing = f"if(endswith({crs}, 'S'), {SOUTHERN_FALSE_NORTHING_M}, 0)"
    central_meridian = (
        f"(6 * try_cast(regexp_extract({crs}, '{UTM_ZONE_PATTERN}', 1) AS int) - 183)"
    )
    return [
        (
            f"(v[0] - {FALSE_EASTING_M}) / {radius}",
            f"(v[1] - {false_northing}) / {radius}",
        ),
        (
            f"v[0] - ({build_series(KRUGER_BETA_COEFFS, 'cos({k} * v[1]) * sinh({k} * v[0])')})",
            f"v[1] - ({build_series(KRUGER_BETA_COEFFS, 'sin({k} * v[1]) * cosh({k} * v[0])')})",
        ),
        ("atan2(sinh(v[0]), cos(v[1]))", "asin(sin(v[1]) / cosh(v[0]))"),
        (
            f"{central_meridian} + degrees(v[0])",
            f"degrees(v[1] + {build_series(KRUGER_DELTA_COEFFS, 'sin({k} * v[1])')})",
        ),
    ]
