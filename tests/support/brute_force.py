"""Brute-force geometry reference implementations for validating the distributed operators."""

import math
from fractions import Fraction

import numpy as np

from linkshed.functions.sphere import EARTH_RADIUS_M


def haversine_metres(lon1, lat1, lon2, lat2):
    lon1, lat1, lon2, lat2 = map(np.radians, (lon1, lat1, lon2, lat2))
    half_chord = np.sqrt(
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(half_chord)


def polygon_edges(geom):
    return [
        (*start, *end)
        for polygon in geom or []
        for ring in polygon
        for start, end in zip(ring, ring[1:])
    ]


def strictly_inside(x, y, edges):
    """Return whether points (scalars or arrays) are inside the polygon given by ``edges``, excluding its boundary."""
    crossings = touches = 0
    for x1, y1, x2, y2 in edges:
        orientation = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        touches = touches + (
            (orientation == 0) & ((x - x1) * (x - x2) <= 0) & ((y - y1) * (y - y2) <= 0)
        )
        crossings = crossings + (
            ((x1 > x) != (x2 > x)) & ((orientation < 0) == (x2 > x1))
        )
    return (crossings % 2 == 1) & (touches == 0)


def fraction_inside(segment, geom):
    """Compute the fraction of a segment strictly inside a geometry, using exact rational arithmetic."""
    x, y, to_x, to_y = map(Fraction, segment)
    dx, dy = to_x - x, to_y - y
    edges = [tuple(map(Fraction, edge)) for edge in polygon_edges(geom)]
    breakpoints = {Fraction(0), Fraction(1)}
    for x1, y1, x2, y2 in edges:
        if cross_product := dx * (y2 - y1) - dy * (x2 - x1):
            breakpoints.add(
                ((x1 - x) * (y2 - y1) - (y1 - y) * (x2 - x1)) / cross_product
            )
    breakpoints = sorted(t for t in breakpoints if 0 <= t <= 1)
    intervals = zip(breakpoints, breakpoints[1:])
    return float(
        sum(
            b - a
            for a, b in intervals
            if strictly_inside(x + dx * (a + b) / 2, y + dy * (a + b) / 2, edges)
        )
    )


def distance_to_segment(point, start, end):
    dx, dy = end[0] - start[0], end[1] - start[1]
    fraction = (
        ((point[0] - start[0]) * dx + (point[1] - start[1]) * dy) / (dx * dx + dy * dy)
        if dx or dy
        else 0
    )
    fraction = min(max(fraction, 0), 1)
    return math.dist(point, (start[0] + fraction * dx, start[1] + fraction * dy))


def douglas_peucker(line, tolerance):
    distances = [distance_to_segment(point, line[0], line[-1]) for point in line]
    if max(distances) <= tolerance:
        return [line[0], line[-1]]
    split_index = distances.index(max(distances))
    return douglas_peucker(line[: split_index + 1], tolerance)[:-1] + douglas_peucker(
        line[split_index:], tolerance
    )
