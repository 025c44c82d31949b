"""Spatial operations on points, lines and polygons, implemented as grid cell equi-joins without a geometry library."""
