"""Spatial analysis of stops, route lines and boundaries."""
