"""Iterative graph algorithms on DataFrames of nodes (``node``) and edges (``src``, ``dst``)."""
