"""Derive direct connections between localities from trip stop times."""
