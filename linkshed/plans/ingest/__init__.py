"""Ingestion of raw downloads and CSV folders into typed tables."""
