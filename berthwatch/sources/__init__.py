"""Scans, table storage and write paths."""
