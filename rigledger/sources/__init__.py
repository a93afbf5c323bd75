"""Readers and writers for stored tables, CSV exports and JSON log trees."""
