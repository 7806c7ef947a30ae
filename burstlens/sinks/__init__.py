"""Sinks: JSON records, CSV exports and report datasets."""
