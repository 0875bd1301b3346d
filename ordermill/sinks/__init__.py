"""Sinks for CSV exports, raw files and complete report sets."""
