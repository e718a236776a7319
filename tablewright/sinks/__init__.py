"""Sinks for file exports, catalog tables, keyed upserts and job output directories."""
