"""Ingestion of positional CSV files from upstream systems: layouts, parsing, quarantine and archiving."""
