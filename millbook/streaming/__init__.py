"""Structured Streaming implementations of the interfaces and running totals.

Watermarks are not used. However late they arrive, movements must be assigned to the period of their transaction
date and resends must be detected as duplicates, so dropping late rows would change the accounting results.
"""
