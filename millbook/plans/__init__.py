"""Execution support: session settings, durable intermediate results, and reference SQL for validation."""
