"""Data sources and sinks: input tables, setup codes, the job store and report files."""
