"""Column expressions shared by the jobs. All use built-in Spark functions rather than UDFs."""
