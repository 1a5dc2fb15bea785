"""Column expressions for reading raw log lines."""
