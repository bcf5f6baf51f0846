"""Column expressions and the small functions that run inside tasks."""
