"""Column expressions that parse or format a single value without a shuffle."""
