"""Column expressions for row-level rules."""
