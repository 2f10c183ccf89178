"""Column expressions for parsing raw values."""
