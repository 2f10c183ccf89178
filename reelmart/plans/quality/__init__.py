"""Data quality checks for invalid lake records and for issues that distort the marts."""
