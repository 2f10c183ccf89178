"""Readers and writers for the lake, the warehouse, delivered files, exports and databases."""
