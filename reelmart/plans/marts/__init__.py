"""Marts and reports over the warehouse."""
