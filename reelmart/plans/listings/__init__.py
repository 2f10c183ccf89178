"""Listings of raw lake tables and CSV file drops."""
