"""Batch jobs, organized by domain.

In each subpackage, `queries` runs the jobs against a dataset directory, and `sql` defines their expected
results in DuckDB SQL. The other modules implement the jobs, which take DataFrames, lakes and warehouses.
"""
