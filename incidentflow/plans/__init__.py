"""Batch jobs, each a function of a session and a folder of tables, and DuckDB statements that test them."""
