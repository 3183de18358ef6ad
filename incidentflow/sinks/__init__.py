"""Outputs: keyed tables with upsert, a document index with bulk requests, and a JDBC keyed table."""
