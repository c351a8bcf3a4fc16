"""Readers and writers for Parquet and database tables, the HTTP feed, logs and parameters."""
