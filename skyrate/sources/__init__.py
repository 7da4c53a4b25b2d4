"""Readers and writers: declared-schema inputs, CSV export, JDBC, layered parquet tables."""
