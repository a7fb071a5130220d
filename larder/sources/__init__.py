"""Readers and writers: feed parsing, catalog tables, Parquet and JDBC."""
