"""Readers and writers: landed Parquet tables, CSV, slice files and JDBC."""
