"""Readers and writers: Parquet tables, CSV exports, catalog databases, JDBC and shared scratch space."""
