"""Retail sales analytics on Spark: CSV exports to a raw zone, a star schema and reports."""

__version__ = "0.1.0"
