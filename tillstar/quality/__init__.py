"""Data quality: raw zone profiling, refresh reconciliation, star schema audits and repairs."""
