"""Readers: parquet tables by name, delivered CSV bodies and the archived raw zone."""
