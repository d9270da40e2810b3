"""Structured Streaming jobs: continuous file ingest, silver upkeep and hourly counts."""
