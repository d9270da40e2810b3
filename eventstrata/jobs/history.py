"""Replays of bronze in load order: changes per batch, test history, daily gold snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventstrata.operators import history as h
from eventstrata.sources import tables as src


def silver_changes_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.silver_changes_per_batch(src.bronze_events(spark, tables_dir))


def test_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.test_history(src.bronze_events(spark, tables_dir))


def gold_daily_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.gold_daily_snapshots(src.bronze_events(spark, tables_dir))
