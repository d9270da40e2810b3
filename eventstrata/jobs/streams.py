"""Streaming jobs over the input tables, run until every available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventstrata.jobs.ingest import _tables
from eventstrata.plans.ingest import bronze_with_target
from eventstrata.plans.upkeep import read_silver
from eventstrata.schemas import SILVER_TABLE
from eventstrata.session import new_run_dir
from eventstrata.sinks.tables import VersionedTable
from eventstrata.sources import tables as src
from eventstrata.streaming.file_ingest import start_file_ingest, table_stream
from eventstrata.streaming.hourly_counts import COUNT_COLUMNS, start_hourly_counts
from eventstrata.streaming.silver_dedup import start_silver_dedup


def stream_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the delivered-files table as a stream; returns both bronze tables afterwards."""
    run = new_run_dir(spark, "stream-ingest")
    tables = _tables(spark, tables_dir, run)
    schema = src.batch_files(spark, tables_dir).schema
    stream = table_stream(spark, tables_dir, "batch_files", schema)
    start_file_ingest(stream, tables, f"{run}/checkpoint").awaitTermination()
    return bronze_with_target(tables)


# Arrivals into which the silver stream's input is dealt.
SILVER_ARRIVALS = 4


def stream_silver_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain silver from bronze loads that arrive as a stream; returns the stored silver table.

    The loads are first dealt by time into a few files, which then arrive one by one.
    """
    run = new_run_dir(spark, "stream-silver")
    silver = VersionedTable(spark, f"{run}/warehouse/{SILVER_TABLE}")
    bronze = src.bronze_events(spark, tables_dir)
    bronze.repartitionByRange(SILVER_ARRIVALS, "ingested_at").write.parquet(f"{run}/arrivals/bronze_events.parquet")
    stream = table_stream(spark, f"{run}/arrivals", "bronze_events", bronze.schema, max_files=1)
    start_silver_dedup(stream, silver, f"{run}/checkpoint").awaitTermination()
    return read_silver(silver)


def stream_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count bronze, read as a stream, per hour and type; returns the stored counts."""
    run = new_run_dir(spark, "stream-hours")
    counts = VersionedTable(spark, f"{run}/hourly_counts")
    schema = src.bronze_events(spark, tables_dir).schema
    stream = table_stream(spark, tables_dir, "bronze_events", schema)
    start_hourly_counts(stream, counts, f"{run}/checkpoint").awaitTermination()
    return counts.read().select(*COUNT_COLUMNS)
