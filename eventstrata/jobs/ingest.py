"""Ingest jobs over delivered files: scan, parse, validate, land, append, restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.operators.deliveries import duplicate_file_deliveries as _duplicates
from eventstrata.operators.validation import parsed_records, rejected_records, spread_files, validate_files
from eventstrata.plans.ingest import (
    IngestTables,
    bronze_with_target,
    ingest_files,
    ingest_until_done,
    land_raw,
    target_tables,
)
from eventstrata.plans.salvage import salvage
from eventstrata.plans.targets import resolve_targets
from eventstrata.schemas import BRONZE_COLUMNS, EXTRA_FIELDS, WIDE_BRONZE_SCHEMA
from eventstrata.session import new_run_dir
from eventstrata.sources import tables as src
from eventstrata.sources.csv_records import scan_csv


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every delivered CSV file, fields bound by header name."""
    return scan_csv(spread_files(src.batch_files(spark, tables_dir)))


def event_ts_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly parsed event time of every scanned record, with its validity."""
    return parsed_records(src.batch_files(spark, tables_dir))


def batch_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-file verdict of every delivered file."""
    return validate_files(src.batch_files(spark, tables_dir))


def rejected_rows_locate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that make their file fail, with the reason."""
    return rejected_records(src.batch_files(spark, tables_dir))


def target_namespaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Namespaces and raw prefixes of every configured target, with name safety."""
    return resolve_targets(src.load_targets(spark, tables_dir))


def duplicate_file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered again with the same bytes as an earlier file."""
    return _duplicates(src.batch_files(spark, tables_dir))


def raw_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every delivered file under its dated raw key; returns the landing manifest."""
    run = new_run_dir(spark, "raw-land")
    files = spread_files(src.batch_files(spark, tables_dir))
    return land_raw(spark, files, f"{run}/storage", f"{run}/manifest")


def _tables(spark: SparkSession, tables_dir: str, run: str) -> IngestTables:
    return target_tables(spark, run, base=src.bronze_events(spark, tables_dir))


def ingest_sample_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every delivered file; one result row per file."""
    run = new_run_dir(spark, "ingest")
    return ingest_files(spark, src.batch_files(spark, tables_dir), _tables(spark, tables_dir, run))


def bronze_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both bronze tables after ingesting every delivered file."""
    run = new_run_dir(spark, "bronze-append")
    tables = _tables(spark, tables_dir, run)
    ingest_files(spark, src.batch_files(spark, tables_dir), tables)
    return bronze_with_target(tables)


def bronze_schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both bronze tables after the existing one is widened, so that loads keep the files' other columns."""
    run = new_run_dir(spark, "bronze-widened")
    target_tables(spark, run).prod.add(src.bronze_events(spark, tables_dir))
    tables = target_tables(spark, run, schema=WIDE_BRONZE_SCHEMA)
    ingest_files(spark, src.batch_files(spark, tables_dir), tables)
    return bronze_with_target(tables).select(*BRONZE_COLUMNS, "is_dev", EXTRA_FIELDS.name)


# Points at which the restart job is stopped, once each, before it runs to completion.
RESTART_STOPS = ["landed", "validated", "staged:prod", "committed:prod", "staged:dev"]


def ingest_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest stopped at several points and restarted; ends as one uninterrupted ingest."""
    run = new_run_dir(spark, "ingest-restart")
    files = src.batch_files(spark, tables_dir)
    return ingest_until_done(spark, files, lambda: _tables(spark, tables_dir, run), RESTART_STOPS)


def rejected_files_salvage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover the good records of rejected files into bronze; returns the recovered rows."""
    run = new_run_dir(spark, "salvage")
    prod, dev, _ = salvage(spark, src.batch_files(spark, tables_dir), f"{run}/prod", f"{run}/dev", f"{run}/set_aside")
    return prod.read().withColumn("is_dev", F.lit(False)).unionByName(dev.read().withColumn("is_dev", F.lit(True)))


# Archived raw files read back by the range read: prefix and inclusive load dates.
RANGE_PREFIX = "raw/sample_events"
RANGE_FIRST_DAY = "2026-03-30"
RANGE_LAST_DAY = "2026-03-31"


def raw_zone_range_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the landed files of a prefix and load-date range, read from the raw zone."""
    from eventstrata.sources.raw_reader import read_landed_records

    run = new_run_dir(spark, "raw-range")
    root = f"{run}/storage"
    land_raw(spark, spread_files(src.batch_files(spark, tables_dir)), root, f"{run}/manifest")
    return read_landed_records(spark, root, RANGE_PREFIX, RANGE_FIRST_DAY, RANGE_LAST_DAY)


__all__ = [
    "csv_scan",
    "event_ts_parse",
    "batch_validate",
    "rejected_rows_locate",
    "target_namespaces",
    "duplicate_file_deliveries",
    "raw_land",
    "ingest_sample_events",
    "bronze_append",
    "ingest_restart",
    "raw_zone_range_read",
    "rejected_files_salvage",
]
