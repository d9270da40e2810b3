"""Audit and operations jobs over bronze, the raw zone listing and task attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventstrata.operators import audits as a
from eventstrata.operators import raw_zone as rz
from eventstrata.operators import task_runs as tr
from eventstrata.operators.models import silver_events
from eventstrata.sources import tables as src

# As-of time and age limit of the stuck-task report.
STUCK_AS_OF = "2026-04-01 00:00:00"
STUCK_LIMIT_HOURS = 6.0
# Delay beyond which an event counts as a late arrival.
LATE_THRESHOLD_HOURS = 24.0


def bronze_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.bronze_duplicate_report(src.bronze_events(spark, tables_dir))


def replayed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.replayed_batches(src.bronze_events(spark, tables_dir))


def bronze_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.bronze_batch_counts(src.bronze_events(spark, tables_dir))


def load_date_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.load_date_counts(src.bronze_events(spark, tables_dir))


def event_id_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.event_id_type_conflicts(src.bronze_events(spark, tables_dir))


def new_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.new_event_types(src.bronze_events(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.late_arrivals(src.bronze_events(spark, tables_dir), LATE_THRESHOLD_HOURS)


def future_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.future_events(src.bronze_events(spark, tables_dir))


def ingest_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.ingest_lag_percentiles(silver_events(src.bronze_events(spark, tables_dir)))


def distinct_events_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.distinct_events_approx(src.bronze_events(spark, tables_dir))


def event_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.event_type_variants(src.bronze_events(spark, tables_dir))


def event_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.event_volume_anomalies(src.bronze_events(spark, tables_dir))


def raw_zone_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rz.raw_zone_daily(src.raw_objects(spark, tables_dir))


def raw_etag_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rz.raw_etag_duplicates(src.raw_objects(spark, tables_dir))


def raw_bronze_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rz.raw_bronze_reconcile(src.raw_objects(spark, tables_dir), src.bronze_events(spark, tables_dir))


def stuck_running_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.stuck_running_tasks(src.task_runs(spark, tables_dir), STUCK_AS_OF, STUCK_LIMIT_HOURS)


def run_history_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.run_history_daily(src.task_runs(spark, tables_dir))


def task_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.task_duration_percentiles(src.task_runs(spark, tables_dir))


def runs_to_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.runs_to_resume(src.task_runs(spark, tables_dir))


def run_bronze_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.run_bronze_reconcile(src.task_runs(spark, tables_dir), src.bronze_events(spark, tables_dir))


def payload_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type: null, empty and 'NULL' payloads and payload sizes over bronze."""
    return a.payload_size_profile(src.bronze_events(spark, tables_dir))


def event_id_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids held in spellings that differ only by case, which silver keeps apart."""
    return a.event_id_case_variants(src.bronze_events(spark, tables_dir))


def ingest_throughput_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw-zone prefix and load date: objects and bytes landed, batches and rows in bronze."""
    return rz.ingest_throughput_daily(src.raw_objects(spark, tables_dir), src.bronze_events(spark, tables_dir))


def ingest_attempts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest attempts per load date and target, next to the batches they left in bronze."""
    outputs = src.read_table(spark, tables_dir, "attempt_outputs")
    return tr.ingest_attempts_daily(src.task_runs(spark, tables_dir), outputs, src.bronze_events(spark, tables_dir))
