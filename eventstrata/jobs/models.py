"""Medallion jobs: silver, gold, their incremental upkeep, the models task and whole runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.operators import models as m
from eventstrata.operators import versions
from eventstrata.operators.history import run_verdicts
from eventstrata.operators.payloads import fields_by_type
from eventstrata.operators.quality import DataTestFailure, default_data_tests
from eventstrata.operators.sequence import number_rows
from eventstrata.operators.task_runs import runs_failing_tests
from eventstrata.plans.ingest import ingest_files
from eventstrata.plans.medallion import REPORT_SCHEMA, VERDICT_SCHEMA, run_dag, run_models, store_models, tests_task
from eventstrata.plans.publishing import publish_audited, published
from eventstrata.plans.upkeep import StoredModels, apply_to_gold, merge_silver, read_silver
from eventstrata.schemas import BRONZE_COLUMNS, BRONZE_TABLE, GOLD_TABLE, SILVER_TABLE
from eventstrata.session import new_run_dir
from eventstrata.sinks.compaction import compact
from eventstrata.sinks.tables import BronzeTable, VersionedTable
from eventstrata.sources import tables as src
from eventstrata.jobs.ingest import _tables

# Past moment at which silver is shown by the as-of job.
AS_OF_CUTOFF = "2026-02-01 00:00:00"


def silver_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.silver_events(src.bronze_events(spark, tables_dir))


def gold_event_type_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.event_type_metrics(m.silver_events(src.bronze_events(spark, tables_dir)))


def gold_normalized_type_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold metrics with spelling variants of an event type added together."""
    return m.normalized_type_metrics(m.silver_events(src.bronze_events(spark, tables_dir)))


def silver_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.silver_as_of(src.bronze_events(spark, tables_dir), AS_OF_CUTOFF)


def daily_event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.daily_event_type_counts(m.silver_events(src.bronze_events(spark, tables_dir)))


def data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default test suite over silver and gold, built from bronze and stored first."""
    run = new_run_dir(spark, "data-tests")
    silver, gold = store_models(spark, src.bronze_events(spark, tables_dir), f"{run}/warehouse")
    return default_data_tests(silver, gold)


def run_medallion_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver and gold rebuilt from the whole bronze table; report their row counts."""
    run = new_run_dir(spark, "models")
    return run_models(spark, src.bronze_events(spark, tables_dir), f"{run}/warehouse")


def medallion_dag_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every delivered file, rebuild the models of each touched target, then test prod.

    Returns the prod test report, also when a test fails: the run then stops with the
    failure, and its report is what the run left behind.
    """
    run = new_run_dir(spark, "dag-run")
    tables = _tables(spark, tables_dir, run)
    try:
        rows = run_dag(spark, src.batch_files(spark, tables_dir), tables, f"{run}/warehouse")
    except DataTestFailure as failure:
        rows = failure.rows
    return spark.createDataFrame([(r["test_name"], r["failures"]) for r in rows], REPORT_SCHEMA)


def dag_run_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run per delivered file, in order of arrival: the task at which it failed and its test failures.

    The files are loaded together and the models built once per target; what each run would have
    found follows from the order in which the rows arrived.
    """
    run = new_run_dir(spark, "dag-verdicts")
    files, tables = src.batch_files(spark, tables_dir), _tables(spark, tables_dir, run)
    order = number_rows(files.select("arrived_at", "file_id"), ["arrived_at", "file_id"], "run_no").select("file_id", "run_no")
    results = ingest_files(spark, files, tables).join(order, "file_id")
    verdicts = []
    for name, table, dev in (("prod", tables.prod, False), ("dev", tables.dev, True)):
        store_models(spark, table.read(), f"{run}/warehouse/{name}")
        runs = results.where(F.col("target_is_dev") == dev)
        loaded = table.appended().join(runs.select("raw_object_key", "run_no"), "raw_object_key")
        before = [table.base.withColumn("run_no", F.lit(0).cast("bigint"))] if table.base else []
        verdicts.append(run_verdicts(runs, reduce(DataFrame.unionByName, before, loaded)))
    return verdicts[0].unionByName(verdicts[1])


def _merge_inputs(spark: SparkSession, tables_dir: str, run: str):
    bronze = src.bronze_events(spark, tables_dir)
    tables = _tables(spark, tables_dir, run)
    ingest_files(spark, src.batch_files(spark, tables_dir), tables)
    return bronze, tables.prod.appended().select(*BRONZE_COLUMNS)


def silver_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the newly ingested prod rows into a stored silver table, then read it back."""
    run = new_run_dir(spark, "silver-merge")
    bronze, new = _merge_inputs(spark, tables_dir, run)
    silver = VersionedTable(spark, f"{run}/warehouse/{SILVER_TABLE}")
    silver.replace(m.silver_events(bronze))
    merge_silver(silver, new)
    return read_silver(silver)


def gold_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a stored gold table up to date from what a silver merge changed."""
    run = new_run_dir(spark, "gold-refresh")
    bronze, new = _merge_inputs(spark, tables_dir, run)
    silver = VersionedTable(spark, f"{run}/warehouse/{SILVER_TABLE}")
    gold = VersionedTable(spark, f"{run}/warehouse/{GOLD_TABLE}")
    silver.replace(m.silver_events(bronze))
    gold.replace(m.event_type_metrics(silver.read()))
    changed = merge_silver(silver, new)
    gold.replace(apply_to_gold(gold.read(), changed, read_silver(silver)))
    return gold.read()


def _stored_models(spark: SparkSession, tables_dir: str, run: str) -> StoredModels:
    """Bronze, silver and gold tables that hold the given bronze rows."""
    paths = [f"{run}/warehouse/{name}" for name in (BRONZE_TABLE, SILVER_TABLE, GOLD_TABLE)]
    models = StoredModels(BronzeTable(spark, paths[0]), VersionedTable(spark, paths[1]), VersionedTable(spark, paths[2]))
    models.bronze.add(src.bronze_events(spark, tables_dir))
    return models


def failed_run_rollback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the loads of runs whose data tests failed back out of the stored tables; returns silver afterwards."""
    models = _stored_models(spark, tables_dir, new_run_dir(spark, "rollback"))
    models.build()
    models.undo_runs(runs_failing_tests(src.task_runs(spark, tables_dir)))
    return read_silver(models.silver)


def audited_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver and gold from the load batches that pass all data tests; returns the published silver."""
    run = new_run_dir(spark, "publish")
    publish_audited(src.bronze_events(spark, tables_dir), run)
    return published(spark, run)[0]


def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON fields that silver payloads carry, by event type and kind."""
    return fields_by_type(m.silver_events(src.bronze_events(spark, tables_dir)))


def silver_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that each event has had in silver, with the time it was valid."""
    return versions.silver_history(src.bronze_events(spark, tables_dir))


def test_medallion_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every configured data test on bronze and the stored silver and gold; one verdict per test.

    The task fails when a test has status 'fail'; the verdicts are returned either way.
    """
    run = new_run_dir(spark, "tests-task")
    bronze = src.bronze_events(spark, tables_dir)
    silver, gold = store_models(spark, bronze, f"{run}/warehouse")
    models = {BRONZE_TABLE: bronze, SILVER_TABLE: silver, GOLD_TABLE: gold}
    specs = [r.asDict() for r in src.test_specs(spark, tables_dir).collect()]
    try:
        rows = tests_task(specs, models)
    except DataTestFailure as failure:
        rows = failure.rows
    return spark.createDataFrame([(r["test_id"], r["failures"], r["status"]) for r in rows], VERDICT_SCHEMA)


def bronze_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the small files of the stored bronze table into fewer, larger ones, replaced at once."""
    bronze = _stored_models(spark, tables_dir, new_run_dir(spark, "compact")).bronze
    compact(bronze)
    return bronze.read()
