"""The models task and the whole run: ingest, rebuild silver and gold, then test them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.operators.models import event_type_metrics, silver_events
from eventstrata.operators.quality import default_data_tests, require_passing, run_configured_tests
from eventstrata.plans.ingest import IngestTables, ingest_files
from eventstrata.schemas import GOLD_TABLE, SILVER_TABLE
from eventstrata.sinks.tables import VersionedTable


def store_models(spark: SparkSession, bronze: DataFrame | Callable[[], DataFrame], warehouse: str) -> tuple[DataFrame, DataFrame]:
    """Replace silver from the whole of bronze, then gold from the stored silver.

    ``bronze`` may be a function that reads the table. Then runs that load and build at the same
    time all complete: one that meets another's new version builds again from what bronze then holds.

    Returns (silver, gold): the stored gold and the silver version it was built from, which belong together even if
    another run has stored newer ones meanwhile. Each replacement is committed at once; if building gold
    fails, the new silver is in place and the previous gold stays readable. Reading the models
    back from storage lets any number of tests share them without rebuilding silver.
    """
    silver = VersionedTable(spark, f"{warehouse}/{SILVER_TABLE}")
    gold = VersionedTable(spark, f"{warehouse}/{GOLD_TABLE}")
    silver.update(lambda: silver_events(bronze() if callable(bronze) else bronze))
    source = None

    def metrics() -> DataFrame:
        nonlocal source
        source = silver.read()
        return event_type_metrics(source)

    version = gold.update(metrics)
    return source, spark.read.parquet(version)


def run_models(spark: SparkSession, bronze: DataFrame | Callable[[], DataFrame], warehouse: str) -> DataFrame:
    """The models task: store silver and gold rebuilt from ``bronze``; (model, row_count) each."""
    silver, gold = store_models(spark, bronze, warehouse)
    counts = [(SILVER_TABLE, silver.count()), (GOLD_TABLE, gold.count())]
    return spark.createDataFrame(counts, "model STRING, row_count BIGINT")


def stored_models(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """The committed silver and gold tables of a warehouse folder."""
    return (
        VersionedTable(spark, f"{warehouse}/{SILVER_TABLE}").read(),
        VersionedTable(spark, f"{warehouse}/{GOLD_TABLE}").read(),
    )


def test_models(spark: SparkSession, warehouse: str) -> DataFrame:
    """The default data tests over the stored silver and gold tables."""
    silver, gold = stored_models(spark, warehouse)
    return default_data_tests(silver, gold)


def failing_tests(report: DataFrame) -> list[str]:
    return [r.test_name for r in report.where(F.col("failures") > 0).select("test_name").collect()]


# Columns of the default test report.
REPORT_SCHEMA = "test_name STRING, failures BIGINT"


def run_dag(spark: SparkSession, files: DataFrame, tables: IngestTables, warehouse: str) -> list[dict]:
    """The whole run: ingest ``files``, rebuild the models of each touched target, test prod.

    Stages run in order and a failed stage stops the later ones. Models are rebuilt from the
    whole of bronze, so rebuilding once after all files have been ingested stores the same
    tables as rebuilding after each file. Returns the prod test report rows; raises
    DataTestFailure, carrying the report, when a test fails, and leaves every table in place.
    """
    results = ingest_files(spark, files, tables)
    touched = {r.target_is_dev for r in results.where(F.col("accepted")).select("target_is_dev").distinct().collect()}
    prod_warehouse = f"{warehouse}/prod"
    run_models(spark, tables.prod.read, prod_warehouse)
    if True in touched:
        run_models(spark, tables.dev.read, f"{warehouse}/dev")
    return require_passing(test_models(spark, prod_warehouse))


# Columns of the configured test verdicts.
VERDICT_SCHEMA = "test_id BIGINT, failures BIGINT, status STRING"


def tests_task(specs: list[dict], models: dict[str, DataFrame]) -> list[dict]:
    """The tests task: run every configured test; raise DataTestFailure when one has status 'fail'.

    Returns the verdict rows (test_id, failures, status) when no test fails; tests with
    severity 'warn' report 'warn' without failing the task.
    """
    return require_passing(run_configured_tests(specs, models))
