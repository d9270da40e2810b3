"""Whole runs for many namespaces: models and data tests, each from its own bronze table.

Runs do not depend on each other. One that fails, in a model or in a data test, leaves the others to
finish, and its tables stay as far as they were built.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.operators.quality import default_data_tests
from eventstrata.plans.medallion import REPORT_SCHEMA, failing_tests, store_models
from eventstrata.plans.target_ingest import Warehouse
from eventstrata.schemas import GOLD_SCHEMA, GOLD_TABLE
from eventstrata.sinks.tables import VersionedTable

REPORT_TABLE = "data_test_results"
# Namespaces that are built at the same time; their Spark jobs share the cluster.
ACTIVE_RUNS = 2


@dataclass
class NamespaceRun:
    """How the run of one bronze table's namespace ended: 'success', 'tests_failed' or 'error', with the reasons."""

    bronze_table: str
    state: str
    reasons: list[str]


def run_namespace(warehouse: Warehouse, bronze_table: str) -> NamespaceRun:
    """Build silver and gold next to a bronze table, test them and store the report there."""
    folder = warehouse.namespace(bronze_table)
    try:
        silver, gold = store_models(warehouse.spark, warehouse.bronze(bronze_table).read, folder)
        report = VersionedTable(warehouse.spark, f"{folder}/{REPORT_TABLE}")
        report.update(lambda: default_data_tests(silver, gold))
        failed = failing_tests(report.read())
    except Exception as error:
        return NamespaceRun(bronze_table, "error", [str(error)])
    return NamespaceRun(bronze_table, "tests_failed" if failed else "success", failed)


def run_namespaces(warehouse: Warehouse, bronze_tables: list[str], active: int = ACTIVE_RUNS) -> list[NamespaceRun]:
    """Run every namespace, ``active`` of them at a time."""
    run = inheritable_thread_target(warehouse.spark)(run_namespace)
    with ThreadPoolExecutor(active) as pool:
        return list(pool.map(lambda name: run(warehouse, name), bronze_tables))


def gold_by_table(warehouse: Warehouse, bronze_tables: list[str]) -> DataFrame:
    """The stored gold tables of all namespaces that have one, with the name of their bronze table."""
    empty = warehouse.spark.createDataFrame([], GOLD_SCHEMA).select(F.lit("").alias("bronze_table"), "*")
    tables = {n: VersionedTable(warehouse.spark, f"{warehouse.namespace(n)}/{GOLD_TABLE}") for n in bronze_tables}
    found = [t.read().select(F.lit(n).alias("bronze_table"), "*") for n, t in tables.items() if t.exists()]
    return reduce(DataFrame.unionByName, found, empty)


def test_reports(warehouse: Warehouse, bronze_tables: list[str]) -> DataFrame:
    """The stored test reports of all namespaces that have one, with the name of their bronze table."""
    empty = warehouse.spark.createDataFrame([], f"bronze_table STRING, {REPORT_SCHEMA}")
    tables = {n: VersionedTable(warehouse.spark, f"{warehouse.namespace(n)}/{REPORT_TABLE}") for n in bronze_tables}
    found = [t.read().select(F.lit(n).alias("bronze_table"), "*") for n, t in tables.items() if t.exists()]
    return reduce(DataFrame.unionByName, found, empty)
