"""Every job that has reference SQL must return exactly the rows DuckDB computes."""

import glob
import importlib
import os

import duckdb
import pytest
from helpers import norm, rows_of

import eventstrata.jobs

SQL_DIR = os.path.join(os.path.dirname(eventstrata.jobs.__file__), "sql")
MODULES = ["ingest", "models", "audits", "history", "streams"]
NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


def job(name):
    for module in MODULES:
        m = importlib.import_module(f"eventstrata.jobs.{module}")
        fn = getattr(m, name, None)
        if fn is not None and fn.__module__ == m.__name__:
            return fn
    raise LookupError(name)


def duck(folder):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = rows_of(job(name)(spark, tables))
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        expected = sorted((tuple(r) for r in duck(tables).sql(f.read()).fetchall()), key=repr)
    expected = sorted((tuple(norm(x) for x in r) for r in expected), key=repr)
    assert got == expected


# Settings that make adaptive execution cut shuffles into many uneven partitions and turn off
# broadcast joins, so results that depended on one partition or on a broadcast would show.
UNEVEN = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
ORDER_SENSITIVE = [
    "test_history", "silver_changes_per_batch", "stream_hourly_counts", "gold_daily_snapshots",
    "replayed_batches", "silver_events", "data_tests", "run_bronze_reconcile",
    "raw_bronze_reconcile", "ingest_throughput_daily", "silver_history", "failed_run_rollback",
]
