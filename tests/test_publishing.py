"""Audited publishing against a batch-by-batch replay in plain Python."""

import os

import pytest
from helpers import bronze_row, rows_of
from pyspark.sql import functions as F
from test_configured_tests import python_silver
from test_repeats import long_rows, shuffled_so_far

from eventstrata.jobs import models
from eventstrata.operators.batch_audit import held_back_batches
from eventstrata.operators.history import incomplete_events
from eventstrata.plans.publishing import publish_audited, published
from eventstrata.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA


def replayed(rows):
    """Silver over the published batches, and the keys of those held back with their failed tests."""
    batches, kept, held = {}, [], {}
    for r in rows:
        batches.setdefault((r["ingested_at"], r["raw_object_key"]), []).append(r)
    for (_, key), batch in sorted(batches.items()):
        silver = python_silver(kept + batch)
        failed = {f"not_null_silver_{c}" for c in ("event_id", "event_type", "event_ts") if any(r[c] is None for r in silver)}
        failed |= {"not_null_gold_event_type"} if any(r["event_type"] is None for r in silver) else set()
        if failed:
            held[key] = sorted(failed)
        else:
            kept += batch
    return sorted((tuple(r[c] for c in BRONZE_COLUMNS) for r in python_silver(kept)), key=repr), held


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_silver_equals_a_replay(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = [r.asDict() for r in spark.read.parquet(f"{tables}/bronze_events.parquet").collect()]
    assert rows_of(models.audited_publish(spark, tables)) == replayed(rows)[0]


def test_batches_loaded_at_one_moment_depend_on_each_other(spark, workdir):
    """Made-up batches: a faulty row is harmless only where a published row wins over it."""
    day, late, early = "2026-01-01 00:00:00", "2025-12-31 12:00:00", "2025-12-31 06:00:00"
    rows = [
        bronze_row("x", "view", late, None, "a", day),
        bronze_row("x", None, early, None, "b", day),  # loses against a: published
        bronze_row("y", "view", late, None, "b", day),
        bronze_row("y", None, early, None, "c", day),  # loses against b: published
        bronze_row("z", None, late, None, "d", day),  # held back
        bronze_row("w", "view", late, None, "d", day),
        bronze_row("w", None, early, None, "e", day),  # d would win, but is held back
        bronze_row("x", "view", None, None, "f", "2026-01-02 00:00:00"),
        bronze_row(None, "view", late, None, "g", "2026-01-03 00:00:00"),
    ]
    bronze = spark.createDataFrame(rows, spark.createDataFrame([], "event_id string, event_type string, event_ts timestamp_ntz, payload string, raw_object_key string, ingested_at timestamp_ntz, dag_run_id string").schema)
    for _ in range(2):  # publishing again changes nothing
        publish_audited(bronze, workdir)
        silver, gold, held = published(spark, workdir)
        want, failed = replayed([r.asDict() for r in bronze.collect()])
        assert rows_of(silver) == want and set(failed) == {"d", "e", "f", "g"}
        assert {r.raw_object_key: r.failed_tests for r in held.collect()} == failed
        assert [(r.event_type, r.event_count) for r in gold.collect()] == [("view", 2)]


def test_nothing_is_published_when_every_batch_fails(spark, workdir):
    bronze = spark.createDataFrame([("x", None, "a")], "event_id string, event_type string, raw_object_key string")
    bronze = bronze.selectExpr("event_id", "event_type", "timestamp_ntz'2026-01-01' event_ts", "string(null) payload", "raw_object_key", "timestamp_ntz'2026-01-02' ingested_at", "'r' dag_run_id")
    publish_audited(bronze, workdir)
    silver, gold, held = published(spark, workdir)
    assert (silver.count(), gold.count(), held.count()) == (0, 0, 1)


def test_events_are_followed_only_if_a_row_of_theirs_lacks_a_value(spark):
    """Made-up rows, some of them twice."""
    at = "2026-01-01 00:00:00"
    rows = [
        *[bronze_row("whole", "view", at, None, "a", at)] * 2,
        *[bronze_row("typeless", t, at, "p", "a", at) for t in ("view", None, None)],
        *[bronze_row("timeless", "", t, "p", "b", at) for t in (at, None)],
        *[bronze_row(None, "view", at, "p", "b", at)] * 2,
        bronze_row("", "view", at, "p", "b", at),
    ]
    bronze = spark.createDataFrame(rows, BRONZE_SCHEMA)
    assert rows_of(incomplete_events(bronze)) == sorted(rows[2:9], key=repr)
    assert incomplete_events(bronze.limit(0)).isEmpty()


def test_batches_are_judged_without_moving_events_that_lack_nothing(spark):
    rows = long_rows(spark, [f"e{i}" for i in range(600)]).withColumn("event_ts", F.when(F.col("event_id") != "e7", F.col("ingested_at")))
    before = shuffled_so_far(spark)
    assert [r.failed_tests for r in held_back_batches(rows).collect()] == [["not_null_silver_event_ts"]]
    assert shuffled_so_far(spark) - before < 600 * 800 / 4  # bytes; the payloads take 800 each, if well compressed
