"""Salvaged records and the verdict of each run, against plain Python over the delivered files."""

import os

import pytest
from helpers import bronze_row, reference_records, rows_of
from pyspark.sql import functions as F
from test_configured_tests import python_gold, python_silver
from test_ingest_tables import python_ingest, raw_key, strict_ts
from test_repeats import long_rows, shuffled_so_far

from eventstrata.jobs import ingest, models
from eventstrata.operators.history import run_verdicts
from eventstrata.operators.validation import rejected_records
from eventstrata.plans.salvage import salvage
from eventstrata.schemas import BRONZE_SCHEMA

NAMES = ["event_id", "event_type", "event_ts", "payload", "raw_object_key", "ingested_at", "dag_run_id"]


def good(record):
    return None not in record[2:] and strict_ts(record[4]) is not None


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_salvaged_records_match_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    files = spark.read.parquet(f"{tables}/batch_files.parquet").collect()
    verdicts, _ = python_ingest(files)
    want = []
    for f in files:
        if not verdicts[f.file_id][4]:
            lineage = (raw_key(f.target, f.arrived_at), f.arrived_at, f.run_id or "unknown", f.target == "dev")
            want += [(*r[:4], strict_ts(r[4]), r[5], *lineage) for r in reference_records(f.file_id, bytes(f.body)) if good(r)]
    assert want and rows_of(ingest.rejected_files_salvage(spark, tables)) == sorted(want, key=repr)


def test_good_and_set_aside_records_add_up_over_restarts(spark, data_root, workdir):
    files = spark.read.parquet(os.path.join(data_root, "sf0.1", "batch_files.parquet"))
    paths = [f"{workdir}/{n}" for n in ("prod", "dev", "aside")]
    salvage(spark, files.where("file_id % 2 = 0"), *paths)  # a first job took only some of the files
    for _ in range(2):
        prod, dev, aside = salvage(spark, files, *paths)
    bad = aside.read()
    assert rows_of(bad.select("file_id", "record_no", "reason", "event_ts")) == rows_of(rejected_records(files))
    counts = {i: v[1] for i, v in python_ingest(files.collect())[0].items() if v[1] and not v[4]}
    places = prod.read().unionByName(dev.read()).select("file_id", "record_no").unionByName(bad.select("file_id", "record_no"))
    assert places.distinct().count() == places.count() == sum(counts.values())
    assert {r.file_id: r["count"] for r in places.groupBy("file_id").count().collect()} == counts


def failures(rows):
    silver = python_silver([dict(zip(NAMES, r[:7])) for r in rows])
    nulls = sum(r[c] is None for r in silver for c in ("event_id", "event_type", "event_ts"))
    return nulls + sum(g["event_type"] is None for g in python_gold(silver))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_run_is_judged_by_the_tables_it_left(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    bronze = {False: [tuple(r) for r in spark.read.parquet(f"{tables}/bronze_events.parquet").collect()], True: []}
    want = []
    for f in sorted(spark.read.parquet(f"{tables}/batch_files.parquet").collect(), key=lambda r: (r.arrived_at, r.file_id)):
        verdicts, rows = python_ingest([f])
        if not verdicts[f.file_id][4]:
            want.append((f.file_id, "ingest_sample_events", None))
            continue
        own = bronze[f.target == "dev"]
        own += rows
        n = failures(own)
        want.append((f.file_id, "test_medallion_models" if n else None, n))
    assert rows_of(models.dag_run_verdicts(spark, tables)) == sorted(want, key=repr)


def test_runs_are_judged_by_events_that_others_correct_or_spoil(spark):
    """Made-up loads: run 1 adds faults, run 2 was rejected, run 3 mends one event and spoils another, run 4 adds nothing."""
    at, days = "2026-01-01 00:00:00", [f"2026-02-0{d} 00:00:00" for d in range(1, 5)]
    loads = {
        0: [bronze_row("kept", "view", at, None, "k0", days[0]), bronze_row("spoilt", "view", at, None, "k0", days[0])],
        1: [bronze_row("mended", None, None, "p", "k1", days[1])] * 2 + [bronze_row(None, "view", at, "p", "k1", days[1])] * 2,
        3: [bronze_row("mended", "view", at, "p", "k3", days[2]), bronze_row("spoilt", "view", None, "p", "k3", days[2])],
        4: [bronze_row("spoilt", "view", at, "late", "k0", days[0])],  # an older version, which changes nothing
    }
    rows = [spark.createDataFrame(part, BRONZE_SCHEMA).withColumn("run_no", F.lit(n).cast("bigint")) for n, part in loads.items()]
    runs = spark.createDataFrame([(n, 10 * n, n != 2) for n in range(1, 5)], "run_no bigint, file_id bigint, accepted boolean")
    want = [(10, "test_medallion_models", 4), (20, "ingest_sample_events", None), (30, "test_medallion_models", 2), (40, "test_medallion_models", 2)]
    assert rows_of(run_verdicts(runs, rows[0].union(rows[1]).union(rows[2]).union(rows[3]))) == want
    assert rows_of(run_verdicts(runs, rows[0].limit(0))) == [(10, None, 0), (20, "ingest_sample_events", None), (30, None, 0), (40, None, 0)]


def test_runs_are_judged_without_moving_events_that_lack_nothing(spark):
    rows = long_rows(spark, [f"e{i}" for i in range(600)]).withColumn("event_ts", F.when(F.col("event_id") != "e7", F.col("ingested_at")))
    runs = spark.createDataFrame([(1, 5, True)], "run_no bigint, file_id bigint, accepted boolean")
    before = shuffled_so_far(spark)
    assert rows_of(run_verdicts(runs, rows.withColumn("run_no", F.lit(1).cast("bigint")))) == [(5, "test_medallion_models", 1)]
    assert shuffled_so_far(spark) - before < 600 * 800 / 4  # bytes; the payloads take 800 each, if well compressed
