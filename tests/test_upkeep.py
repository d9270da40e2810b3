"""Incremental silver and gold, rollback, compaction and silver history, each against a rebuild. Rows are made up."""

import os
import random

import pytest
from helpers import bronze_row, rows_of

from eventstrata.operators import models as m
from eventstrata.operators.task_runs import runs_failing_tests
from eventstrata.operators.versions import history_as_of, silver_history
from eventstrata.plans import upkeep
from eventstrata.schemas import BRONZE_SCHEMA
from eventstrata.sinks.compaction import compact
from eventstrata.sinks.tables import BronzeTable, VersionedTable


def made_up_loads(n, seed=1):
    """Loads of a few rows each, out of order in time, with repeated events, moving types and nulls."""
    rng, loads = random.Random(seed), []
    for load in range(n):
        day = rng.randint(1, 28)
        rows = []
        for _ in range(rng.randint(1, 12)):
            ts = rng.choice([None, f"2026-01-{rng.randint(1, 28):02d} 00:00:00"])
            rows.append(bronze_row(f"e{rng.randint(0, 15)}", rng.choice(["a", "b", "c", None]), ts, rng.choice(["x", "y", None]), f"k{load}", f"2026-02-{day:02d} 00:00:00", f"r{load}"))
        loads.append(rows)
    return loads


@pytest.fixture
def stored(spark, workdir):
    return upkeep.StoredModels(BronzeTable(spark, f"{workdir}/b"), VersionedTable(spark, f"{workdir}/s"), VersionedTable(spark, f"{workdir}/g"))


def require_rebuilt(models):
    silver = m.silver_events(models.bronze.read())
    assert rows_of(upkeep.read_silver(models.silver)) == rows_of(silver)
    assert rows_of(models.gold.read()) == rows_of(m.event_type_metrics(silver))


def test_merges_equal_a_rebuild(spark, stored, monkeypatch):
    monkeypatch.setattr(upkeep, "MOST_FOLDERS", 4)  # so that folders are also folded
    for rows in made_up_loads(9):
        new = spark.createDataFrame(rows, BRONZE_SCHEMA)
        stored.bronze.add(new)
        stored.merge(new)
        require_rebuilt(stored)


def test_a_small_merge_writes_little_and_a_repeated_one_nothing(spark, workdir):
    silver = VersionedTable(spark, f"{workdir}/s")
    old = [bronze_row(f"e{i}", "a", "2026-01-01 00:00:00", f"payload {i}", "k1", "2026-01-01 00:00:00") for i in range(5000)]
    silver.replace(m.silver_events(spark.createDataFrame(old, BRONZE_SCHEMA)))
    new = spark.createDataFrame([bronze_row("e7", "b", None, "p", "k2", "2026-01-02 00:00:00"), bronze_row("new", "b", None, "p", "k2", "2026-01-02 00:00:00")], BRONZE_SCHEMA)
    assert sorted((r.event_id, r.replaces, r.old_event_type) for r in upkeep.merge_silver(silver, new).collect()) == [("e7", True, "a"), ("new", False, None)]
    assert upkeep.merge_silver(silver, new).count() == 0
    assert upkeep.read_silver(silver).count() == 5001


def test_undoing_runs_equals_loading_without_them(spark, stored):
    loads = made_up_loads(8, seed=4)
    for rows in loads:
        stored.bronze.add(spark.createDataFrame(rows, BRONZE_SCHEMA).coalesce(1))
    stored.build()
    for gone in (["r2"], ["r7", "r0", "never ran"]):
        runs = spark.createDataFrame([(r,) for r in gone], "dag_run_id string")
        before = rows_of(stored.bronze.read())
        assert stored.undo_runs(runs) == sum(r.startswith("r") for r in gone)  # files of other runs are left alone
        assert rows_of(stored.bronze.read()) == [r for r in before if r[6] not in gone]
        require_rebuilt(stored)
    assert stored.undo_runs(runs) == 0
    require_rebuilt(stored)


def test_two_writers_cannot_replace_the_same_file(spark, stored):
    stored.bronze.add(spark.createDataFrame(made_up_loads(1)[0], BRONZE_SCHEMA).coalesce(1))
    files, rows = stored.bronze.appended().inputFiles(), stored.bronze.read()
    stored.bronze.replace_files(files, rows)
    with pytest.raises(RuntimeError):
        stored.bronze.replace_files(files, rows)
    assert stored.bronze.read().count() == rows.count()


def test_compaction_keeps_rows_and_the_lists_of_loaded_files(spark, workdir):
    table, loads = BronzeTable(spark, workdir), made_up_loads(6, seed=2)
    for number, rows in enumerate(loads):
        files = spark.createDataFrame([(number,)], "file_id long")
        table.append(files, files, lambda _, rows=rows: spark.createDataFrame(rows, BRONZE_SCHEMA))
    before = rows_of(table.read())
    n_files = len(table.read().inputFiles())
    assert compact(table) == n_files > 1
    assert len(table.read().inputFiles()) == 1 and rows_of(table.read()) == before
    assert sorted(r.file_id for r in table.loaded_files().collect()) == list(range(6))
    assert compact(table) == 0


def test_history_tells_silver_at_any_time(spark, data_root):
    bronze = spark.read.parquet(os.path.join(data_root, "odd", "bronze_events.parquet")).unionByName(
        spark.createDataFrame([r for load in made_up_loads(30, seed=3) for r in load], BRONZE_SCHEMA)
    )
    history = silver_history(bronze).cache()
    content = ["event_id", "event_type", "event_ts", "payload"]
    for moment in ("2025-10-20 00:00:00", "2026-02-11 00:00:00", "2026-02-20 12:00:00", None):
        silver = m.silver_as_of(bronze, moment) if moment else m.silver_events(bronze)
        assert rows_of(history_as_of(history, moment).select(content)) == rows_of(silver.select(content))
    assert history.groupBy("event_id", "version_no").count().where("count > 1").isEmpty()


def test_history_of_one_event(spark):
    load = lambda day, payload: bronze_row("e", "a", None, payload, f"k{day}", f"2026-01-0{day} 00:00:00")
    rows = silver_history(spark.createDataFrame([load(1, "x"), load(2, "x"), load(3, "y"), load(4, "x"), load(4, "w")], BRONZE_SCHEMA))
    found = [(r.version_no, r.payload, r.raw_object_key, r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows.orderBy("version_no").collect()]
    assert found == [(1, "x", "k1", 1, 3), (2, "y", "k3", 3, 4), (3, "x", "k4", 4, None)]


def test_only_runs_whose_last_tests_failed_are_undone(spark):
    tests, other = "test_medallion_models", "run_medallion_models"
    attempts = [(1, "a", tests, 1, "failed"), (2, "a", tests, 2, "success"), (3, "b", tests, 1, "success"), (4, "b", tests, 1, "failed"), (5, "c", other, 1, "failed")]
    frame = spark.createDataFrame(attempts, "attempt_id long, run_id string, task_id string, try_number int, state string")
    assert [r.dag_run_id for r in runs_failing_tests(frame).collect()] == ["b"]
