from helpers import bronze_row, rows_of
from pyspark.sql import functions as F

from eventstrata.operators import models as m
from eventstrata.operators.quality import default_data_tests
from eventstrata.plans.upkeep import apply_to_gold, changes
from eventstrata.schemas import BRONZE_SCHEMA

K1, K2 = "raw/sample_events/load_date=2026-01-01/a.csv", "raw/sample_events/load_date=2026-01-02/b.csv"


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_latest_load_wins_and_nulls_rank_last(spark):
    rows = [
        bronze_row("e1", "click", "2026-01-01 00:00:00", "old", K1, "2026-01-01 10:00:00"),
        bronze_row("e1", "click", "2026-01-01 00:00:01", "new", K2, "2026-01-02 10:00:00"),
        bronze_row("e2", "view", None, "a", K1, "2026-01-01 10:00:00"),
        bronze_row("e2", "view", "2026-01-01 00:00:00", "b", K1, "2026-01-01 10:00:00"),
        bronze_row("E1", None, None, None, K1, "2026-01-01 10:00:00"),
        bronze_row("", "x", "2026-01-01 00:00:00", "p", K1, "2026-01-01 10:00:00"),
    ]
    silver = {r.event_id: r for r in m.silver_events(bronze(spark, rows)).collect()}
    assert silver["e1"].payload == "new"
    assert silver["e2"].payload == "b"
    assert set(silver) == {"e1", "e2", "E1", ""}


def test_merge_and_refresh_equal_rebuild(spark):
    old = [
        bronze_row("e1", "click", "2026-01-01 00:00:00", "p", K1, "2026-01-01 10:00:00"),
        bronze_row("e2", "view", "2026-01-01 05:00:00", "p", K1, "2026-01-01 10:00:00"),
        bronze_row("e3", None, "2026-01-01 06:00:00", "p", K1, "2026-01-01 10:00:00"),
    ]
    new = [
        bronze_row("e2", "click", "2026-01-01 05:00:00", "q", K2, "2026-01-02 10:00:00"),
        bronze_row("e4", "buy", None, "q", K2, "2026-01-02 10:00:00"),
        bronze_row("e1", "click", "2026-01-01 00:00:00", "p", K2, "2025-12-31 10:00:00"),
    ]
    old_df, new_df = bronze(spark, old), bronze(spark, new)
    silver = m.silver_events(old_df)
    changed = changes(silver, new_df)
    merged = m.silver_events(silver.unionByName(changed.select(silver.columns)))
    assert rows_of(merged) == rows_of(m.silver_events(old_df.unionByName(new_df)))
    gold = m.event_type_metrics(silver)
    refreshed = apply_to_gold(gold, changed, merged)
    assert rows_of(refreshed) == rows_of(m.event_type_metrics(merged))
    assert "view" not in {r.event_type for r in refreshed.collect()}


def test_replay_with_later_load_wins_without_new_rows(spark):
    rows = [bronze_row(f"e{i}", "t", "2026-01-01 00:00:00", "p", K1, "2026-01-01 10:00:00") for i in range(5)]
    replay = [bronze_row(f"e{i}", "t", "2026-01-01 00:00:00", "p", K2, "2026-01-03 10:00:00") for i in range(5)]
    silver = m.silver_events(bronze(spark, rows + replay))
    assert silver.count() == 5 and silver.where(F.col("raw_object_key") == K2).count() == 5


def test_failing_rule_of_reports(spark):
    import pytest

    from eventstrata.operators.quality import DataTestFailure, require_passing

    with_status = "test_id BIGINT, failures BIGINT, status STRING"
    assert len(require_passing(spark.createDataFrame([(1, 0, "pass"), (2, 3, "warn")], with_status))) == 2
    with pytest.raises(DataTestFailure) as failure:
        require_passing(spark.createDataFrame([(1, 0, "pass"), (2, 1, "fail")], with_status))
    assert [r["test_id"] for r in failure.value.rows] == [1, 2]
    plain = "test_name STRING, failures BIGINT"
    assert require_passing(spark.createDataFrame([("a", 0)], plain)) == [{"test_name": "a", "failures": 0}]
    with pytest.raises(DataTestFailure):
        require_passing(spark.createDataFrame([("a", 0), ("b", 2)], plain))


def test_default_tests_count_failing_rows_and_read_silver_twice(spark, workdir):
    """Made-up tables that break every test."""
    at = "2026-01-01 00:00:00"
    silver = [("e1", "a", at), ("e1", "a", at), ("e2", "orphan", None), ("e3", "orphan", None), (None, "a", at), (None, None, None), ("e4", None, at)]
    gold = [("a", 3), ("a", 1), (None, 2), (None, None)]
    for name, rows, schema in (("silver", silver, "event_id string, event_type string, event_ts string"), ("gold", gold, "event_type string, event_count bigint")):
        for part, kept in (("full", rows), ("empty", [])):
            spark.createDataFrame(kept, schema).write.parquet(f"{workdir}/{name}-{part}")
    read = lambda part: [spark.read.parquet(f"{workdir}/{name}-{part}") for name in ("silver", "gold")]
    report = default_data_tests(*read("full"))
    want = {
        "not_null_silver_event_id": 2,
        "not_null_silver_event_type": 2,
        "not_null_silver_event_ts": 3,
        "not_null_gold_event_type": 2,
        "unique_silver_event_id": 1,
        "unique_gold_event_type": 1,
        "relationships_silver_event_type": 2,
        "reconcile_gold_event_count": 1,
    }
    assert {r.test_name: r.failures for r in report.collect()} == want
    assert {r.test_name: r.failures for r in default_data_tests(*read("empty")).collect()} == dict.fromkeys(want, 0)
    scans = report._jdf.queryExecution().optimizedPlan().collectLeaves().toString().count("event_id#")
    assert scans == 1  # besides the one for the stored counts
