"""Operations reports over task attempts, on made-up attempts the delivered tables lack."""

import datetime

from eventstrata.operators.task_runs import stuck_running_tasks

SCHEMA = (
    "attempt_id BIGINT, run_id STRING, task_id STRING, try_number INT, state STRING, "
    "started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, target STRING"
)


def test_stuck_running_tasks(spark):
    t = datetime.datetime
    # Made-up attempts: running for 7 h, exactly 6 h, 5 h, never started, and finished.
    rows = [
        (1, "manual__a", "ingest_sample_events", 1, "running", t(2026, 3, 31, 17), None, "prod"),
        (2, "manual__b", "run_medallion_models", 2, "running", t(2026, 3, 31, 18), None, "dev"),
        (3, "manual__c", "test_medallion_models", 1, "running", t(2026, 3, 31, 19), None, "prod"),
        (4, "manual__d", "ingest_sample_events", 1, "running", None, None, "prod"),
        (5, "manual__e", "ingest_sample_events", 1, "success", t(2026, 3, 30), t(2026, 3, 30, 0, 1), "prod"),
    ]
    runs = spark.createDataFrame(rows, SCHEMA)
    got = {r.attempt_id: r.running_hours for r in stuck_running_tasks(runs, "2026-04-01 00:00:00").collect()}
    assert got == {1: 7.0, 2: 6.0}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        again = {r.attempt_id: r.running_hours for r in stuck_running_tasks(runs, "2026-03-08 12:00:00").collect()}
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert again == {}
    around_dst = spark.createDataFrame([(9, "r", "ingest_sample_events", 1, "running", t(2026, 3, 8, 0), None, "prod")], SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = stuck_running_tasks(around_dst, "2026-03-08 12:00:00").collect()[0].running_hours
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert hours == 12.0
