import datetime
import os

import pytest
from pyspark.sql import functions as F
from eventstrata.sinks.tables import VersionedTable

FILES_SCHEMA = "file_id BIGINT, file_name STRING, target STRING, run_id STRING, arrived_at TIMESTAMP_NTZ, body BINARY"
# Made-up delivered files for these tests: one good body and one with a bad timestamp.
GOOD = b"event_id,event_type,event_ts,payload\n1,click,2026-01-02 03:04:05,{}\n2,view,2026-1-2 3:4:5,\n"
BAD = b"event_id,event_type,event_ts,payload\n3,click,2026-01-02T03:04:05,{}\n"


def files(spark):
    at = datetime.datetime(2026, 3, 30, 23, 59, 59, 120)
    rows = [
        (1, "a.csv", "prod", "manual__1", at, GOOD),
        (2, "b.csv", "dev", None, at + datetime.timedelta(seconds=1), GOOD),
        (3, "c.csv", "prod", "manual__3", at + datetime.timedelta(seconds=2), BAD),
        (4, "a-again.csv", "DEV", "manual__4", at + datetime.timedelta(seconds=3), GOOD),
        (5, "empty.csv", "prod", None, at + datetime.timedelta(seconds=4), b""),
    ]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_versioned_table_keeps_previous_version_on_failure(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t")
    table.replace(spark.range(3))
    with pytest.raises(Exception):
        table.replace(spark.range(3).select((F.col("id") / F.lit(0)).cast("int").alias("id")).where("id > 10 or raise_error('boom') is null"))
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2]
