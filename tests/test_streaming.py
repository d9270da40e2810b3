"""Streaming jobs fed one load batch per trigger, restarted between triggers."""

import os

import pytest
from helpers import bronze_row, rows_of
from pyspark.sql import functions as F

from eventstrata.operators.models import silver_events
from eventstrata.plans.upkeep import read_silver
from eventstrata.schemas import BRONZE_SCHEMA
from eventstrata.sinks.tables import VersionedTable
from eventstrata.streaming.hourly_counts import COUNT_COLUMNS, start_hourly_counts
from eventstrata.streaming.silver_dedup import start_silver_dedup

K = "raw/sample_events/load_date=2026-01-0{}/b{}.csv"

# Made-up load batches in load order; batch 3 holds late rows that the watermark drops.
BATCHES = [
    [
        bronze_row("a", "click", "2026-01-01 10:15:00", "p", K.format(1, 1), "2026-01-01 12:00:00"),
        bronze_row("b", "view", "2026-01-01 11:59:59", "p", K.format(1, 1), "2026-01-01 12:00:00"),
    ],
    [
        bronze_row("c", "click", "2026-01-01 20:30:00", "p", K.format(1, 2), "2026-01-01 21:00:00"),
        bronze_row("a", "click", "2026-01-01 10:15:00", "q", K.format(1, 2), "2026-01-01 21:00:00"),
    ],
    [
        bronze_row("d", "click", "2026-01-01 13:59:00", "p", K.format(2, 3), "2026-01-02 01:00:00"),
        bronze_row("e", "view", "2026-01-01 14:00:00", "p", K.format(2, 3), "2026-01-02 01:00:00"),
        bronze_row("f", None, None, "p", K.format(2, 3), "2026-01-02 01:00:00"),
        bronze_row("e", "view", "2026-01-01 14:00:00", "p", K.format(2, 3), "2026-01-02 01:00:00"),
    ],
]


def feed(spark, folder, i, rows):
    spark.createDataFrame(rows, BRONZE_SCHEMA).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, f"batch-{i:03d}")
    )


def stream_of(spark, folder):
    reader = spark.readStream.schema(BRONZE_SCHEMA).option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.mark.parametrize("starts", [[3], [1, 2], [1, 1, 1]])
def test_hourly_counts_over_several_batches_and_restarts(spark, workdir, starts):
    source = os.path.join(workdir, "source")
    os.makedirs(source)
    table = VersionedTable(spark, os.path.join(workdir, "counts"))
    fed = 0
    for more in starts:
        for i in range(fed, fed + more):
            feed(spark, source, i, BATCHES[i])
        fed += more
        start_hourly_counts(stream_of(spark, source), table, os.path.join(workdir, "cp")).awaitTermination()
    got = {(r.window_start.hour, r.event_type): r.event_count for r in table.read().collect()}
    assert got == {(10, "click"): 2, (11, "view"): 1, (20, "click"): 1, (14, "view"): 2}


def test_repeated_micro_batch_adds_nothing(spark, workdir):
    source = os.path.join(workdir, "source")
    feed(spark, source, 0, BATCHES[0])
    table = VersionedTable(spark, os.path.join(workdir, "counts"))
    for checkpoint in ("first", "second"):  # a new checkpoint delivers batch 0 again
        start_hourly_counts(stream_of(spark, source), table, os.path.join(workdir, checkpoint)).awaitTermination()
    assert sorted(r.event_count for r in table.read().select(*COUNT_COLUMNS).collect()) == [1, 1]


def test_silver_stream_equals_rebuild(spark, workdir):
    source = os.path.join(workdir, "source")
    os.makedirs(source)
    silver = VersionedTable(spark, os.path.join(workdir, "silver"))
    for i, rows in enumerate(BATCHES):
        feed(spark, source, i, rows)
        start_silver_dedup(stream_of(spark, source), silver, os.path.join(workdir, "cp")).awaitTermination()
    everything = spark.createDataFrame([r for b in BATCHES for r in b], BRONZE_SCHEMA)
    assert rows_of(read_silver(silver)) == rows_of(silver_events(everything))
    assert read_silver(silver).where(F.col("event_id") == "a").collect()[0].payload == "q"


def test_table_streams_read_single_files_and_folders(spark, small, workdir):
    from eventstrata.jobs import ingest, models, streams

    folder = os.path.join(workdir, "tables")
    for name in ("batch_files", "bronze_events"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for tables in (small, folder):
        assert rows_of(streams.stream_file_ingest(spark, tables)) == rows_of(ingest.bronze_append(spark, small))
        assert rows_of(streams.stream_silver_dedup(spark, tables)) == rows_of(models.silver_events(spark, small))
