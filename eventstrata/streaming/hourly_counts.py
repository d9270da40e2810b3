"""Hourly event counts per type from bronze loads, without rows that come after their hour closed.

A load batch is the rows of one (ingested_at, raw_object_key), and load batches follow one another
in that order. The watermark of a load batch is the latest event_ts of all earlier ones minus six
hours; rows whose clock hour ended by then are dropped. Spark's own watermark moves once per
micro-batch, however many loads that holds, so the stream keeps its own: the counts, the latest
event_ts and the number of the last micro-batch are stored together, as one table version. A
restarted query goes on from there, and a repeated micro-batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstrata.operators.sequence import running_max
from eventstrata.session import checkpoint_root
from eventstrata.sinks.tables import VersionedTable

DELAY_HOURS = 6
COUNT_COLUMNS = ["window_start", "event_type", "event_count"]


def hour_start(ts: Column) -> Column:
    """Start of the clock hour of a zone-less timestamp, built from its fields (no zone)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def counts_per_load(rows: DataFrame) -> DataFrame:
    """Rows and latest event_ts per load batch, clock hour and type; rows without event_ts are left out."""
    return (
        rows.where(F.col("event_ts").isNotNull())
        .groupBy("ingested_at", "raw_object_key", hour_start(F.col("event_ts")).alias("window_start"), "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"), F.max("event_ts").alias("latest"))
    )


def counts_in_time(counted: DataFrame, seen_until: str | None = None, delay_hours: int = DELAY_HOURS) -> DataFrame:
    """Counts per hour and type of the load batches in ``counted``, without those that came too late.

    ``seen_until`` is the latest event_ts of all load batches before these, if there were any.
    """
    load = ["ingested_at", "raw_object_key"]
    latest = counted.groupBy(*load).agg(F.max("latest").alias("latest"))
    marks = running_max(latest, load, "latest", "seen", exclusive=True).select(
        F.col("ingested_at").alias("load_time"),
        F.col("raw_object_key").alias("load_key"),
        (F.greatest("seen", F.lit(seen_until).cast("timestamp_ntz")) - F.expr(f"INTERVAL {delay_hours} HOURS")).alias("watermark"),
    )
    same_load = F.col("ingested_at").eqNullSafe(F.col("load_time")) & F.col("raw_object_key").eqNullSafe(F.col("load_key"))
    is_open = F.col("watermark").isNull() | (F.col("window_start") + F.expr("INTERVAL 1 HOUR") > F.col("watermark"))
    kept = counted.join(marks, same_load).where(is_open)
    return kept.groupBy("window_start", "event_type").agg(F.sum("event_count").alias("event_count"))


def start_hourly_counts(bronze_stream: DataFrame, table: VersionedTable, checkpoint: str, available_now: bool = True):
    """Start the stream that keeps the hourly counts in ``table``; returns the StreamingQuery.

    Every load batch must arrive whole, within one micro-batch, and not before an earlier one.
    ``table`` belongs to the stream of this ``checkpoint``; other streams need their own.
    """
    checkpoint_root(bronze_stream.sparkSession)

    def add_counts(batch: DataFrame, batch_id: int) -> None:
        counted = counts_per_load(batch).checkpoint()
        seen_until, stored = None, None
        if table.exists():
            stored = table.read()
            state = stored.select(F.max("seen_until").cast("string").alias("seen_until"), F.max("batch_id").alias("batch_id")).first()
            if state.batch_id is not None and state.batch_id >= batch_id:
                return
            seen_until = state.seen_until
        latest = counted.select(F.max("latest").cast("string").alias("latest")).first().latest
        counts = counts_in_time(counted, seen_until)
        if stored is not None:
            both = stored.select(*COUNT_COLUMNS).unionByName(counts)
            counts = both.groupBy("window_start", "event_type").agg(F.sum("event_count").alias("event_count"))
        until = F.greatest(*[F.lit(t).cast("timestamp_ntz") for t in (seen_until, latest)])
        table.replace(counts.withColumns({"seen_until": until, "batch_id": F.lit(batch_id).cast("bigint")}))

    writer = bronze_stream.writeStream.foreachBatch(add_counts).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
