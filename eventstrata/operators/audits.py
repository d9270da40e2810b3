"""Audits of the bronze table: duplicates, replays, batches, late and future events, types.

All are aggregations keyed by event_id, batch or event type. Spark combines partial
aggregates in each task before the shuffle, so a hot key (one backfill batch, one popular
type) never concentrates its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstrata.functions.fingerprints import multiset_fingerprint_aggs
from eventstrata.functions.keys import load_date_of_key
from eventstrata.functions.text import normal_event_type

# Contents of a bronze row, without its lineage.
CONTENT_COLUMNS = ["event_id", "event_type", "event_ts", "payload"]


def _micros_of_day(ts: Column) -> Column:
    second = F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)
    return (
        F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + second.cast("bigint")
    )


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds for zone-less timestamps, independent of the session zone.

    Built from calendar days and time of day, both of which Spark reads from a TIMESTAMP_NTZ
    value without any zone; built-in timestamp differences go through the session zone and
    gain or lose an hour across daylight saving changes.
    """
    days = F.date_diff(F.to_date(end), F.to_date(start)).cast("bigint")
    return days * F.lit(86_400_000_000) + _micros_of_day(end) - _micros_of_day(start)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, as a fraction."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def bronze_duplicate_report(bronze: DataFrame) -> DataFrame:
    """Every event_id with at least two bronze rows: batches, distinct versions and load span.

    Payloads are told apart by their SHA-256, so that the texts need not be shuffled.
    """
    version = F.struct("event_type", "event_ts", F.unhex(F.sha2("payload", 256)))
    return (
        bronze.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("raw_object_key").alias("n_batches"),
            F.count_distinct(version).alias("n_versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            "event_id",
            F.col("n_rows").cast("bigint"),
            F.col("n_batches").cast("bigint"),
            F.col("n_versions").cast("bigint"),
            "first_ingested_at",
            "last_ingested_at",
        )
    )


def replayed_batches(bronze: DataFrame) -> DataFrame:
    """Batches (raw_object_key) whose row multiset equals that of an earlier batch.

    Each batch is summarised by a 128-bit order-independent fingerprint of its content rows
    plus its row count, computed with partial aggregation; batches are then grouped by
    fingerprint, and the earliest batch (ingested_at, then key) of a group is the original.
    Only one small row per batch is shuffled after the first aggregation.
    """
    batches = bronze.groupBy("raw_object_key").agg(
        F.min("ingested_at").alias("ingested_at"), *multiset_fingerprint_aggs(CONTENT_COLUMNS)
    )
    fingerprint = ["fp_rows", "fp_h1", "fp_h2"]
    originals = batches.groupBy(*fingerprint).agg(
        F.min(F.struct("ingested_at", "raw_object_key")).alias("first")
    )
    return (
        batches.join(originals, fingerprint)
        .where(F.col("raw_object_key") != F.col("first.raw_object_key"))
        .select(
            "raw_object_key",
            F.col("first.raw_object_key").alias("original_key"),
            F.col("fp_rows").cast("bigint").alias("n_rows"),
        )
    )


def bronze_batch_counts(bronze: DataFrame) -> DataFrame:
    """Per lineage triple: load date from the key, rows, distinct ids and event time range."""
    return bronze.groupBy("raw_object_key", "ingested_at", "dag_run_id").agg(
        load_date_of_key(F.col("raw_object_key")).alias("load_date"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("event_id").cast("bigint").alias("n_event_ids"),
        F.min("event_ts").alias("min_event_ts"),
        F.max("event_ts").alias("max_event_ts"),
    ).select(
        "raw_object_key", "ingested_at", "dag_run_id", "load_date",
        "n_rows", "n_event_ids", "min_event_ts", "max_event_ts",
    )


def load_date_counts(bronze: DataFrame) -> DataFrame:
    """Batches and rows per load date read from each row's raw object key."""
    return bronze.groupBy(load_date_of_key(F.col("raw_object_key")).alias("load_date")).agg(
        F.count_distinct("raw_object_key").cast("bigint").alias("n_batches"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def event_id_type_conflicts(bronze: DataFrame) -> DataFrame:
    """Event ids held under two or more distinct non-null event types."""
    return (
        bronze.groupBy("event_id")
        .agg(
            F.array_sort(F.collect_set("event_type")).alias("event_types"),
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        )
        .withColumn("n_types", F.size("event_types").cast("bigint"))
        .where(F.col("n_types") >= 2)
        .select("event_id", "n_types", "event_types", "n_rows")
    )


def event_id_case_variants(bronze: DataFrame) -> DataFrame:
    """Event ids that bronze holds in two or more spellings differing only by letter case.

    Silver compares ids exactly, so a correction sent with an upper-cased id does not replace
    the event it corrects; this lists every such id with its spellings and their row count.
    One aggregation keyed by the lower-cased id: each task keeps only the set of spellings it
    saw per key before the shuffle, so a popular id never moves its rows.
    """
    return (
        bronze.where(F.col("event_id").isNotNull())
        .groupBy(F.lower("event_id").alias("normal_id"))
        .agg(
            F.array_sort(F.collect_set("event_id")).alias("spellings"),
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        )
        .withColumn("n_spellings", F.size("spellings").cast("bigint"))
        .where(F.col("n_spellings") >= 2)
        .select("normal_id", "n_spellings", "spellings", "n_rows")
    )


def new_event_types(bronze: DataFrame) -> DataFrame:
    """When and in which batch each exact event type first reached bronze."""
    return (
        bronze.where(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(
            F.min(F.struct("ingested_at", "raw_object_key")).alias("first"),
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_distinct("raw_object_key").cast("bigint").alias("n_batches"),
        )
        .select(
            "event_type",
            F.col("first.ingested_at").alias("first_ingested_at"),
            F.col("first.raw_object_key").alias("first_raw_object_key"),
            "n_rows",
            "n_batches",
        )
    )


def late_arrivals(bronze: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Per load batch with late rows: late row count and the worst delay in whole seconds."""
    delay = micros_between(F.col("event_ts"), F.col("ingested_at"))
    limit = F.lit(int(threshold_hours * 3600 * 1_000_000))
    return (
        bronze.where(F.col("event_ts").isNotNull())
        .groupBy("raw_object_key", "ingested_at")
        .agg(
            F.count_if(delay > limit).cast("bigint").alias("late_rows"),
            F.max(delay).alias("max_delay_micros"),
        )
        .where(F.col("late_rows") > 0)
        .select(
            "raw_object_key",
            "ingested_at",
            "late_rows",
            F.floor(F.col("max_delay_micros") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )


def future_events(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose event time lies after their load time, with the lead in seconds."""
    return bronze.where(F.col("event_ts") > F.col("ingested_at")).select(
        "event_id",
        "event_type",
        "event_ts",
        "raw_object_key",
        "ingested_at",
        seconds_between(F.col("ingested_at"), F.col("event_ts")).alias("ahead_seconds"),
    )


def ingest_lag_percentiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of load delay (seconds) per event type, over silver rows.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so each task summarises
    its rows before the shuffle; with accuracy 10,000 the rank error is at most n / 10,000.
    """
    lag = seconds_between(F.col("event_ts"), F.col("ingested_at"))
    return (
        silver.where(F.col("event_ts").isNotNull())
        .groupBy("event_type")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .select(
            "event_type",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def distinct_events_approx(bronze: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Sketched count of distinct event ids per event date and type, plus exact rows.

    A sketch has at most 2^sketch_bits slots and stays exact while a group has few ids.
    """
    return (
        bronze.where(F.col("event_ts").isNotNull())
        .groupBy(F.to_date("event_ts").alias("event_date"), "event_type")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("event_id", F.lit(sketch_bits))).cast("double").alias("approx_ids"),
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        )
    )


def event_type_variants(bronze: DataFrame) -> DataFrame:
    """Raw event type spellings that share a normal form (NFKC, trimmed, case-folded).

    Bronze is first reduced to one row per distinct raw value with its row count; only those
    few rows pass through the vectorised normalisation UDF, once each, and a window over the
    normal form (one row per spelling) counts the spellings that share it.
    """
    per_value = (
        bronze.where(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .withColumn("normal_type", normal_event_type(F.col("event_type")))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normal_type"))
    return (
        per_value.withColumn("n_spellings", spellings)
        .where(F.col("n_spellings") >= 2)
        .select("event_type", "normal_type", "row_count")
    )


def payload_size_profile(bronze: DataFrame) -> DataFrame:
    """Per exact event_type: rows, null, empty and 'NULL' payloads, and payload sizes in bytes.

    Payloads are opaque text and never parsed; their sizes drive the size of bronze and show
    producers that send empty bodies. One partial aggregation; a null event_type forms its own
    group. avg_bytes and max_bytes are over non-null payloads and null when there are none.
    """
    size = F.octet_length("payload")
    return bronze.groupBy("event_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("payload").isNull()).cast("bigint").alias("null_payloads"),
        F.count_if(F.col("payload") == "").cast("bigint").alias("empty_payloads"),
        F.count_if(F.col("payload") == "NULL").cast("bigint").alias("null_text_payloads"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.avg(size).cast("double").alias("avg_bytes"),
        F.max(size).cast("bigint").alias("max_bytes"),
    )


def daily_type_volumes(bronze: DataFrame) -> DataFrame:
    """Distinct event ids per calendar day of event time and exact event type."""
    return (
        bronze.where(F.col("event_ts").isNotNull())
        .groupBy(F.to_date("event_ts").alias("event_date"), "event_type")
        .agg(F.count_distinct("event_id").cast("bigint").alias("n_events"))
    )


def event_volume_anomalies(bronze: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Flag days whose distinct-event volume of a type lies far from that type's usual level.

    The usual level is the median daily volume of the type over the days on which it occurs,
    and the spread is the median absolute deviation, scaled by 1.4826 to match a standard
    deviation under normal noise. A day is flagged when its robust z-score exceeds
    ``threshold`` in either direction, or, for a type whose spread is zero, when it differs
    from the median at all. ``n_days``, on how many days the type occurs, tells how much the level rests on.
    Medians come from mergeable quantile sketches, so no group is gathered whole.
    """
    daily = daily_type_volumes(bronze)
    # One row per (day, type) remains, so a window per type holds at most one row per calendar
    # day; both windows share one shuffle by event_type and bronze is read once.
    by_type = Window.partitionBy("event_type")
    with_level = daily.withColumns(
        {
            "n_days": F.count(F.lit(1)).over(by_type),
            "median_events": F.percentile_approx("n_events", 0.5, 10_000).over(by_type).cast("double"),
        }
    )
    scored = with_level.withColumn(
        "mad",
        F.percentile_approx(F.abs(F.col("n_events") - F.col("median_events")), 0.5, 10_000)
        .over(by_type)
        .cast("double"),
    )
    scale = F.col("mad") * F.lit(1.4826)
    z = F.when(scale > 0, (F.col("n_events") - F.col("median_events")) / scale)
    far = F.when(scale > 0, F.abs(z) > threshold).otherwise(F.col("n_events") != F.col("median_events"))
    return scored.select(
        "event_date",
        "event_type",
        F.col("n_events").cast("bigint").alias("n_events"),
        "median_events",
        z.alias("robust_z"),
        F.col("n_days").cast("bigint").alias("n_days"),
        far.alias("is_anomaly"),
    )
