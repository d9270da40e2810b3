"""The medallion models: deduplicated silver events and per-type gold metrics.

Silver keeps, for every exact event_id, the bronze row that ranks first by ingested_at, then
event_ts, raw_object_key, dag_run_id, event_type and payload, all descending with nulls after
all values. That is the maximum of a struct of those columns (Spark orders a null field below
every value), so the winner is found with ``max`` in an aggregation with a partial step: each
task reduces its rows to one candidate per id before the shuffle. A hot id that holds a large
share of bronze therefore costs one partial row per task, not one giant group in one task. Only
events that may have several rows are aggregated; the others are taken as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstrata.functions.text import normal_event_type
from eventstrata.operators.repeats import repeated_bitmap, sift
from eventstrata.schemas import BRONZE_COLUMNS

# Ranking of bronze versions of one event_id, most significant first (all descending).
RANK_COLUMNS = ["ingested_at", "event_ts", "raw_object_key", "dag_run_id", "event_type", "payload"]


def version_struct() -> Column:
    """A struct whose maximum is the winning version of an event_id."""
    return F.struct(*[F.col(c) for c in RANK_COLUMNS])


def silver_events(bronze: DataFrame) -> DataFrame:
    """One row per exact event_id: the most recently loaded version, all columns unchanged."""
    repeated, single = sift(bronze, repeated_bitmap(bronze))
    winners = repeated.groupBy("event_id").agg(F.max(version_struct()).alias("v"))
    return single.select(*BRONZE_COLUMNS).unionByName(
        winners.select(*[F.col("event_id") if c == "event_id" else F.col("v")[c].alias(c) for c in BRONZE_COLUMNS])
    )


def silver_as_of(bronze: DataFrame, cutoff: str) -> DataFrame:
    """Silver as it stood at ``cutoff``: built from the bronze rows loaded at or before it.

    The cutoff is a zone-less 'YYYY-MM-DD HH:MM:SS[.ffffff]' text; the filter reaches the
    parquet scan as a pushed predicate on ingested_at.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")
    return silver_events(bronze.where(F.col("ingested_at") <= at))


def event_type_metrics(silver: DataFrame) -> DataFrame:
    """Gold: per exact event_type, the count of silver rows and the first and last event time."""
    return silver.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


def daily_event_type_counts(silver: DataFrame) -> DataFrame:
    """Silver rows per calendar day of event time (as stored, no zone shift) and event type."""
    return (
        silver.where(F.col("event_ts").isNotNull())
        .groupBy(F.to_date("event_ts").alias("event_date"), "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def normalized_type_metrics(silver: DataFrame) -> DataFrame:
    """Gold metrics per normal form of event_type (NFKC, trimmed, case-folded).

    Spelling variants of one type (' Click ', 'CLICK', full-width forms) split gold into
    several rows; this view adds them back together. Gold per exact type is aggregated first,
    so only one row per distinct spelling reaches the normalisation, and the result is a sum
    of counts and a min and max of time bounds per normal form. ``n_spellings`` counts the
    distinct raw spellings merged; a null event_type forms its own group with 0 spellings.
    """
    per_spelling = event_type_metrics(silver).withColumn("normal_type", normal_event_type(F.col("event_type")))
    return per_spelling.groupBy("normal_type").agg(
        F.count("event_type").cast("bigint").alias("n_spellings"),
        F.sum("event_count").cast("bigint").alias("event_count"),
        F.min("first_event_ts").alias("first_event_ts"),
        F.max("last_event_ts").alias("last_event_ts"),
    )
