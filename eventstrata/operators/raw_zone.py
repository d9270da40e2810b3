"""Reports over the raw zone listing and its match with bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.functions.keys import load_date_of_key, prefix_of_key


def raw_zone_daily(objects: DataFrame) -> DataFrame:
    """Objects, bytes and landing time range per key prefix and load date."""
    key = F.col("object_key")
    return objects.groupBy(prefix_of_key(key).alias("prefix"), load_date_of_key(key).alias("load_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_objects"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def raw_etag_duplicates(objects: DataFrame) -> DataFrame:
    """Objects whose etag is shared with another object, with the first landed copy's key.

    One row per etag is aggregated first (count and earliest landing), then joined back to the
    objects, so a widely shared etag never forms one sorted group.
    """
    tagged = objects.where(F.col("etag").isNotNull()).select("object_key", "etag", "landed_at")
    per_etag = tagged.groupBy("etag").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_copies"),
        F.min(F.struct("landed_at", "object_key")).alias("first"),
    ).where(F.col("n_copies") >= 2)
    return tagged.join(per_etag, ["etag"]).select(
        "object_key", "etag", F.col("first.object_key").alias("first_key"), "n_copies"
    )


def raw_bronze_reconcile(objects: DataFrame, bronze: DataFrame) -> DataFrame:
    """Keys present on one side only: archived but never loaded, or loaded without archive."""
    loaded = bronze.groupBy(F.col("raw_object_key").alias("object_key")).agg(
        F.count(F.lit(1)).cast("bigint").alias("bronze_rows")
    )
    stored = objects.select("object_key", F.col("size_bytes").cast("bigint"), F.lit(True).alias("stored"))
    both = stored.join(loaded, ["object_key"], "full_outer")
    return both.where(F.col("stored").isNull() | F.col("bronze_rows").isNull()).select(
        "object_key",
        F.when(F.col("stored").isNull(), F.lit("missing_object")).otherwise(F.lit("not_loaded")).alias("status"),
        F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.col("size_bytes"),
    )


def ingest_throughput_daily(objects: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per raw-zone prefix and load date: what landed, what reached bronze, and the gap.

    Bronze is reduced to one row per raw key (its row count) before meeting the raw-zone
    listing in a full outer join on the key, so each side moves one small row per batch. One row
    per (prefix, load_date) seen on either side: objects landed and their bytes, batches and
    rows loaded into bronze, and how many landed objects have rows in bronze.
    """
    loaded = bronze.groupBy(F.col("raw_object_key").alias("key")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    stored = objects.select(
        F.col("object_key").alias("key"), F.col("size_bytes").cast("bigint").alias("size"), F.lit(True).alias("stored")
    )
    per_key = stored.join(loaded, ["key"], "full_outer")
    key = F.col("key")
    in_both = F.col("stored").isNotNull() & F.col("rows").isNotNull()
    return per_key.groupBy(prefix_of_key(key).alias("prefix"), load_date_of_key(key).alias("load_date")).agg(
        F.count_if(F.col("stored").isNotNull()).cast("bigint").alias("n_objects"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("landed_bytes"),
        F.count_if(F.col("rows").isNotNull()).cast("bigint").alias("n_loaded_batches"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.count_if(in_both).cast("bigint").alias("n_objects_loaded"),
    )
