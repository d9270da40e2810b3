"""Every version that each event has had in silver, with the time it was valid.

At any moment silver holds, for each event_id, the best of the rows loaded last so far. So its state
can only change when rows of the id are loaded, and all rows of one load time compete at once: the
best row per id and load time is found first, in an aggregation with a partial step. What is left per
id is at most one row per load, which a window then compares with the row before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventstrata.operators.models import version_struct

CONTENT = ["event_type", "event_ts", "payload"]


def silver_history(bronze: DataFrame) -> DataFrame:
    """One row per version of an event: version_no, content, raw_object_key, valid_from and valid_to.

    A version starts when the id first appears and whenever its content then changes, also back to
    an older one; loading the same content again starts none. valid_to is null for the last version.
    Rows without a load time were in silver at no known time and are left out.
    """
    states = (
        bronze.where(F.col("ingested_at").isNotNull())
        .groupBy("event_id", F.col("ingested_at").alias("valid_from"))
        .agg(F.max(version_struct()).alias("v"))
        .select("event_id", "valid_from", F.struct(*[F.col("v")[c].alias(c) for c in CONTENT]).alias("content"), F.col("v.raw_object_key").alias("raw_object_key"))
    )
    by_time = Window.partitionBy("event_id").orderBy("valid_from")
    before = F.lag("content").over(by_time)
    starts = states.withColumn("starts", before.isNull() | ~before.eqNullSafe(F.col("content"))).where("starts")
    return starts.select(
        "event_id",
        F.row_number().over(by_time).cast("bigint").alias("version_no"),
        *[F.col("content")[c].alias(c) for c in CONTENT],
        "raw_object_key",
        "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"),
    )


def history_as_of(history: DataFrame, moment: str | None = None) -> DataFrame:
    """The versions valid at ``moment`` (zone-less text), or now: ids and content of silver at that time."""
    if moment is None:
        return history.where(F.col("valid_to").isNull())
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
