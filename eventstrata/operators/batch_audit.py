"""Which load batches may be published: those with which silver and gold still pass every data test.

Batches are judged in load order, each together with the batches published before it. As silver
keeps one row per event_id and gold is built from silver, a batch can only break the not-null
tests, and only through rows of its own: what was published before has no faults. A faulty row
does no harm where a published one of the same load time wins over it, so only batches that were
loaded at the same moment depend on each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.operators.history import BATCH, incomplete_events
from eventstrata.operators.models import version_struct

# Tests that a silver row without the given value fails.
NEEDED = {
    "event_type": ["not_null_silver_event_type", "not_null_gold_event_type"],
    "event_ts": ["not_null_silver_event_ts"],
}


def held_back_batches(bronze: DataFrame) -> DataFrame:
    """The batches that must not be published, each with the names of the tests it fails.

    Returns (ingested_at, raw_object_key, failed_tests). Null load times and keys count as values
    of their own that come before all others. Only events that lack a value somewhere are followed, and
    only batches with faults take part in the rounds.
    """
    versions = incomplete_events(bronze).groupBy(F.struct(*BATCH).alias("batch"), "event_id").agg(F.max(version_struct()).alias("v")).checkpoint()
    tests = [F.when(F.col("event_id").isNull(), F.array(F.lit("not_null_silver_event_id")))]
    tests += [F.when(F.col("v")[c].isNull(), F.array(*map(F.lit, names))) for c, names in NEEDED.items()]
    faults = versions.withColumn("tests", F.flatten(F.array_compact(F.array(*tests)))).where(F.size("tests") > 0)

    others = versions.select(F.col("batch").alias("rival"), "event_id", F.col("v").alias("other"))
    wins = (F.col("rival") < F.col("batch")) & (F.col("other") > F.col("v"))
    same_moment = F.struct("batch.ingested_at") == F.struct("rival.ingested_at")
    rivals = faults.join(others, "event_id").where(same_moment & wins).select("batch", "event_id", "rival").checkpoint()

    def judged(verdicts: DataFrame) -> DataFrame:
        """Every fault, with whether a published row wins over it and whether one still may."""
        known = rivals.join(verdicts.select(F.col("batch").alias("rival"), "verdict"), "rival", "left")
        met = known.groupBy("batch", "event_id").agg(
            F.bool_or(F.coalesce("verdict", F.lit("published")) == "published").alias("beaten"),
            F.bool_or(F.coalesce("verdict", F.lit("published")) == "open").alias("hope"),
        )
        return faults.join(met, ["batch", "event_id"], "left").na.fill(False, ["beaten", "hope"])

    verdicts = faults.select("batch", F.lit("open").alias("verdict")).distinct()
    while True:
        stands = ~F.col("beaten")
        verdict = F.when(F.bool_or(stands & ~F.col("hope")), "held").when(F.bool_or(stands), "open").otherwise("published")
        verdicts = judged(verdicts).groupBy("batch").agg(verdict.alias("verdict")).checkpoint()
        if verdicts.where("verdict = 'open'").isEmpty():
            break
    failed = judged(verdicts).where(~F.col("beaten")).groupBy("batch").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("tests")))).alias("failed_tests"))
    return failed.select("batch.*", "failed_tests")
