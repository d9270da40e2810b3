"""Silver and gold as they stood after every load batch or load day, computed in one pass.

Rebuilding silver once per batch or per day would read bronze once per step. Instead, each
event_id's winning version is followed through time: rows are reduced to the best version
per (event_id, step), a running maximum per event_id gives the winner after every step, and
only the steps where the winner changes are kept. These changes are all that is needed:

* counts after each step are running sums of +1/-1 changes;
* gold after each day needs minima and maxima over the versions alive on that day, which
  cannot be undone by subtraction. Each version is alive over an interval of days, split into
  at most two dyadic blocks per level (a segment tree over days); per (block, event_type)
  aggregates are combined over the O(log days) blocks that contain a day.

The per-event_id windows see one row per step in which the id occurs, never its raw rows,
and the maximum of the version struct is computed with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstrata.operators.models import version_struct
from eventstrata.operators.quality import DEFAULT_TESTS
from eventstrata.operators.repeats import event_bitmap, sift
from eventstrata.operators.sequence import number_rows, running_sums

BATCH = ["ingested_at", "raw_object_key"]


def incomplete_events(bronze: DataFrame) -> DataFrame:
    """All rows of the events that lack an id, a type or a time in some row, and perhaps of a few others.

    No other event can ever fail a not-null test, so those tests need not follow the rest of bronze.
    """
    return sift(bronze, event_bitmap(bronze.where("event_id IS NULL OR event_type IS NULL OR event_ts IS NULL")))[0]


def load_batches(bronze: DataFrame) -> DataFrame:
    """Distinct (raw_object_key, ingested_at) with rows, numbered batch_seq in load order."""
    batches = bronze.groupBy(*BATCH).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return number_rows(batches, BATCH, "batch_seq")


def silver_changes_per_batch(bronze: DataFrame) -> DataFrame:
    """Per load batch: rows, ids first seen in it (new) and ids seen before (updated)."""
    batches = load_batches(bronze)
    pairs = bronze.select("event_id", *BATCH).distinct()
    firsts = pairs.groupBy("event_id").agg(F.min(F.struct(*BATCH)).alias("first"))
    flagged = pairs.join(firsts, pairs["event_id"].eqNullSafe(firsts["event_id"])).select(
        *[pairs[c] for c in BATCH],
        ((pairs["ingested_at"] == F.col("first.ingested_at")) & (pairs["raw_object_key"] == F.col("first.raw_object_key"))).alias("is_new"),
    )
    per_batch = flagged.groupBy(*BATCH).agg(
        F.count_if(F.col("is_new")).cast("bigint").alias("new_ids"),
        F.count_if(~F.col("is_new")).cast("bigint").alias("updated_ids"),
    )
    return batches.join(per_batch, BATCH, "left").select(
        "batch_seq",
        "raw_object_key",
        "ingested_at",
        "n_rows",
        F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids"),
        F.coalesce("updated_ids", F.lit(0)).cast("bigint").alias("updated_ids"),
    )


def winner_changes(bronze: DataFrame, step: list[Column | str]) -> DataFrame:
    """Rows (event_id, step columns, winner, previous) where an id's silver row changes.

    ``step`` names the columns that order the steps (a total order over the steps). The
    previous winner is null when the id is new at that step.
    """
    step_cols = [F.col(c) if isinstance(c, str) else c for c in step]
    per_step = bronze.groupBy("event_id", *step_cols).agg(F.max(version_struct()).alias("best"))
    names = [c for c in per_step.columns if c not in ("event_id", "best")]
    by_id = Window.partitionBy("event_id").orderBy(*names)
    running = per_step.withColumn(
        "winner", F.max("best").over(by_id.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("previous", F.lag("winner").over(by_id))
    changed = F.col("previous").isNull() | (F.col("winner") != F.col("previous"))
    return running.where(changed).select("event_id", *names, "winner", "previous")


def _indicator(condition: Column) -> Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def null_changes(changes: DataFrame, step: list[str]) -> DataFrame:
    """By how much each step changes the null event_ids, event_types and event_ts of silver."""
    new = F.col("previous").isNull()
    gained = lambda c: _indicator(F.col(f"winner.{c}").isNull()) - _indicator(~new & F.col(f"previous.{c}").isNull())
    return changes.groupBy(*step).agg(
        F.sum(_indicator(new & F.col("event_id").isNull())).alias("d_null_id"),
        F.sum(gained("event_type")).alias("d_null_type"),
        F.sum(gained("event_ts")).alias("d_null_ts"),
    )


def run_verdicts(runs: DataFrame, bronze: DataFrame) -> DataFrame:
    """The verdict of every run that loaded one file into a bronze table, after each other.

    ``runs`` has file_id, run_no (1, 2, ... in order) and accepted; ``bronze`` the table's rows with the
    run_no that loaded them, 0 for those from before. failed_task names the task at which a run ended,
    and test_failures adds up the default data tests over the table as that run left it. The tests
    that hold by construction add nothing, as in ``test_history``.
    """
    deltas = null_changes(winner_changes(incomplete_events(bronze), ["run_no"]), ["run_no"])
    names = {"d_null_id": "null_id", "d_null_type": "null_type", "d_null_ts": "null_ts"}
    steps = runs.select("run_no", "file_id", "accepted").join(deltas, "run_no", "full").na.fill(0, list(names))
    after = running_sums(steps, ["run_no"], names).where("run_no > 0")
    failures = F.col("null_id") + F.col("null_type") + F.col("null_ts") + _indicator(F.col("null_type") > 0)
    failed = F.when(~F.col("accepted"), "ingest_sample_events").when(failures > 0, "test_medallion_models")
    return after.select("file_id", failed.alias("failed_task"), F.when(F.col("accepted"), failures).alias("test_failures"))


def test_history(bronze: DataFrame) -> DataFrame:
    """The default data tests after each load batch, replaying bronze in load order.

    Silver keeps one row per event_id and gold one row per silver event type, both built
    from the same silver, so after every step the two uniqueness tests, the relationship test
    and the count reconciliation hold by construction and report 0. The not-null tests follow
    the winners: each change adds the new winner's nulls and removes the previous one's.
    """
    batches = load_batches(bronze)
    changes = winner_changes(bronze, BATCH)
    deltas = null_changes(changes, BATCH)
    steps = batches.join(deltas, BATCH, "left").na.fill(0, ["d_null_id", "d_null_type", "d_null_ts"])
    steps = running_sums(
        steps, ["batch_seq"], {"d_null_id": "null_id", "d_null_type": "null_type", "d_null_ts": "null_ts"}
    )
    results = {
        "not_null_silver_event_id": F.col("null_id"),
        "not_null_silver_event_type": F.col("null_type"),
        "not_null_silver_event_ts": F.col("null_ts"),
        "not_null_gold_event_type": _indicator(F.col("null_type") > 0),
        "unique_silver_event_id": F.lit(0),
        "unique_gold_event_type": F.lit(0),
        "relationships_silver_event_type": F.lit(0),
        "reconcile_gold_event_count": F.lit(0),
    }
    report = F.array(
        *[F.struct(F.lit(n).alias("test_name"), results[n].cast("bigint").alias("failures")) for n in DEFAULT_TESTS]
    )
    return steps.select("batch_seq", "raw_object_key", F.inline(report))


def _dyadic_blocks(start: Column, end: Column, levels: int) -> Column:
    """ARRAY<STRUCT<level, node>> of the canonical dyadic blocks covering [start, end)."""
    blocks = []
    for level in range(levels + 1):
        size = 1 << level
        lo = F.ceil(start / F.lit(size)).cast("bigint")
        hi = (F.floor(end / F.lit(size)) - 1).cast("bigint")
        for j in (lo, hi):
            parent = F.shiftright(j, 1)
            parent_inside = (parent * (2 * size) >= start) & ((parent + 1) * (2 * size) <= end)
            keep = (lo <= hi) & ~parent_inside
            blocks.append(F.when(keep, F.struct(F.lit(level).alias("level"), j.alias("node"))))
    return F.array_distinct(F.filter(F.array(*blocks), lambda b: b.isNotNull()))


def gold_daily_snapshots(bronze: DataFrame) -> DataFrame:
    """Gold metrics as they stood at the end of every load day (date of ingested_at)."""
    spark = bronze.sparkSession
    day = F.to_date("ingested_at")
    bounds = bronze.agg(F.min(day).alias("first"), F.max(day).alias("last")).collect()[0]
    if bounds["first"] is None:
        return spark.createDataFrame(
            [],
            "snapshot_date DATE, event_type STRING, event_count BIGINT, "
            "first_event_ts TIMESTAMP_NTZ, last_event_ts TIMESTAMP_NTZ",
        )
    origin = F.lit(bounds["first"])
    n_days = (bounds["last"] - bounds["first"]).days + 1
    levels = max(0, (n_days - 1).bit_length())

    changes = winner_changes(bronze, [day.alias("load_day")])
    by_id = Window.partitionBy("event_id").orderBy("load_day")
    versions = changes.select(
        F.date_diff("load_day", origin).cast("bigint").alias("start"),
        F.coalesce(F.date_diff(F.lead("load_day").over(by_id), origin), F.lit(n_days)).cast("bigint").alias("end"),
        F.col("winner.event_type").alias("event_type"),
        F.col("winner.event_ts").alias("event_ts"),
    )
    blocks = versions.select(
        F.explode(_dyadic_blocks(F.col("start"), F.col("end"), levels)).alias("b"), "event_type", "event_ts"
    ).groupBy(F.col("b.level").alias("level"), F.col("b.node").alias("node"), "event_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min("event_ts").alias("lo"),
        F.max("event_ts").alias("hi"),
    )
    days = bronze.select(day.alias("snapshot_date")).distinct()
    day_blocks = days.select(
        "snapshot_date",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(level).alias("level"),
                        F.shiftright(F.date_diff("snapshot_date", origin).cast("bigint"), level).alias("node"),
                    )
                    for level in range(levels + 1)
                ]
            )
        ).alias("b"),
    ).select("snapshot_date", F.col("b.level").alias("level"), F.col("b.node").alias("node"))
    return (
        day_blocks.join(blocks, ["level", "node"])
        .groupBy("snapshot_date", "event_type")
        .agg(
            F.sum("n").cast("bigint").alias("event_count"),
            F.min("lo").alias("first_event_ts"),
            F.max("hi").alias("last_event_ts"),
        )
    )



