"""Keep stored silver and gold current without rebuilding them.

Silver is stored as a full version and the small folders of rows added since. Each merge adds a
folder that holds just the events it changed, so it writes about as much as the batch holds. Readers
take the best row per event_id, and once there are ``MOST_FOLDERS`` folders the merge folds them into
a new full version.

A folder also says what each of its rows replaced. Gold is brought up to date from that alone: counts
are added and taken back, and first and last times widen. Only where a replaced row held such a bound
is the event type computed anew from silver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.operators.models import event_type_metrics, silver_events, version_struct
from eventstrata.operators.repeats import event_bitmap, repeated_bitmap, sift
from eventstrata.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from eventstrata.sinks.tables import BronzeTable, VersionedTable

MOST_FOLDERS = 20


def stored_rows(silver: VersionedTable) -> DataFrame:
    """The rows of all folders, among them older versions of events that were changed since."""
    return silver.spark.read.schema(BRONZE_SCHEMA).parquet(*silver.folders())


def read_silver(silver: VersionedTable) -> DataFrame:
    """The current silver rows, one per event_id."""
    rows = stored_rows(silver)
    return silver_events(rows) if len(silver.folders()) > 1 else rows


def changes(silver: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Silver rows that new bronze rows add or change, each with the type and time of the row it replaces.

    ``replaces`` is false for an event that is new. ``silver`` may hold several versions of an event.
    Only rows whose event has others, in silver or in the batch, are brought together.
    """
    new = new_rows.select(*BRONZE_COLUMNS).withColumn("held", F.lit(False))
    held = sift(silver.select(*BRONZE_COLUMNS), event_bitmap(new))[0].withColumn("held", F.lit(True))
    both = held.unionByName(new)
    repeated = repeated_bitmap(both)
    version = version_struct()
    merged = sift(both, repeated)[0].groupBy("event_id").agg(F.max(version).alias("v"), F.max(F.when(F.col("held"), version)).alias("old"))
    changed = merged.where(F.col("old").isNull() | ~F.col("old").eqNullSafe(F.col("v"))).select(
        *[F.col("event_id") if c == "event_id" else F.col("v")[c].alias(c) for c in BRONZE_COLUMNS],
        F.col("old").isNotNull().alias("replaces"),
        F.col("old.event_type").alias("old_event_type"),
        F.col("old.event_ts").alias("old_event_ts"),
    )
    added = sift(new, repeated)[1].select(
        *BRONZE_COLUMNS,
        F.lit(False).alias("replaces"),
        F.lit(None).cast("string").alias("old_event_type"),
        F.lit(None).cast("timestamp_ntz").alias("old_event_ts"),
    )
    return added.unionByName(changed)


def merge_silver(silver: VersionedTable, new_rows: DataFrame) -> DataFrame:
    """Merge new bronze rows into stored silver; returns the stored changes.

    Merging the same rows again changes nothing. Merges that run at once may both store a row of one
    event; readers see the better one, and gold should be refreshed from silver then.
    """
    if not silver.exists():
        silver.replace(silver_events(new_rows.limit(0)))
    folder = silver.extend(changes(stored_rows(silver), new_rows))
    if len(silver.folders()) > MOST_FOLDERS:
        silver.replace(read_silver(silver))
    return silver.spark.read.parquet(folder)


def apply_to_gold(gold: DataFrame, changed: DataFrame, silver: DataFrame) -> DataFrame:
    """Gold after the given changes of silver; ``silver`` is the table after them."""
    came = changed.select("event_type", F.lit(1).alias("n"), F.col("event_ts").alias("new_ts"), F.lit(None).cast("timestamp_ntz").alias("old_ts"))
    left = changed.where("replaces").select(
        F.col("old_event_type").alias("event_type"), F.lit(-1).alias("n"), F.lit(None).cast("timestamp_ntz").alias("new_ts"), F.col("old_event_ts").alias("old_ts")
    )
    sums = came.unionByName(left).groupBy(F.col("event_type").alias("type")).agg(
        F.sum("n").alias("n"),
        *[f(c).alias(f"{name}_{c}") for name, f in (("first", F.min), ("last", F.max)) for c in ("new_ts", "old_ts")],
    )
    joined = gold.withColumn("known", F.lit(True)).join(sums, F.col("event_type").eqNullSafe(F.col("type")), "full_outer")
    first, last = F.least("first_event_ts", "first_new_ts"), F.greatest("last_event_ts", "last_new_ts")
    # a bound may be gone if the row that held it was replaced, unless a new row reaches as far
    lost = lambda held, old, new, reaches: F.coalesce(F.col(held) == F.col(old), F.lit(False)) & ~F.coalesce(reaches(F.col(new), F.col(held)), F.lit(False))
    gone = lost("first_event_ts", "first_old_ts", "first_new_ts", lambda a, b: a <= b) | lost("last_event_ts", "last_old_ts", "last_new_ts", lambda a, b: a >= b)
    updated = joined.select(
        F.when(F.col("known"), F.col("event_type")).otherwise(F.col("type")).alias("event_type"),
        (F.coalesce("event_count", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("event_count"),
        first.alias("first_event_ts"),
        last.alias("last_event_ts"),
        gone.alias("gone"),
    ).where("event_count > 0")
    anew = updated.where("gone").select(F.col("event_type").alias("type"))
    rebuilt = event_type_metrics(silver.join(anew, F.col("event_type").eqNullSafe(F.col("type")), "left_semi"))
    return updated.where("not gone").drop("gone").unionByName(rebuilt)


@dataclass
class StoredModels:
    """The stored bronze, silver and gold tables of one namespace."""

    bronze: BronzeTable
    silver: VersionedTable
    gold: VersionedTable

    def build(self) -> None:
        """Store silver and gold, built from all of bronze."""
        self.silver.replace(silver_events(self.bronze.read()))
        self.gold.replace(event_type_metrics(read_silver(self.silver)))

    def merge(self, new_rows: DataFrame) -> None:
        """Bring silver and gold up to date with rows that were added to bronze."""
        if not self.gold.exists():
            return self.build()
        changed = merge_silver(self.silver, new_rows)
        self.gold.replace(apply_to_gold(self.gold.read(), changed, read_silver(self.silver)))

    def undo_runs(self, runs: DataFrame) -> int:
        """Take the rows of some runs (dag_run_id) back out of all three tables; returns how many bronze files changed.

        Only the data files of bronze that hold such rows are rewritten. An event whose silver row
        goes returns to its best remaining bronze row, or disappears; all others keep theirs. Undoing
        the same runs again finds nothing to do.
        """
        if self.bronze.base is not None:
            raise ValueError("Rows that lie outside the stored bronze table cannot be taken out of it")
        runs = runs.select("dag_run_id").distinct()
        places = self.bronze.read().select("dag_run_id", F.input_file_name().alias("file")).distinct()
        old = [r.file for r in places.join(runs, "dag_run_id", "left_semi").select("file").distinct().collect()]  # names of data files
        if old:
            spark = self.bronze.spark
            kept = spark.read.schema(BRONZE_SCHEMA).parquet(*old).join(runs, "dag_run_id", "left_anti")
            self.bronze.replace_files(old, kept)
        silver = read_silver(self.silver)
        lost = silver.join(runs, "dag_run_id", "left_semi").select(F.col("event_id").alias("id"))
        if not lost.isEmpty():
            left = sift(self.bronze.read(), event_bitmap(lost.withColumnRenamed("id", "event_id")))[0]
            back = silver_events(left.join(lost, F.col("event_id").eqNullSafe(F.col("id")), "left_semi"))
            self.silver.replace(silver.join(runs, "dag_run_id", "left_anti").select(*BRONZE_COLUMNS).unionByName(back))
        self.gold.replace(event_type_metrics(read_silver(self.silver)))
        return len(old)
