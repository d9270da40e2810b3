"""Recover the good records of rejected files into bronze, and set the bad ones aside.

The files are scanned once. Good records go to the bronze table of the file's target, bad ones to a
table of their own with the reason. Every table lists the files it has taken, and a file's records are
always sorted the same way, so a job that is stopped between two tables can be started again and
only adds what is missing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventstrata.operators.deliveries import with_raw_keys
from eventstrata.operators.validation import record_fault, spread_files, with_verdicts
from eventstrata.plans.ingest import bronze_rows
from eventstrata.schemas import BRONZE_SCHEMA, REQUIRED_FIELDS
from eventstrata.sinks.tables import BronzeTable

PLACE = [T.StructField("file_id", T.LongType()), T.StructField("record_no", T.LongType())]
# Salvaged rows also keep their place in the file; readers of bronze need not know.
SALVAGED_SCHEMA = T.StructType(PLACE + BRONZE_SCHEMA.fields)
SET_ASIDE_SCHEMA = T.StructType([*PLACE, T.StructField("reason", T.StringType()), *[T.StructField(n, T.StringType()) for n in REQUIRED_FIELDS]])


def _where_record(keep) -> Column:
    return F.filter("records", lambda r: keep(record_fault(r)))


def good_rows(files: DataFrame) -> DataFrame:
    """Bronze rows of the good records, as if their file held only these."""
    return bronze_rows(files.withColumns({"records": _where_record(Column.isNull), "accepted": F.lit(True)}))


def set_aside_rows(files: DataFrame) -> DataFrame:
    """The bad records with their texts and the reason."""
    bad = files.select("file_id", F.inline(_where_record(Column.isNotNull)))
    return bad.withColumn("reason", record_fault(F.struct(*REQUIRED_FIELDS)))


def salvage(spark: SparkSession, files: DataFrame, prod_path: str, dev_path: str, aside_path: str) -> tuple[BronzeTable, BronzeTable, BronzeTable]:
    """Sort the records of the rejected ones among ``files``; returns the prod, dev and set-aside tables.

    Accepted files are left to the ingest. Files that are not valid UTF-8 hold no records.
    """
    prod, dev = BronzeTable(spark, prod_path, schema=SALVAGED_SCHEMA), BronzeTable(spark, dev_path, schema=SALVAGED_SCHEMA)
    aside = BronzeTable(spark, aside_path, schema=SET_ASIDE_SCHEMA)
    keyed = with_raw_keys(spread_files(files)).select("file_id", "body", "is_dev", "raw_object_key", "arrived_at", "run_id")
    rejected = with_verdicts(keyed).where("not accepted and n_rows > 0").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        some_good = F.exists("records", lambda r: record_fault(r).isNull())
        for table, chosen, rows in (
            (aside, F.lit(True), set_aside_rows),
            (prod, ~F.col("is_dev") & some_good, good_rows),
            (dev, F.col("is_dev") & some_good, good_rows),
        ):
            pending = rejected.where(chosen).select("file_id").join(table.loaded_files(), "file_id", "left_anti")
            table.append(rejected, pending, rows)
    finally:
        rejected.unpersist()
    return prod, dev, aside
