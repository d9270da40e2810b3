"""Whole-batch validation of delivered CSV files.

Every file is one row holding the array of its records (see ``sources.csv_records``), so the
per-file counts are array expressions evaluated inside the scan's task: validation is
map-only and needs no shuffle, whatever the number or size of the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstrata.functions.timestamps import parse_event_ts
from eventstrata.schemas import REQUIRED_FIELDS
from eventstrata.sources.csv_records import explode_records, with_records


def _missing_field(record: Column) -> Column:
    missing = F.lit(False)
    for name in REQUIRED_FIELDS:
        missing = missing | record[name].isNull()
    return missing


def _bad_ts(record: Column) -> Column:
    return record["event_ts"].isNotNull() & parse_event_ts(record["event_ts"]).isNull()


def record_fault(record: Column) -> Column:
    """Why a record makes its file fail: 'missing_field', 'bad_ts', or null for a good record."""
    return F.when(_missing_field(record), F.lit("missing_field")).when(_bad_ts(record), F.lit("bad_ts"))


def spread_files(files: DataFrame) -> DataFrame:
    """Spread file rows over the cluster before parsing, when the input has few partitions.

    Parsing costs far more than moving the bytes, and a table of delivered files often sits in
    a handful of parquet files; hashing by file_id gives every core a share of the files.
    """
    spark = files.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        return files.repartition(cores, "file_id")
    return files


def parsed_records(files: DataFrame) -> DataFrame:
    """file_id, record_no, the parsed event_ts and its validity, one row per scanned record."""
    records = explode_records(with_records(spread_files(files.select("file_id", "body"))), ["file_id"])
    ts = parse_event_ts(F.col("event_ts"))
    return records.select(
        "file_id",
        "record_no",
        ts.alias("event_ts"),
        F.coalesce(ts.isNotNull(), F.lit(False)).alias("valid"),
    )


def with_verdicts(files: DataFrame, extra: bool = False) -> DataFrame:
    """Add ``records``, ``utf8_ok``, the three counts and ``accepted`` to each file row.

    With ``extra``, records keep their other columns too; these never decide whether a file is accepted.
    """
    scanned = with_records(files, extra=extra)
    records = F.col("records")
    return scanned.withColumns(
        {
            "n_rows": F.size(records).cast("bigint"),
            "n_missing_field": F.size(F.filter(records, _missing_field)).cast("bigint"),
            "n_bad_ts": F.size(F.filter(records, _bad_ts)).cast("bigint"),
        }
    ).withColumn(
        "accepted",
        F.col("utf8_ok")
        & (F.col("n_rows") > 0)
        & (F.col("n_missing_field") == 0)
        & (F.col("n_bad_ts") == 0),
    )


def validate_files(files: DataFrame) -> DataFrame:
    """One verdict row per file: n_rows, n_missing_field, n_bad_ts and accepted.

    A file is accepted as a whole or not at all: valid UTF-8, at least one data record, no
    record missing a required field and no timestamp text that breaks the strict format.
    """
    return with_verdicts(spread_files(files.select("file_id", "body"))).select(
        "file_id", "n_rows", "n_missing_field", "n_bad_ts", "accepted"
    )


def rejected_records(files: DataFrame) -> DataFrame:
    """Every record that makes its file fail, with reason 'missing_field' or 'bad_ts'."""
    records = explode_records(with_records(spread_files(files.select("file_id", "body"))), ["file_id"])
    found = records.withColumn("reason", record_fault(F.struct(*[F.col(n) for n in REQUIRED_FIELDS])))
    return found.where(F.col("reason").isNotNull()).select("file_id", "record_no", "reason", F.col("event_ts").alias("raw_event_ts"))


def require_valid(verdicts: DataFrame) -> None:
    """Raise ValueError naming the rejected files, when any verdict row is not accepted."""
    rejected = verdicts.where(~F.col("accepted")).select("file_id").limit(20).collect()
    if rejected:
        ids = ", ".join(str(r.file_id) for r in rejected)
        raise ValueError(f"Batch rejected; files not accepted include: {ids}")
