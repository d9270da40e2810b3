"""Delivered CSV files on storage, as rows the ingest job takes.

The ingest job works on a DataFrame of delivered files (file_id, file_name, target, run_id,
arrived_at, body), such as a table of deliveries. This source builds that DataFrame from CSV
files in a folder, so a batch that arrives as files can be ingested directly:

    files = delivered_files(spark, "s3a://landing/events/2026-03-30/", target="prod", run_id=run)
    ingest_files(spark, files, tables)

Files are read by Spark's binary file source, one row per file, on executors. That source leaves
out empty files; they are found in the folder's listing.
"""

from __future__ import annotations

import fnmatch

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.functions.timestamps import utc_wall_clock
from eventstrata.sinks.raw_zone import arrow_filesystem


def empty_files(spark: SparkSession, path: str, name_glob: str) -> DataFrame:
    """The zero-byte files under ``path``, as rows of the binary file source."""
    filesystem, base = arrow_filesystem(path)
    root = path.rstrip("/").removesuffix(base) if "://" in path else "file:"
    rows = [
        (f"{root}{f.path}", f.mtime, bytearray())
        for f in filesystem.get_file_info(fs.FileSelector(base, recursive=True))
        if f.is_file and f.size == 0 and fnmatch.fnmatchcase(f.base_name, name_glob) and f.base_name[0] not in "._"
    ]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, content binary")


def delivered_files(
    spark: SparkSession,
    path: str,
    target: str = "prod",
    run_id: str | None = None,
    name_glob: str = "*.csv",
) -> DataFrame:
    """One row per file matching ``name_glob`` under ``path`` (searched recursively).

    file_id is a 64-bit hash of the full path, so it is the same however often the files are
    read; arrived_at is the file's modification time as a zone-less UTC wall clock; target and
    run_id are the given values (a null run_id is loaded as 'unknown'). Zero-byte files are
    delivered too. Names that start with '_' or '.' are uploads in progress and markers, which
    are not.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", name_glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "modificationTime", "content")
        .unionByName(empty_files(spark, path, name_glob))
    )
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_name"),
        F.lit(target).cast("string").alias("target"),
        F.lit(run_id).cast("string").alias("run_id"),
        utc_wall_clock(F.col("modificationTime")).alias("arrived_at"),
        F.col("content").alias("body"),
    )
