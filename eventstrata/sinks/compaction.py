"""Compaction: rewrite a bronze table into fewer, larger files without changing any row."""

from __future__ import annotations

import math

from eventstrata.schemas import BRONZE_SCHEMA
from eventstrata.sinks.tables import BronzeTable

# Target size of one compacted file, in bytes.
TARGET_FILE_BYTES = 256 * 1024 * 1024


def compact(table: BronzeTable, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Replace the table's small data files, at once, by about total/target larger ones; returns how many were small.

    Files of at least half the target stay. ``coalesce`` merges whole input partitions without a
    shuffle, so rows are copied once. Loads may go on meanwhile, and the lists of loaded files stay,
    so a restarted ingest loads nothing twice. File names and sizes are all that reaches the driver;
    Spark's binary file source lists the sizes without reading the contents.
    """
    spark, files = table.spark, table.appended().inputFiles()
    if not files:
        return 0
    lengths = spark.read.format("binaryFile").load(files).select("path", "length")
    small = lengths.where(lengths["length"] < target_file_bytes // 2).collect()
    if len(small) < 2:
        return 0
    count = max(1, math.ceil(sum(r.length for r in small) / target_file_bytes))
    rows = spark.read.schema(BRONZE_SCHEMA).parquet(*[r.path for r in small])
    table.replace_files([r.path for r in small], rows.coalesce(count))
    return len(small)
