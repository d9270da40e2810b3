"""Read archived raw files back as records, selected by key prefix and load-date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.sinks.filesystem import HadoopFiles
from eventstrata.sources.csv_records import explode_records, with_records


def read_landed_records(spark: SparkSession, root: str, prefix: str, first_day: str, last_day: str) -> DataFrame:
    """Records of every ``.csv`` object under ``{prefix}/load_date=D`` for D in the range.

    Only the folders of the requested dates are listed, so the read never scans other days
    of the raw zone. Records are identified by raw_object_key and record_no; a body that is
    not valid UTF-8, or a zero-byte object, gives no records.
    """
    base = f"{root.rstrip('/')}/{prefix.strip('/')}"
    files = HadoopFiles(spark)
    start, end = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    folders = []
    day = start
    while day <= end:
        folder = f"{base}/load_date={day.isoformat()}"
        if files.exists(folder):
            folders.append(folder)
        day += dt.timedelta(days=1)
    if not folders:
        return spark.createDataFrame(
            [],
            "raw_object_key STRING, record_no BIGINT, event_id STRING, event_type STRING, "
            "event_ts STRING, payload STRING",
        )
    raw = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folders)
    path = F.regexp_replace(F.col("path"), r"^file:(//)?", "")
    marker = "/" + prefix.strip("/") + "/load_date="
    key = F.concat(F.lit(prefix.strip("/") + "/load_date="), F.substring_index(path, marker, -1))
    bodies = raw.select(key.alias("raw_object_key"), F.col("content").alias("body"))
    return explode_records(with_records(bodies), ["raw_object_key"])
