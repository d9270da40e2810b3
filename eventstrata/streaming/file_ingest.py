"""Ingest delivered files continuously, with the batch ingest's landing, validation and lineage.

Each micro-batch of new file rows goes through the same restartable ingest as a batch run.
foreachBatch may replay a micro-batch after a failure; the raw zone keeps one copy per key
and the bronze chunk ledgers skip files already committed, so a replay neither repeats nor
skips a file. The stream's checkpoint records which source files were consumed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from eventstrata.plans.ingest import IngestTables, ingest_files


def table_stream(spark: SparkSession, tables_dir: str, table: str, schema, max_files: int | None = None) -> DataFrame:
    """The parquet table ``{tables_dir}/{table}.parquet``, a single file or a folder of files, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # a stream takes a folder or a pattern, and this pattern matches the table in either form
    return reader.parquet(f"{tables_dir.rstrip('/')}/{table}.parque[t]")


def start_file_ingest(stream: DataFrame, tables: IngestTables, checkpoint: str, available_now: bool = True):
    """Start the ingest stream; returns the StreamingQuery."""
    spark = stream.sparkSession

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        work = replace(tables, work_dir=f"{tables.work_dir}/batch-{batch_id}")
        ingest_files(spark, batch, work)

    writer = stream.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
