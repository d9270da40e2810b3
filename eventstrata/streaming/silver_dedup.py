"""Keep the silver table current while bronze batches arrive as a stream.

Every micro-batch is merged into the stored silver table (latest version wins per
event_id) and committed as a small folder of changed rows. Merging is idempotent, so a micro-batch
replayed after a failure leaves silver unchanged; the checkpoint and the stored table carry
all state across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventstrata.plans.upkeep import merge_silver
from eventstrata.schemas import BRONZE_COLUMNS
from eventstrata.sinks.tables import VersionedTable


def start_silver_dedup(bronze_stream: DataFrame, silver: VersionedTable, checkpoint: str, available_now: bool = True):
    """Start the silver upkeep stream; returns the StreamingQuery."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_silver(silver, batch.select(*BRONZE_COLUMNS))

    writer = bronze_stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
