"""eventstrata: batch and streaming event ingestion into tested medallion tables on Spark.

Delivered CSV batches are archived unparsed in a dated raw zone, validated as a whole,
stamped with lineage and appended to a bronze table. A deduplicated silver table, per-type
gold metrics and data-quality tests are derived from bronze. Every step is a DataFrame job.
"""

__version__ = "0.1.0"
