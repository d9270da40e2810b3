"""Number documents so that rows with one doc_id, or none, stay apart when their texts differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.llm.columns import numbered, position
from eventstrata.llm.sets import NO_ID
from eventstrata.operators.sequence import number_rows


def repeats(rows: DataFrame, key: str) -> bool:
    return not rows.groupBy(key).count().where("count > 1").isEmpty()


def keyed(documents: DataFrame) -> DataFrame:
    """The rows in numbered columns, with a long ``key`` that equal (doc_id, text) share.

    Keys sort by doc_id, null first, then by a hash of the text. While no doc_id repeats, it is the
    key itself, and the texts need not move.
    """
    plain, text = numbered(documents), f"_{position(documents, 'text')}"
    rows = plain.withColumn("key", F.coalesce(F.col(f"_{position(documents, 'doc_id')}").cast("long"), F.lit(NO_ID)))
    if not repeats(rows, "key"):
        return rows
    rows = rows.withColumn("text_key", F.coalesce(F.md5(text), F.lit("")))
    order = ["key", "text_key"]
    numbers = number_rows(rows.select(*order).distinct(), order, "number")
    return rows.join(numbers, order).select(*plain.columns, F.col("number").alias("key")).checkpoint()
