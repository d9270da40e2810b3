"""Find the rows whose event_id may occur again, without moving the others.

Most events are loaded once. Such a row is its event's best version already, so it needs neither a
shuffle nor a sort. Which ids occur again is counted over their 64-bit hashes and kept in a bitmap
of at most ``WORDS`` rows, whatever the number of events, that every task gets. Events that share a
bit with a repeated one are only taken for repeated, so nothing is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20  #: of 64 bits each

_HASH = "xxhash64(event_id)"
_BIT = "CAST({0} & 63 AS INT)"
_WORD = f"shiftright({{0}}, 6) & {WORDS - 1}L"


def bitmap(hashes: DataFrame) -> DataFrame:
    """The column ``hash`` as a bitmap: rows (word, bits) for the words that have a bit set."""
    bit = F.expr(f"shiftleft(1L, {_BIT.format('hash')})")
    return hashes.groupBy(F.expr(_WORD.format("hash")).alias("word")).agg(F.bit_or(bit).alias("bits"))


def event_bitmap(rows: DataFrame) -> DataFrame:
    """A bitmap of the events of ``rows``."""
    return bitmap(rows.select(F.expr(_HASH).alias("hash")))


def repeated_bitmap(rows: DataFrame) -> DataFrame:
    """A bitmap of the events that have several rows."""
    return bitmap(rows.groupBy(F.expr(_HASH).alias("hash")).count().where("count > 1").select("hash"))


def sift(rows: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose event may be in a bitmap, and those whose event is not."""
    marked = rows.join(F.broadcast(marks), F.expr(_WORD.format(_HASH)) == F.col("word"), "left")
    found = F.expr(f"coalesce(getbit(bits, {_BIT.format(_HASH)}) = 1, false)")
    return marked.where(found).select(*rows.columns), marked.where(~found).select(*rows.columns)
