"""Building blocks of exact set-similarity joins: rarity, prefixes, packed postings, verification.

Two sets match when ``den * |a & b| >= num * |a | b|``. Whatever order tokens are put in, as long
as it is the same for all sets, matching sets share a token among the first
``size - ceil(num * size / den) + 1`` of each. Rare tokens come first, so that few sets meet.

Rarity is counted over all texts in a table of 2^20 counters that tokens share by hash. Its size
is fixed, and a shared counter only makes a token look more frequent than it is, never unmatched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstrata.llm.words import BASE, mix

COUNTER_BITS = 20
FAN_IN = 128
SLOT_BITS = 24
NO_ID = -(1 << 63)


def pack(*columns: np.ndarray) -> bytes:
    """Equally long columns as one compressed value; a column may have several numbers a row."""
    body = b"".join(np.ascontiguousarray(c).tobytes() for c in columns)
    return np.array([len(columns[0]), len(body)], "<i8").tobytes() + pa.compress(body, "zstd", asbytes=True)


def unpack(value: bytes, kinds: tuple[str, ...]) -> list[np.ndarray]:
    n, size = np.frombuffer(value, "<i8", 2).tolist()
    body = pa.decompress(value[16:], size, "zstd", asbytes=True) if n else b""
    out, at = [], 0
    for kind in kinds:
        width = np.dtype(kind).shape
        flat = np.frombuffer(body, np.dtype(kind).base, n * (width[0] if width else 1), at)
        out.append(flat.reshape(n, *width))
        at += flat.nbytes
    return out


def unpack_all(values: list[bytes], kinds: tuple[str, ...]) -> list[np.ndarray]:
    parts = [unpack(v, kinds) for v in values]
    return [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, k) for i, k in enumerate(kinds)]


def token_counts(texts: DataFrame, tokens_of: Callable[[pa.Array], Iterator[np.ndarray]]) -> np.ndarray:
    """How often the tokens of each counter occur in the column ``text``; 8 MB on the driver.

    Every task sends one array; arrays are added up 128 at a time in three steps, which is
    enough for two million tasks.
    """

    def count(batches):
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for tokens in tokens_of(batch.column("text")):
                total += np.bincount((tokens >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([pack(total)], pa.binary())], names=["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum((unpack(v, ("<i8",))[0] for v in table["counts"].to_pylist()), np.zeros(1 << COUNTER_BITS, np.int64))
        return pa.table({"part": pa.array([table["part"][0].as_py() // FAN_IN]), "counts": pa.array([pack(total)], pa.binary())})

    sums = texts.mapInArrow(count, "part long, counts binary")
    for _ in range(3):
        sums = sums.groupBy(F.expr(f"part DIV {FAN_IN}")).applyInArrow(add, "part long, counts binary")
    return sum((unpack(r.counts, ("<i8",))[0] for r in sums.collect()), np.zeros(1 << COUNTER_BITS, np.int64))


def rarity_levels(counts: np.ndarray) -> np.ndarray:
    """Counters as levels 0 (rarest) to 255, four to each doubling."""
    return np.minimum(np.round(4 * np.log2(np.maximum(counts, 1))), 255).astype(np.uint8)


def ordered_sets(tokens: np.ndarray, owner: np.ndarray, n: int, levels: np.ndarray, order: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens of each owner (0 to n - 1), rarest first, and each one's owner and place.

    ``order`` picks one of many total orders; they differ among tokens of equal rarity.
    """
    bits = max(int(n).bit_length(), 1)
    with np.errstate(over="ignore"):
        shuffled = mix(tokens + np.uint64((order * BASE) & (1 << 64) - 1)) if order else tokens * np.uint64(BASE)
    rank = levels[(tokens >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64)
    key = owner.astype(np.uint64) << np.uint64(64 - bits) | rank << np.uint64(56 - bits) | shuffled >> np.uint64(8 + bits)
    by = np.argsort(key)
    tokens, owner = tokens[by], owner[by]
    new = np.ones(len(by), np.bool_)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    tokens, owner = tokens[new], owner[new]
    size = np.bincount(owner, minlength=n)
    return tokens, owner, np.arange(len(owner)) - (np.cumsum(size) - size)[owner]


def prefix_lengths(size: np.ndarray, num: int, den: int) -> np.ndarray:
    return size - -(-num * size // den) + 1


def slots(ids: np.ndarray, parts: np.ndarray | int = 0) -> np.ndarray:
    """A number from 1 to 2^24 for each item."""
    with np.errstate(over="ignore"):
        return (mix(ids.astype(np.uint64) * np.uint64(BASE) + np.asarray(parts).astype(np.uint64)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) + 1


def slot_bitmap(items: DataFrame, slot: str | Column) -> np.ndarray:
    """Which slots occur: a bitmap of 2 MB whatever the number of items.

    It tells which items may be left out of a later step; a slot that several items share only
    lets more of them through.
    """
    found = items.select(F.explode(slot).alias("slot") if isinstance(slot, Column) else F.col(slot).alias("slot"))
    parts = found.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros((1 << SLOT_BITS) + 1, np.bool_)
    for row in parts.collect():
        at = (row.part - 1) * 32768 + 1
        bits[at : at + 32768] = np.unpackbits(np.frombuffer(bytes(row.bits), np.uint8), bitorder="little").astype(np.bool_)
    return bits


def verified(pairs: DataFrame, sets: DataFrame, keys: list[str], num: int, den: int) -> DataFrame:
    """The pairs (``k``, ``other_k`` for each key k) whose sets match, by their exact overlap."""
    mine = sets.select(*keys, F.col("tokens").alias("mine"))
    others = sets.select(*[F.col(k).alias(f"other_{k}") for k in keys], F.col("tokens").alias("others"))
    both = pairs.join(mine, keys).join(others, [f"other_{k}" for k in keys])
    both = both.withColumn("shared", F.size(F.array_intersect("mine", "others")))
    union = F.size("mine") + F.size("others") - F.col("shared")
    return both.where(F.lit(den) * F.col("shared") >= F.lit(num) * union).select(*pairs.columns)
