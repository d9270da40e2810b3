"""Pack documents into training sequences of at most ``capacity`` words, best fit first.

Documents are dealt into shards of about ``SHARD_BYTES`` of text and each shard is packed on its
own. A longer document is cut into full sequences and a remainder. Remainders, longest first, go
to the sequence with the least room that still fits and has no conflict: it may not hold a near
copy of the same text already (linked by 5-word shingles that are four fifths alike, or by equal
lower-cased words), nor ``per_source`` documents of the same source. When every open sequence conflicts, a new one begins.

All rows appear: a document without words takes no room but has its place. The pieces of a
document joined in order give its exact text; a null text stays null. Rows that repeat a doc_id
are packed one by one. Null sources count as one source.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.llm.columns import pick, position
from eventstrata.llm.near_duplicates import near_duplicate_components
from eventstrata.llm.row_keys import keyed
from eventstrata.llm.sets import NO_ID
from eventstrata.llm.words import BASE, blocks, mix, powers

CAPACITY = 2048
PER_SOURCE = 3
SHARD_BYTES = 16_000_000

PIECES = "sequence_id string, position int, doc_id long, piece int, n_words int, source string, text string"


class Sequences:
    """Open sequences ordered by the room they have left.

    Each carries a bitmap of the texts it holds and, per allowed repetition, one of its sources.
    """

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.by_room: list[tuple[int, int]] = []
        self.copies: list[int] = []
        self.sources: list[list[int]] = []

    def place(self, size: int, source: int, copy: int) -> int:
        """Put a piece into the tightest compatible sequence; ``source`` and ``copy`` are bits."""
        at = bisect_left(self.by_room, (size, -1))
        while at < len(self.by_room):
            room, found = self.by_room[at]
            if not (self.copies[found] & copy or self.sources[found][-1] & source):
                del self.by_room[at]
                break
            at += 1
        else:
            room, found = self.capacity, len(self.copies)
            self.copies.append(0)
            self.sources.append([0] * self.per_source)
        insort(self.by_room, (room - size, found))
        self.copies[found] |= copy
        for level, held in enumerate(self.sources[found]):
            if not held & source:
                self.sources[found][level] = held | source
                break
        return found


def text_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each text's words in order."""
    size = np.diff(offsets)
    out = np.zeros(len(size), np.uint64)
    full = np.flatnonzero(size)
    if len(full):
        with np.errstate(over="ignore"):
            place = np.arange(len(hashes)) - np.repeat(offsets[:-1], size)
            out[full] = mix(np.add.reduceat(hashes * powers(int(size.max()), BASE)[place], offsets[full]))
    return out


def cut_documents(texts: pa.Array, capacity: int) -> tuple[list[tuple[int, int, int, str | None]], np.ndarray]:
    """Pieces (row, piece, words, text) of all texts, and each text's key."""
    missing = texts.is_null().to_numpy(zero_copy_only=False)
    out, keys = [], []
    for block in blocks(texts):
        keys.append(text_keys(block.hashes, block.offsets))
        for i in range(block.n_texts):
            row, first, last = block.first + i, int(block.offsets[i]), int(block.offsets[i + 1])
            words = last - first
            edges = [int(block.cuts[i]), *block.starts[first + capacity : last : capacity].tolist(), int(block.cuts[i + 1])]
            for k, (start, end) in enumerate(zip(edges, edges[1:])):
                text = None if missing[row] else block.data[start:end].tobytes().decode("utf-8")
                out.append((row, k, min(capacity, words - k * capacity), text))
    return out, np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def pack_shard(shard: pa.Table, capacity: int, per_source: int) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending"), ("source", "ascending")])
    pieces, keys = cut_documents(shard["text"].combine_chunks(), capacity)
    if "component" in shard.column_names:
        keys = shard["component"].to_numpy()
    sources = shard["source"].to_pylist()
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(sources))}
    distinct, which, count = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = np.cumsum(count > 1) - 1
    open_, where = Sequences(capacity, per_source), np.zeros(len(pieces), np.int64)
    order = sorted(range(len(pieces)), key=lambda i: -pieces[i][2])
    for i in order:
        row, _, words, _ = pieces[i]
        copy = 1 << int(repeated[which[row]]) if count[which[row]] > 1 and words else 0
        where[i] = open_.place(words, source_bit[sources[row]], copy)
    by = np.argsort(where, kind="stable")
    begin = np.searchsorted(where[by], where[by])
    name = shard["shard"][0].as_py()
    chosen = [pieces[i] for i in by]
    return pa.table(
        {
            "sequence_id": pa.array([f"{name}-{w}" for w in where[by]], pa.string()),
            "position": pa.array((np.arange(len(by)) - begin).astype(np.int32)),
            "doc_id": shard["doc_id"].combine_chunks().take(pa.array([p[0] for p in chosen], pa.int64())).cast(pa.int64()),
            "piece": pa.array([p[1] for p in chosen], pa.int32()),
            "n_words": pa.array([p[2] for p in chosen], pa.int32()),
            "source": pa.array([sources[p[0]] for p in chosen], pa.string()),
            "text": pa.array([p[3] for p in chosen], pa.string()),
        }
    )


def with_components(documents: DataFrame) -> DataFrame:
    """doc_id, source, text and ``component``, a number that near copies share."""
    doc_id, source, text = (F.col(f"_{position(documents, name)}").alias(name) for name in ("doc_id", "source", "text"))
    rows = keyed(documents).select("key", doc_id, source, text)
    found = near_duplicate_components(rows.select(F.col("key").alias("doc_id"), "text"))
    linked = found.where("NOT doc_id <=> component_id").select(F.col("doc_id").alias("copy"), F.coalesce("component_id", F.lit(NO_ID)).alias("first")).distinct()
    return rows.join(linked, F.col("key") == F.col("copy"), "left").select("doc_id", "source", "text", F.coalesce("first", "key").alias("component"))


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE, near_copies: bool = True) -> DataFrame:
    """One row per piece: sequence_id, position in it, doc_id, piece, n_words, source, text.

    Without ``near_copies``, for documents that have none, only equal texts are kept apart.
    """
    picked = pick(documents, "doc_id", "source", "text")
    size = picked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = with_components(documents) if near_copies else picked
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // SHARD_BYTES + 1)))
    return dealt.groupBy("shard").applyInArrow(lambda shard: pack_shard(shard, capacity, per_source), PIECES)
