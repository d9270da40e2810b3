"""Remove lines that nearly repeat an earlier line of any document.

A line is the set of its lower-cased words. It goes when an earlier line (smaller doc_id, or the
same document and further up) has a Jaccard similarity of at least 4/5 to it, whether or not that
earlier line stays. Lines without a word always stay. The join is exact: rarity-ordered prefixes
bring lines together, filters on length, position and a signature of 64 or 128 bits drop most pairs, and the
exact overlap decides.

Lines with equal words are found by their hashes, and only the first of them is compared with
others. Lines that share a word of their prefixes meet in order of size, each with up to ``STEPS``
others, and a line's ``CLOSEST`` candidates are compared exactly. Lines for which that leaves the
answer open meet all others in a second step, which reads only lines with the words in question.

Matching lines of two or more words share at least two words of prefixes that are one word longer.
So lines meet by pairs of words where the first one is found more than ``HOT`` times, and always in
the second step: a word that a fixed share of all lines contains is dealt over many groups.

Rows with equal doc_id and text count as one document. Null ids come before all others, and rows
that share an id are ordered by a hash of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.llm.columns import pick, position
from eventstrata.llm.row_keys import keyed
from eventstrata.llm.sets import (
    COUNTER_BITS,
    NO_ID,
    ordered_sets,
    pack,
    prefix_lengths,
    rarity_levels,
    slot_bitmap,
    slots,
    token_counts,
    unpack_all,
    verified,
)
from eventstrata.llm.words import BASE, Block, blocks, line_spans, mix

NUM, DEN = 4, 5
STEPS = 5000
CLOSEST = 16
HOT = 100_000
WORDS_PER_BUCKET = 1_000_000
POSTINGS_AT_ONCE = 300_000
LONG_LINE = 80
#: word or pair of words, first word, doc, line, size, place, signatures, key
POSTING = ("<u4", "<u4", "<i8", "<i4", "<i4", "<i4", "<u8", "<u8", "<u4")
LOW = np.uint64(0xFFFFFFFF)


def words_of(texts: pa.Array) -> Iterator[np.ndarray]:
    for block in blocks(texts):
        yield block.hashes


def worded_lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and number of every line with a word, and the line of every word."""
    starts, ends, texts = line_spans(block)
    n = np.searchsorted(block.starts, ends) - np.searchsorted(block.starts, starts)
    first = np.searchsorted(texts, np.arange(block.n_texts))
    number = np.arange(len(texts)) - first[texts]
    keep = n > 0
    return texts[keep], number[keep], np.repeat(np.arange(keep.sum()), n[keep])


def earlier(doc: np.ndarray, line: np.ndarray, other_doc: np.ndarray, other_line: np.ndarray) -> np.ndarray:
    return (other_doc < doc) | (other_doc == doc) & (other_line < line)


def repeats(key: np.ndarray, doc: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which lines have the key of an earlier one, and which of those stand at another place."""
    by = np.argsort(key)
    same = key[by[1:]] == key[by[:-1]]
    rows = by[np.append(False, same) | np.append(same, False)] if len(by) else by
    rows = rows[np.lexsort((line[rows], doc[rows], key[rows]))]
    new = np.ones(len(rows), np.bool_)
    new[1:] = key[rows[1:]] != key[rows[:-1]]
    first, rows = rows[new][np.cumsum(new) - 1][~new], rows[~new]
    again, elsewhere = np.zeros(len(key), np.bool_), np.zeros(len(key), np.bool_)
    again[rows] = True
    elsewhere[rows] = (doc[rows] != doc[first]) | (line[rows] != line[first])
    return again, elsewhere


def meeting_keys(tokens: np.ndarray, place: np.ndarray, reach: np.ndarray, near: np.ndarray, paired: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix words by which lines meet, as positions in ``tokens``, and the key of each meeting.

    ``reach`` is the length of each word's prefix. A ``paired`` word goes with every later word of
    the prefix that is one longer; where there is none, the line has no other word.
    """
    alone, lead = np.flatnonzero(near & ~paired), np.flatnonzero(near & paired)
    n = (reach - place)[lead]
    follower = np.repeat(lead + 1 - (np.cumsum(n) - n), n) + np.arange(n.sum())
    lead = np.repeat(lead, n)
    with np.errstate(over="ignore"):
        pairs = mix(tokens[lead] * np.uint64(BASE) + tokens[follower])
    return np.concatenate([alone, lead]), np.concatenate([tokens[alone], pairs])


def posted(parts: list[tuple[np.ndarray, ...]], lines: list[tuple[np.ndarray, ...]], buckets: int) -> pa.RecordBatch:
    """Postings of some lines by bucket; the repeated ones among these lines stand in ``copies``."""
    doc, line, key = (np.concatenate([x[i] for x in lines]) for i in range(3))
    again, elsewhere = repeats(key, doc, line)
    columns = [np.concatenate([p[i] for p in parts]) for i in range(7)]
    word, lead, item, *rest = (c[~again[columns[2]]] for c in columns)
    short_key = (key >> np.uint64(32)).astype("<u4")
    bucket = (word >> np.uint64(32)).astype(np.int64) % buckets
    by = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.append(True, np.diff(bucket[by]) != 0)) if len(by) else by
    copies = pack(doc[elsewhere].astype("<i8"), line[elsewhere].astype("<i4"))
    rows = [] if len(by) or not elsewhere.any() else [(0, pack(*(np.zeros(0, k) for k in POSTING)), copies)]
    for begin, end in zip(cuts, np.append(cuts[1:], len(by))):
        i = by[begin:end]
        own = item[i]
        packed = (word[i].astype("<u4"), lead[i].astype("<u4"), doc[own].astype("<i8"), line[own].astype("<i4"), *(r[i].astype(k) for r, k in zip(rest, POSTING[4:8])), short_key[own])
        rows.append((int(bucket[i[0]]), pack(*packed), copies))
        copies = None
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())], names=["bucket", "postings", "copies"])


def line_postings(texts: DataFrame, levels, buckets: int, hot: int, words) -> DataFrame:
    """Per group of texts and bucket: the lines that meet others there; repeated lines.

    With ``words``, only for the words in that bitmap.
    """
    hot_level = rarity_levels(np.array([hot]))[0]

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy(zero_copy_only=False)
            parts, lines, count, waiting = [], [], 0, 0
            for block in blocks(batch.column("text")):
                text, number, owner = worded_lines(block)
                hashes = block.hashes
                if words is not None:
                    asked = np.bincount(owner, words.value[slots(hashes & LOW)], len(text)) > 0
                    hashes, owner = hashes[asked[owner]], (np.cumsum(asked) - 1)[owner[asked[owner]]]
                    text, number = text[asked], number[asked]
                if not len(text):
                    continue
                tokens, owner, place = ordered_sets(hashes, owner, len(text), levels.value)
                size = np.bincount(owner)
                begin = np.cumsum(size) - size
                with np.errstate(over="ignore"):
                    spread = tokens * np.uint64(BASE)
                    key = mix(np.add.reduceat(mix(spread), begin))
                bit, half = np.uint64(1) << (spread >> np.uint64(58)), (spread >> np.uint64(57) & np.uint64(1)).astype(np.bool_)
                # long lines have 128 bits of signature, the others leave the second half empty
                half &= (size > LONG_LINE)[owner]
                signature = [np.bitwise_xor.reduceat(np.where(h, bit, np.uint64(0)), begin) for h in (~half, half)]
                reach = prefix_lengths(size, NUM, DEN)[owner]
                near = place < reach
                if words is None:
                    paired = levels.value[(tokens >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)] >= hot_level
                    paired &= (size > 1)[owner]
                else:  # lines of one word are settled by then
                    near &= words.value[slots(tokens & LOW)] & (size > 1)[owner]
                    paired = near
                lead, meeting = meeting_keys(tokens, place, reach, near, paired)
                own = owner[lead]
                parts.append((meeting, tokens[lead] & LOW, own + count, size[own], place[lead], signature[0][own], signature[1][own]))
                lines.append((ids[block.first + text], number, key))
                count, waiting = count + len(text), waiting + len(lead)
                if waiting >= POSTINGS_AT_ONCE:
                    yield posted(parts, lines, buckets)
                    parts, lines, count, waiting = [], [], 0, 0
            if lines:
                yield posted(parts, lines, buckets)

    return texts.mapInArrow(post, "bucket int, postings binary, copies binary")


def closest(pairs: np.ndarray) -> np.ndarray:
    """The ``CLOSEST`` candidates of each later line, from rows (later, before, apart)."""
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 2], pairs[:, 0]))]
    new = np.append(True, pairs[1:, 0] != pairs[:-1, 0])
    place = np.arange(len(pairs)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return pairs[place < CLOSEST]


def close_pairs(postings: list[np.ndarray], steps: int, asked: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates among lines that meet, repeated lines, and open lines with the word in question.

    Lines that meet are compared in order of size, each with at most ``steps`` shorter ones, and a
    later line keeps its closest candidates (doc, line, other_doc, other_line, apart). Lines that
    may have more are open. With ``asked``, the lines in that bitmap meet all others and keep
    every candidate.
    """
    word, _, doc, line, size, _, one, two, key = postings
    with np.errstate(over="ignore"):
        same = one + np.uint64(BASE) * mix(two + np.uint64(BASE) * (key.astype(np.uint64) << np.uint64(32) | size.astype(np.uint64)))
        again, elsewhere = repeats(mix(same) + np.uint64(BASE) * word.astype(np.uint64), doc, line)
    equal = np.unique(np.stack([doc[elsewhere], line[elsewhere]], 1).astype(np.int64), axis=0)
    left = np.flatnonzero(~again)
    by = left[np.argsort(word[left].astype(np.uint64) << np.uint64(32) | size[left].astype(np.uint64))]
    shared = np.zeros(len(by), np.bool_)
    shared[1:] = word[by[1:]] == word[by[:-1]]
    shared[:-1] |= shared[1:]
    word, lead, doc, line, size, place, one, two, _ = (c[by[shared]] for c in postings)
    size, place = size.astype(np.int64), place.astype(np.int64)
    more, held = np.zeros(len(word), np.bool_), [np.zeros((0, 3), np.int64)]
    for side in (-1,) if asked is None else (-1, 1):
        y, step = np.arange(len(word)) if asked is None else np.flatnonzero(asked[slots(doc, line)]), 0
        while len(y):
            step += 1
            y = y[(y + side * step >= 0) & (y + side * step < len(word))]
            x = y + side * step
            near = (word[x] == word[y]) & (DEN * np.minimum(size[x], size[y]) >= NUM * np.maximum(size[x], size[y]))
            x, y = x[near], y[near]
            if asked is None and step > steps:
                more |= np.isin(word, word[y])
                break
            both = size[x] + size[y]
            need = -(-NUM * both // (NUM + DEN))
            good = np.minimum(size[x] - place[x], size[y] - place[y]) >= need
            a, b, both, need = x[good], y[good], both[good], need[good]
            folded = (np.minimum(size[a], size[b]) <= LONG_LINE) & (np.maximum(size[a], size[b]) > LONG_LINE)
            apart = np.where(folded, np.bitwise_count(one[a] ^ two[a] ^ one[b] ^ two[b]), np.bitwise_count(one[a] ^ one[b]) + np.bitwise_count(two[a] ^ two[b])).astype(np.int64)
            b_later = earlier(doc[b], line[b], doc[a], line[a])
            good = (both - apart >= 2 * need) & ((doc[a] != doc[b]) | (line[a] != line[b]))
            if asked is not None:
                good &= b_later
            a, b, apart, b_later = a[good], b[good], apart[good], b_later[good]
            held.append(np.stack([np.where(b_later, b, a), np.where(b_later, a, b), apart], 1))
            if asked is None and sum(map(len, held)) > 2_000_000:
                held = [closest(np.concatenate(held))]
    pairs = np.concatenate(held)
    if asked is None:
        more |= np.bincount(pairs[:, 0], minlength=len(word)) >= CLOSEST
        pairs = closest(pairs)
    places = np.stack([doc, line], 1).astype(np.int64)
    rows = np.concatenate([places[pairs[:, 0]], places[pairs[:, 1]], pairs[:, 2:]], 1)
    return np.unique(rows, axis=0), equal, np.unique(np.column_stack([places[more], lead[more]]), axis=0)


FOUND = "kind string, doc long, line int, other_doc long, other_line int, apart long, slots array<long>"


def candidates(postings: DataFrame, asked, steps: int) -> DataFrame:
    """Rows of three kinds: candidate ``pair``, ``open`` line, and ``copy`` of an earlier line.

    The second slot of an open line is that of the word whose lines it has not all met.
    """

    def find(table: pa.Table) -> pa.Table:
        pairs, equal, left = close_pairs(unpack_all(table["postings"].to_pylist(), POSTING), steps, asked and asked.value)
        again = np.stack(unpack_all([c for c in table["copies"].to_pylist() if c], ("<i8", "<i4")), 1).astype(np.int64)
        alone = np.concatenate([left[:, :2], equal, again])
        rows = np.concatenate([pairs, np.append(np.tile(alone, 2), np.zeros((len(alone), 1), np.int64), axis=1)])
        both = np.stack([slots(rows[:, 0], rows[:, 1]), slots(rows[:, 2], rows[:, 3])], 1)
        both[len(pairs) : len(pairs) + len(left), 1] = slots(left[:, 2])
        return pa.table(
            {
                "kind": pa.array(np.repeat(["pair", "open", "copy"], [len(pairs), len(left), len(equal) + len(again)]), pa.string()),
                "doc": rows[:, 0],
                "line": pa.array(rows[:, 1].astype(np.int32)),
                "other_doc": rows[:, 2],
                "other_line": pa.array(rows[:, 3].astype(np.int32)),
                "apart": rows[:, 4],
                "slots": pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * 2), pa.array(both.reshape(-1))),
            }
        )

    return postings.groupBy("bucket").applyInArrow(find, FOUND)


def line_sets(texts: DataFrame, wanted) -> DataFrame:
    """The word sets of the lines whose slots are in the bitmap ``wanted``: doc, line, tokens."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.zeros(1 << 20, np.uint8)
        for batch in batches:
            ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                text, number, owner = worded_lines(block)
                doc = ids[block.first + text]
                keep = wanted.value[slots(doc, number)]
                if not keep.any():
                    continue
                chosen = keep[owner]
                tokens, owner, _ = ordered_sets(block.hashes[chosen], (np.cumsum(keep) - 1)[owner[chosen]], int(keep.sum()), flat)
                sizes = np.bincount(owner, minlength=int(keep.sum()))
                offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(doc[keep]), pa.array(number[keep].astype(np.int32)), pa.ListArray.from_arrays(offsets, pa.array(tokens.view(np.int64)))], names=["doc", "line", "tokens"])

    return texts.mapInArrow(emit, "doc long, line int, tokens array<long>")


def repeated_lines(documents: DataFrame, steps: int = STEPS, hot: int = HOT) -> DataFrame:
    """The lines to remove, each once: doc (NO_ID for a null doc_id) and line (from 0).

    Lines are told apart by doc_id and number, so each doc_id should have one text.
    """
    share = documents.sparkSession.sparkContext.broadcast
    texts = pick(documents, "doc_id", "text")
    counts = token_counts(texts, words_of)
    levels, buckets = share(rarity_levels(counts)), max(16, int(counts.sum()) // WORDS_PER_BUCKET)
    keys = ["doc", "line"]

    def search(asked=None, words=None) -> tuple[DataFrame, DataFrame]:
        """Lines to remove, and open lines."""
        found = candidates(line_postings(texts, levels, buckets, hot, words), asked, steps).checkpoint()
        gone = found.where("kind = 'copy'").select(*keys).distinct()
        pairs = found.where("kind = 'pair'").join(gone, keys, "left_anti").drop("kind").checkpoint()
        sets = line_sets(texts, share(slot_bitmap(pairs, F.col("slots")))).checkpoint()
        # most lines are settled by their closest candidate
        best = pairs.groupBy(*keys).agg(F.min(F.struct("apart", "other_doc", "other_line")).alias("best"))
        gone = gone.union(verified(best.select(*keys, "best.other_doc", "best.other_line"), sets, keys, NUM, DEN).select(*keys)).checkpoint()
        rest = pairs.join(gone, keys, "left_anti").select(*keys, "other_doc", "other_line").distinct()
        return gone.union(verified(rest, sets, keys, NUM, DEN).select(*keys)).distinct().checkpoint(), found.where("kind = 'open'")

    removed, left = search()
    left = left.join(removed, keys, "left_anti")
    lines, words = (slot_bitmap(left.select(F.slice("slots", k, 1).alias("slots")), F.col("slots")) for k in (1, 2))
    return removed.union(search(share(lines), share(words))[0]).distinct() if lines.any() else removed


def remove_repeated_lines(documents: DataFrame, steps: int = STEPS) -> DataFrame:
    """The documents without repeated lines, with all their columns; ``n_chars`` follows the text.

    A document that had words and loses all of them goes; one without words stays as it is.
    """
    plain, text = keyed(documents), f"_{position(documents, 'text')}"
    texts = plain.select(F.col("key").alias("doc_id"), F.col(text).alias("text"))
    gone = repeated_lines(texts, steps).groupBy("doc").agg(F.collect_set("line").alias("gone"))
    joined = plain.join(gone, F.col("key") == F.col("doc"), "left")
    kept = F.array_join(F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains("gone", i)), "\n")
    out = joined.withColumn(text, F.when(F.col("gone").isNull(), F.col(text)).otherwise(kept))
    out = out.where(F.col("gone").isNull() | F.col(text).rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in documents.columns:
        n_chars = f"_{position(documents, 'n_chars')}"
        out = out.withColumn(n_chars, F.when(F.col("gone").isNull(), F.col(n_chars)).otherwise(F.length(text).cast(plain.schema[n_chars].dataType)))
    return out.select(*plain.drop("key").columns).toDF(*documents.columns)
