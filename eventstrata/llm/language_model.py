"""Score texts with a hierarchical Pitman-Yor language model.

Every pair of successive words is a context with a restaurant of its own, whose dishes are the
words that follow it. Its parent is the restaurant of the pair's second word alone, and the parent
of those is one restaurant over all words, whose base gives every known word and one unknown word
the same chance. Words count as customers; how many tables they fill is sampled by Gibbs sweeps,
and the predictive probabilities of the sweeps after ``BURN_IN`` are averaged.

All counts stay distributed. A chunk of documents sends each distinct run of three words once, with
its count, to the bucket of the middle word. There both upper kinds of restaurant are whole, unless
the middle word is so frequent that its followers are dealt over several buckets. Between sweeps,
buckets send what they know of each word, and of contexts dealt that way, to a table of totals, and
get the sums back. Only sums over everything reach the driver. A sweep seats words given the totals
of the one before. Random numbers depend on bucket and sweep alone, so that a repeated task gives
the same result.

Words are lower-cased (A-Z) and compared by a 64-bit hash. Every text ends with an end token; a
null text has nothing else.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.llm.columns import pick
from eventstrata.llm.sets import COUNTER_BITS, NO_ID, pack, token_counts, unpack
from eventstrata.llm.words import BASE, Block, blocks, mix

CHUNK_TOKENS = 2_000_000
TOKENS_PER_BUCKET = 1_000_000
SWEEPS = 4
BURN_IN = 1
STRENGTH = 1.0
END = np.uint64(0x5851F42D4C957F2D)
LAYOUT, SEATING = -2, -1  #: parts of a bucket's own; those from 0 on belong to the table of totals
MAIL = "bucket int, sweep int, part int, data binary, sums array<double>"
CELLS = (("<u8",), ("<u4", "<u4", "<u4", "<u4"))


def held_out(doc_id: int | None) -> bool:
    """Whether a document stays out of training, as one in seven does, by a checksum of its id."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 7 == 2


def sample_tables(customers: np.ndarray, fresh: np.ndarray | float, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers fill when they sit down one after the other.

    ``fresh`` is the weight of a new table. Beyond 32 customers they are seated in groups of a
    32nd of those present, over which the chance of a new table hardly changes.
    """
    tables = (customers > 0).astype(np.float64)
    fresh = np.broadcast_to(fresh, customers.shape)
    who, seated = np.flatnonzero(customers > 1), 1
    while len(who):
        group = max(1, seated // 32)
        chance = fresh[who] / (fresh[who] + seated - discount * tables[who])
        if group == 1:
            tables[who] += rng.random(len(who)) < chance
        else:
            tables[who] += rng.binomial(np.minimum(group, customers[who] - seated).astype(np.int64), chance)
        seated += group
        who = who[customers[who] > seated]
    return tables


def hashed(*columns: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        out = np.zeros(len(columns[0]), np.uint64)
        for column in columns:
            out = mix(out * np.uint64(BASE) + column + np.uint64(1))
        return out


def bundle(*tables: tuple[np.ndarray, ...]) -> bytes:
    """Tables of different lengths as one value."""
    parts = [pack(*t) for t in tables]
    return b"".join(len(p).to_bytes(8, "little") + p for p in parts)


def unbundle(value: bytes, *kinds: tuple[str, ...]) -> list[np.ndarray]:
    out, at = [], 0
    for kind in kinds:
        size = int.from_bytes(value[at : at + 8], "little")
        out += unpack(value[at + 8 : at + 8 + size], kind)
        at += 8 + size
    return out


def runs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every token with the two before it (0 where the text begins), and the tokens of each text."""
    tokens = np.insert(block.hashes, block.offsets[1:], END)
    sizes = np.diff(block.offsets) + 1
    begin = np.cumsum(sizes) - sizes
    middle = np.append(np.uint64(0), tokens[:-1])
    middle[begin] = 0
    first = np.append(np.uint64(0), middle[:-1])
    first[begin] = 0
    return first, middle, tokens, sizes


def middle_words(texts: pa.Array) -> Iterator[np.ndarray]:
    for block in blocks(texts):
        yield runs(block)[1]


def shares(middle: np.ndarray, dealt: np.ndarray) -> np.ndarray:
    """Over how many buckets the followers of each word are dealt."""
    return dealt[(middle >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]


def pack_cells(first: np.ndarray, middle: np.ndarray, word: np.ndarray, count: np.ndarray) -> bytes:
    """Runs of three words with their counts, every distinct word stored once."""
    words, which = np.unique(np.concatenate([first, middle, word]), return_inverse=True)
    return bundle((words,), tuple(c.astype("<u4") for c in (*np.split(which, 3), count)))


def unpack_cells(value: bytes) -> tuple[np.ndarray, ...]:
    words, first, middle, word, count = unbundle(value, *CELLS)
    return words[first], words[middle], words[word], count


class Bucket:
    """The restaurants of one bucket.

    A cell is a word in the restaurant of a pair, and belongs to a ``follower``: the same word in
    the restaurant of the pair's second word, the ``head``. Totals stand in one row of places:
    words, then heads, then pairs. ``place`` and ``keys`` list those that other buckets share.
    """

    KINDS = (("<u4", "<u4", "<u4"), ("<u4", "<u4"), ("<u8", "<u4"), ("<i8",))

    def __init__(self, count, pair, follower, head, word, keys, place, n):
        self.count, self.keys = count.astype(np.float64), keys
        self.pair, self.follower, self.head, self.word, self.place, self.n = (c.astype(np.int64) for c in (pair, follower, head, word, place, n))

    @classmethod
    def merged(cls, values: list[bytes], dealt: np.ndarray) -> tuple[Bucket, list[np.ndarray]]:
        """The bucket with the cells of several chunks, and where each chunk's cells are in it."""
        parts = [unpack_cells(v) for v in values]
        first, middle, word, count = (np.concatenate([p[i] for p in parts]) for i in range(4))
        pair = hashed(first, middle)
        cell = hashed(pair, word)
        by = np.lexsort((cell, pair))
        new = np.append(True, cell[by[1:]] != cell[by[:-1]])
        which = np.empty(len(by), np.int64)
        which[by] = np.cumsum(new) - 1
        count = np.bincount(which, count)
        own = by[new]
        pair, middle, word = pair[own], middle[own], word[own]
        begins = np.append(True, pair[1:] != pair[:-1])
        _, at, follower = np.unique(hashed(middle, word), return_index=True, return_inverse=True)
        heads, head = np.unique(middle[at], return_inverse=True)
        words, word = np.unique(word[at], return_inverse=True)
        n = np.array([len(words), len(heads), begins.sum()])
        # odd keys are words, even ones contexts
        keys = np.concatenate([words | np.uint64(1), hashed(heads) & ~np.uint64(1), pair[begins] & ~np.uint64(1)])
        common = np.concatenate([np.ones(n[0], np.bool_), shares(heads, dealt) > 1, shares(middle[begins], dealt) > 1])
        place = np.flatnonzero(common)
        place = place[np.argsort(keys[place], kind="stable")]
        bucket = cls(count, np.cumsum(begins) - 1, follower, head, word, keys[place], place, n)
        return bucket, np.split(which, np.cumsum([len(p[0]) for p in parts])[:-1])

    def packed(self) -> bytes:
        small = lambda *columns: tuple(c.astype("<u4") for c in columns)
        return bundle(small(self.count, self.pair, self.follower), small(self.head, self.word), (self.keys, *small(self.place)), (self.n,))

    def start(self) -> tuple[np.ndarray, np.ndarray]:
        tables = (self.count > 0).astype(np.float64)
        return tables, (self.customers(tables) > 0).astype(np.float64)

    def customers(self, tables: np.ndarray) -> np.ndarray:
        """Each follower's customers: the tables of its cells."""
        return np.bincount(self.follower, tables, len(self.word))

    def totals(self, seating: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Customers and tables in each place as far as this bucket knows; a word's second total is its tokens."""
        tables, upper = seating
        sums = lambda at, values, kind: np.bincount(at, values, self.n[kind])
        customers = [sums(self.word, upper, 0), sums(self.head, self.customers(tables), 1), sums(self.pair, self.count, 2)]
        tokens = sums(self.word, self.customers(self.count), 0)
        return np.stack([np.concatenate(customers), np.concatenate([tokens, sums(self.head, upper, 1), sums(self.pair, tables, 2)])])

    def complete(self, seating: tuple[np.ndarray, np.ndarray], replies: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The totals over all buckets, and the tables of each word in the restaurant over all words."""
        totals, tables = self.totals(seating), np.zeros(self.n.sum())
        first, second, third = (np.concatenate(c) for c in zip(*(unpack(r, ("<i8",) * 3) for r in replies)))
        totals[0, self.place], totals[1, self.place], tables[self.place] = first, second, third
        return *totals, tables[: self.n[0]]

    def upper_chances(self, seating, totals, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each follower's weight of a new table, and its probability after its head."""
        customers, tables, word_tables = totals
        _, discount, word_discount = discounts(sums)
        words, heads = self.n[0], self.n[0] + self.head
        chance = (customers[:words] - word_discount * word_tables + base_weight(sums)) / (STRENGTH + sums[6])
        fresh = (STRENGTH + discount * tables[heads]) * chance[self.word]
        return fresh, (self.customers(seating[0]) - discount * seating[1] + fresh) / (STRENGTH + customers[heads])

    def fresh_weight(self, chance: np.ndarray, totals, sums: np.ndarray) -> np.ndarray:
        return (STRENGTH + discounts(sums)[0] * totals[1][self.n[:2].sum() + self.pair]) * chance[self.follower]

    def sweep(self, seating, totals, sums: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        fresh, chance = self.upper_chances(seating, totals, sums)
        tables = sample_tables(self.count, self.fresh_weight(chance, totals, sums), discounts(sums)[0], rng)
        return tables, sample_tables(self.customers(tables), fresh, discounts(sums)[1], rng)

    def chance(self, seating, totals, sums: np.ndarray) -> np.ndarray:
        """Every cell's probability of the word given the two before it."""
        fresh = self.fresh_weight(self.upper_chances(seating, totals, sums)[1], totals, sums)
        customers = totals[0][self.n[:2].sum() + self.pair]
        return (self.count - discounts(sums)[0] * seating[0] + fresh) / (STRENGTH + customers)

    def mail(self, name: int, number: int, seating: tuple[np.ndarray, np.ndarray], parts: int, layout: bool = False) -> pa.Table:
        """The seating, and the totals that other buckets share, by part of the table of totals."""
        upper = self.customers(seating[0])
        sums = [(c == k).sum() for c in (self.count, upper) for k in (1, 2)] + [0] * 6
        rows = [(SEATING, bundle(*((t.astype("<u4"),) for t in seating)), sums)]
        if layout:
            rows.append((LAYOUT, self.packed(), None))
        known = self.totals(seating)[:, self.place].astype("<i8")
        part = ((self.keys >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)
        cuts = np.searchsorted(part, np.arange(parts + 1))
        rows += [(int(p), pack(self.keys[cuts[p] : cuts[p + 1]], *known[:, cuts[p] : cuts[p + 1]]), None) for p in np.flatnonzero(np.diff(cuts))]
        return mail_table([(name, number, *r) for r in rows])


def mail_table(rows: list[tuple]) -> pa.Table:
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.float64()))
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["bucket", "sweep", "part", "data", "sums"])


def discounts(sums: np.ndarray) -> list[float]:
    """Discounts of pairs, heads and the restaurant over all words, from how many counts are 1 and 2."""
    return [min(max(a / (a + 2 * b), 0.05), 0.95) if a else 0.5 for a, b in sums[:6].reshape(3, 2)]


def base_weight(sums: np.ndarray) -> float:
    """The weight of a new table in the restaurant over all words, the same for every word."""
    return (STRENGTH + discounts(sums)[2] * sums[7]) / (sums[8] + 1)


def add_totals(sent: DataFrame, number: int, before: np.ndarray | None) -> DataFrame:
    """Sum the totals by key, seat each word in the restaurant over all words, and reply to the buckets."""

    def add(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket")
        part, values = table["part"][0].as_py(), [unpack(v, ("<u8", "<i8", "<i8")) for v in table["data"].to_pylist()]
        keys, which = np.unique(np.concatenate([v[0] for v in values]), return_inverse=True)
        first, second = (np.bincount(which, np.concatenate([v[i] for v in values])) for i in (1, 2))
        word = (keys & np.uint64(1)).astype(np.bool_)
        customers, tables = first[word], np.zeros(len(keys))
        if before is None:
            tables[word] = customers > 0
        else:
            tables[word] = sample_tables(customers, base_weight(before), discounts(before)[2], np.random.default_rng([part, number, 1]))
        sums = [0] * 4 + [(customers == 1).sum(), (customers == 2).sum(), customers.sum(), tables.sum(), (second[word] > 0).sum(), second[word].sum()]
        replies = np.stack([first, second, tables]).astype("<i8")
        cuts = np.cumsum([0] + [len(v[0]) for v in values])
        names = table["bucket"].to_pylist()
        return mail_table([(n, number, part, pack(*replies[:, which[a:b]]), None if i else sums) for i, (n, a, b) in enumerate(zip(names, cuts, cuts[1:]))])

    return sent.where("part >= 0").groupBy("part").applyInArrow(add, MAIL).checkpoint()


def chunks(documents: DataFrame, buckets: int, dealt) -> DataFrame:
    """Rows (chunk, bucket, data): a chunk's tokens under bucket -1, its cells by bucket."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            ids, out, sizes, first, middle, word = (np.concatenate([h[i] for h in held]) for i in range(6))
            _, at, which = np.unique(hashed(hashed(first, middle), word), return_index=True, return_inverse=True)
            count = np.bincount(which[np.repeat(~out, sizes)], minlength=len(at))
            first, middle, word = first[at], middle[at], word[at]
            bucket = (hashed(middle, word % shares(middle, dealt.value)) % np.uint64(buckets)).astype(np.int64)
            by = np.lexsort((middle, bucket))
            place = np.empty(len(by), np.int64)
            place[by] = np.arange(len(by))
            cuts = np.searchsorted(bucket[by], np.arange(buckets + 1))
            rows = [(-1, bundle((ids, out, sizes), (place[which].astype("<u4"),)))]
            for b in np.flatnonzero(np.diff(cuts)):
                i = by[cuts[b] : cuts[b + 1]]
                rows.append((int(b), pack_cells(first[i], middle[i], word[i], count[i])))
            held.clear()
            name = (part << 24) + number
            return pa.RecordBatch.from_arrays([pa.array([name] * len(rows), pa.int64()), pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], names=["chunk", "bucket", "data"])

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for block in blocks(batch.column("text")):
                ids = doc_ids[block.first : block.first + block.n_texts]
                first, middle, word, sizes = runs(block)
                out = np.array([held_out(i) for i in ids], np.bool_)
                held.append((np.array([NO_ID if i is None else i for i in ids], np.int64), out, sizes, first, middle, word))
                if sum(len(h[3]) for h in held) >= CHUNK_TOKENS:
                    yield flush()
                    number += 1
        if held:
            yield flush()

    return pick(documents, "doc_id", "text").mapInArrow(emit, "chunk long, bucket int, data binary")


def summed(mail: DataFrame) -> np.ndarray:
    """The sum of all arrays ``sums``.

    How many counts of pairs are 1 and 2, the same for heads and for all words; then customers,
    tables, known words and tokens of the restaurant over all words.
    """
    out = np.zeros(10)
    for row in mail.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).collect():
        out[row.pos] = row["sum"]
    return out


def seating_and_replies(rows: list[dict]) -> tuple[tuple[np.ndarray, np.ndarray], list[bytes]]:
    """From one sweep's mail to a bucket."""
    rows = sorted((r for r in rows if r["part"] >= SEATING), key=lambda r: r["part"])
    tables, upper = unbundle(rows[0]["data"], ("<u4",), ("<u4",))
    return (tables.astype(np.float64), upper.astype(np.float64)), [r["data"] for r in rows[1:]]


def score_documents(documents: DataFrame, sweeps: int = SWEEPS, burn_in: int = BURN_IN, bucket_tokens: int = TOKENS_PER_BUCKET) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity.

    ``score`` is the text's log10 probability under the model, ``base_score`` that under add-one
    word counts. The documents that ``held_out`` marks teach neither.
    """
    texts = pick(documents, "doc_id", "text")
    counts = token_counts(texts, middle_words)
    buckets = max(8, int(counts.sum()) // bucket_tokens)
    parts = max(8, buckets // 4)
    dealt = documents.sparkSession.sparkContext.broadcast((1 + counts // max(1, bucket_tokens // 4)).astype(np.uint64))
    posted = chunks(texts, buckets, dealt).checkpoint()
    cells = posted.where("bucket >= 0")

    def begin(table: pa.Table) -> pa.Table:
        bucket, _ = Bucket.merged(table["data"].to_pylist(), dealt.value)
        return bucket.mail(table["bucket"][0].as_py(), 0, bucket.start(), parts, layout=True)

    sent = cells.groupBy("bucket").applyInArrow(begin, MAIL).checkpoint()
    layouts = sent.where(F.col("part") == LAYOUT)
    replies = add_totals(sent, 0, None)
    history, mail = [summed(sent.union(replies))], []

    def sweep_with(number: int, sums: np.ndarray):
        def sweep(table: pa.Table) -> pa.Table:
            rows, name = table.to_pylist(), table["bucket"][0].as_py()
            bucket = Bucket(*unbundle(next(r["data"] for r in rows if r["part"] == LAYOUT), *Bucket.KINDS))
            seating, answers = seating_and_replies(rows)
            seating = bucket.sweep(seating, bucket.complete(seating, answers), sums, np.random.default_rng([name, number]))
            return bucket.mail(name, number, seating, parts)

        return sweep

    for number in range(1, sweeps + 1):
        inbox = layouts.union(sent.where(F.col("part") == SEATING)).union(replies)
        sent = inbox.groupBy("bucket").applyInArrow(sweep_with(number, history[-1]), MAIL).checkpoint()
        replies = add_totals(sent, number, history[-1])
        history.append(summed(sent.union(replies)))
        if number > burn_in:
            mail += [sent.where(F.col("part") == SEATING), replies]
    train_words, train_tokens = history[0][-2:]

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = [r for r in rows if r["chunk"] is not None]
        if not own:
            return table.slice(0, 0).select(["chunk", "bucket", "data"])
        bucket, which = Bucket.merged([r["data"] for r in own], dealt.value)
        chance = np.zeros(len(bucket.count))
        for number in range(burn_in + 1, sweeps + 1):
            seating, answers = seating_and_replies([r for r in rows if r["sweep"] == number])
            totals = bucket.complete(seating, answers)
            chance += bucket.chance(seating, totals, history[number]) / (sweeps - burn_in)
        seen = totals[1][bucket.word][bucket.follower]
        data = [pack(np.log10(chance)[w].astype("<f4"), seen[w].astype("<i8")) for w in which]
        return pa.table({"chunk": pa.array([r["chunk"] for r in own], pa.int64()), "bucket": pa.array([r["bucket"] for r in own], pa.int32()), "data": pa.array(data, pa.binary())})

    asked = cells.selectExpr("chunk", "bucket", "-1 AS sweep", "0 AS part", "data")
    for found in mail:
        asked = asked.union(found.selectExpr("CAST(NULL AS long) AS chunk", "bucket", "sweep", "part", "data"))
    answers = asked.groupBy("bucket").applyInArrow(answer, "chunk long, bucket int, data binary")
    answers = answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("bucket", "data"))).alias("answers"))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                data, found = batch.column("data")[i].as_py(), batch.column("answers")[i].as_py()
                ids, out, sizes, which = unbundle(data, ("<i8", "?", "<i8"), ("<u4",))
                chance, seen = (np.concatenate(c) for c in zip(*(unpack(a["data"], ("<f4", "<i8")) for a in found)))
                begin = np.cumsum(sizes) - sizes
                base = np.log10((seen + 1) / (train_tokens + train_words + 1))
                score = np.add.reduceat(chance.astype(np.float64)[which], begin)
                columns = [
                    pa.array(ids, pa.int64(), mask=ids == NO_ID),
                    pa.array(out),
                    pa.array(sizes),
                    pa.array(np.add.reduceat((seen > 0).astype(np.int64)[which], begin)),
                    pa.array(np.full(len(ids), int(train_tokens))),
                    pa.array(np.add.reduceat(base[which], begin)),
                    pa.array(score),
                    pa.array(10 ** np.minimum(-score / sizes, 300)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    tokens = posted.where("bucket = -1").select("chunk", "data")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
    return tokens.join(answers, "chunk").select("data", "answers").mapInArrow(total, schema)
