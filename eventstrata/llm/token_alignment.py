"""Align the tokens that two tokenizers make of the same texts, and count which ids belong together.

Both tokenizers cut a space and the text into tokens that cover its bytes without gaps. Where
tokens of both end at one byte, all tokens so far are done; these bytes cut the text into groups.
Within a group every token of one tokenizer is linked with every token of the other. How often two
ids are linked across the corpus tells which of them stand for the same text.

The groups are intervals that overlap without a break: all tokens are sorted by their first byte,
and a group opens where a token starts at or behind the furthest end so far.

A text is aligned word by word, each distinct word once as long as a process remembers it.

Defined results: a text that is null or empty, or that a tokenizer changes (so that its tokens do
not spell the text), has no tokens: zeros and an empty hash. Rows that repeat are aligned and
counted one by one, with or without a doc_id. No row gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventstrata.llm.columns import pick
from eventstrata.llm.texts import WORD, BytePairs, chunks
from eventstrata.session import new_run_dir

CHUNK_CHARS = 3_000_000
REMEMBERED = 300_000
ENCODED_AT_ONCE = 5_000

CHUNK_TYPE = (
    "chunk long, docs array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string,n_words:long>>, "
    "words binary, word_links binary, links binary, times binary, pairs array<struct<a:int,b:int,n_docs:long>>"
)
RESULT_TYPE = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on as bytes: the width of one number, then all of them."""
    kind = np.min_scalar_type(int(values.max()) if len(values) else 0)
    return bytes([kind.itemsize]) + values.astype(kind.newbyteorder("<")).tobytes()


def unpacked(body: bytes) -> np.ndarray:
    return np.frombuffer(body, f"<u{body[0]}", offset=1).astype(np.int64)


class Pieces:
    """A sentence-piece tokenizer, which puts a space in front of the text itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.model.encode([w[1:] for w in words], num_threads=1)


def groups_of(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number the intervals so that those which overlap, directly or through others, share a number."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), np.int64)
    opens[1:] = starts[order][1:] >= reach[:-1]
    found = np.empty(len(order), np.int64)
    found[order] = np.cumsum(opens) - 1
    return found


def spread(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for each of ``counts`` in turn."""
    ends = np.cumsum(counts)
    return np.repeat(firsts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each occurs (or the sum of its weights)."""
    if weights is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[firsts], np.add.reduceat(weights[order], firsts) if len(firsts) else weights[:0]


class AlignedWords:
    """Some words, aligned: counts, groups and links of each.

    ``valid`` is false for a word that its tokens do not spell. ``links`` holds id pairs, each as one
    number (A id times the size of B's vocabulary, plus B id), word after word, ``n_links`` of them
    for each; ``times`` says how often a word links that pair.
    """

    def __init__(self, words: list[str], a: BytePairs, b: Pieces):
        ids_a, ids_b = self._encode(words, a), self._encode(words, b)
        bodies = [w.encode() for w in words]
        self.valid = np.array(
            [b"".join([a.bytes[i] for i in x]) == w and b"".join([b.bytes[i] for i in y]) == w for w, x, y in zip(bodies, ids_a, ids_b)], np.bool_
        )
        none: list[int] = []
        ids_a = [x if ok else none for ok, x in zip(self.valid, ids_a)]
        ids_b = [x if ok else none for ok, x in zip(self.valid, ids_b)]
        starts = np.cumsum([0, *map(len, bodies)])[:-1]
        word_a, id_a, start_a, end_a = self._tokens(ids_a, starts, a)
        word_b, id_b, start_b, end_b = self._tokens(ids_b, starts, b)
        group = groups_of(np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b]))
        group_a, group_b = group[: len(id_a)], group[len(id_a) :]
        n_groups = int(group.max()) + 1 if len(group) else 0
        word_of = np.zeros(n_groups, np.int64)
        word_of[group_a] = word_a
        size_a, size_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
        n = len(words)
        self.n_a, self.n_b = np.bincount(word_a, minlength=n), np.bincount(word_b, minlength=n)
        self.n_groups = np.bincount(word_of, minlength=n)
        self.n_all_links = np.zeros(n, np.int64)
        np.add.at(self.n_all_links, word_of, size_a * size_b)
        self.texts = self._texts(id_a, size_a, id_b, size_b)
        self._link(group_a, id_a, group_b, id_b, word_of, len(a.bytes), len(b.bytes), n)

    @staticmethod
    def _encode(words: list[str], tokenizer) -> list[list[int]]:
        return [ids for i in range(0, len(words), ENCODED_AT_ONCE) for ids in tokenizer.encode(words[i : i + ENCODED_AT_ONCE])]

    @staticmethod
    def _tokens(ids: list[list[int]], starts: np.ndarray, tokenizer) -> tuple[np.ndarray, ...]:
        """Word, id, first byte and end of every token, on one axis where the words follow each other."""
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.int64, int(counts.sum()))
        word = np.repeat(np.arange(len(ids)), counts)
        sizes = np.fromiter(map(len, tokenizer.bytes), np.int64, len(tokenizer.bytes))[flat]
        ends = np.cumsum(sizes)
        before = np.append(0, ends)[np.cumsum(counts) - counts]  # bytes of all tokens before each word
        ends = ends + np.repeat(starts - before, counts)
        return word, flat, ends - sizes, ends

    def _texts(self, id_a, size_a, id_b, size_b) -> list[str]:
        """The groups of each word as ``a1,a2|b1;a3|b2``."""
        names_a, names_b = list(map(str, id_a.tolist())), list(map(str, id_b.tolist()))
        groups, i, j = [], 0, 0
        for x, y in zip(size_a.tolist(), size_b.tolist()):
            groups.append(f"{','.join(names_a[i : i + x])}|{','.join(names_b[j : j + y])}")
            i, j = i + x, j + y
        ends = np.cumsum(self.n_groups).tolist()
        return [";".join(groups[s:e]) for s, e in zip([0, *ends], ends)]

    def _link(self, group_a, id_a, group_b, id_b, word_of, vocabulary_a, vocabulary_b, n_words) -> None:
        """Link the ids of each group; an id that repeats in a group is taken once, with its number."""
        a, times_a = counted(group_a * vocabulary_a + id_a)
        b, times_b = counted(group_b * vocabulary_b + id_b)
        group, partners = a // vocabulary_a, np.bincount(b // vocabulary_b, minlength=len(word_of))
        width = partners[group]
        left = np.repeat(np.arange(len(a)), width)
        right = spread((np.cumsum(partners) - partners)[group], width)
        pairs = (a[left] % vocabulary_a) * vocabulary_b + b[right] % vocabulary_b
        possible = vocabulary_a * vocabulary_b
        keys, self.times = counted(word_of[group[left]] * possible + pairs, times_a[left] * times_b[right])
        self.links = keys % possible
        self.n_links = np.bincount(keys // possible, minlength=n_words)


class KnownWords:
    """The words that a process has aligned so far; they are forgotten when they become too many."""

    ARRAYS = ("valid", "n_a", "n_b", "n_groups", "n_all_links", "n_links", "links", "times")

    def __init__(self, a: BytePairs, b: Pieces):
        self.a, self.b = a, b
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.texts: list[str] = []
        for name in self.ARRAYS:
            setattr(self, name, np.zeros(0, np.bool_ if name == "valid" else np.int64))

    def number(self, texts: list[str | None]) -> list[list[int]]:
        """The numbers of each text's words; new words are aligned."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        numbers = self.numbers
        found = [[numbers.setdefault(w, len(numbers)) for w in WORD.findall(f" {text}")] if text else [] for text in texts]
        new = AlignedWords(list(itertools.islice(numbers, len(self.texts), None)), self.a, self.b)
        self.texts += new.texts
        for name in self.ARRAYS:
            setattr(self, name, np.concatenate([getattr(self, name), getattr(new, name)]))
        return found


def pair_documents(n_links: np.ndarray, links: np.ndarray, n_pairs: int, doc: np.ndarray, word: np.ndarray) -> np.ndarray:
    """In how many documents each pair of ids is linked, from the words of each document and their links."""
    n_words = max(len(n_links), 1)
    distinct = np.unique(doc * n_words + word)
    doc, word = distinct // n_words, distinct % n_words
    linked = links[spread((np.cumsum(n_links) - n_links)[word], n_links[word])]
    held = np.unique(np.repeat(doc, n_links[word]) * max(n_pairs, 1) + linked)
    return np.bincount(held % max(n_pairs, 1), minlength=n_pairs)


def align_chunk(doc_ids: list, texts: list, known: KnownWords) -> dict:
    """Align some documents; see ``CHUNK_TYPE`` for what is kept of them."""
    found = known.number(texts)
    if not known.valid.all():
        wrong = set(np.flatnonzero(~known.valid).tolist())
        found = [[] if wrong.intersection(words) else words for words in found]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    numbers = np.fromiter(itertools.chain.from_iterable(found), np.int64, int(sizes.sum()))
    doc = np.repeat(np.arange(len(found)), sizes)
    total = lambda values: np.bincount(doc, values[numbers], len(found)).astype(np.int64).tolist()
    hashes = [hashlib.sha256(";".join([known.texts[i] for i in words]).encode()).hexdigest() if words else "" for words in found]
    columns = (doc_ids, *map(total, (known.n_a, known.n_b, known.n_groups, known.n_all_links)), hashes, sizes.tolist())
    names = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_words")
    own, word = np.unique(numbers, return_inverse=True)
    n_links = known.n_links[own]
    places = spread((np.cumsum(known.n_links) - known.n_links)[own], n_links)
    pairs, links = np.unique(known.links[places], return_inverse=True)
    n_docs = pair_documents(n_links, links, len(pairs), doc, word)
    vocabulary_b = len(known.b.bytes)
    rows = zip((pairs // vocabulary_b).tolist(), (pairs % vocabulary_b).tolist(), n_docs.tolist())
    return {
        "docs": [dict(zip(names, row)) for row in zip(*columns)],
        "words": packed(word),
        "word_links": packed(n_links),
        "links": packed(links),
        "times": packed(known.times[places]),
        "pairs": [{"a": x, "b": y, "n_docs": n} for x, y, n in rows],
    }


def arrow_type(spark, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], ddl).schema)


def align_tokens(documents: DataFrame, byte_pairs: str, pieces: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Align every document; one row each, see ``RESULT_TYPE``.

    ``byte_pairs`` is the JSON definition of a byte-level tokenizer (A), ``pieces`` the model of a
    sentence-piece tokenizer (B). n_a, n_b, n_groups and n_links count the document's tokens,
    groups and links. A pair of ids counts as many as there are documents that link it; count_sum
    adds this up over the document's links, and n_best is the number of links whose count is the
    highest of any pair with the same A id. groups_sha256 hashes the ids of all groups.

    Documents are aligned in chunks, which keep their words as numbers. Only the distinct id pairs
    of a chunk are counted across the corpus, and return to it with their counts.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast({"a": byte_pairs, "b": pieces})  # vocabulary files, a few megabytes
    chunk_schema, result_schema = arrow_type(spark, CHUNK_TYPE), arrow_type(spark, RESULT_TYPE)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        if "known" not in own:
            own["known"] = KnownWords(BytePairs(own["a"], special=False), Pieces(own["b"]))
        first = TaskContext.get().partitionId() << 32
        for number, (doc_ids, texts) in enumerate(chunks(batches, chunk_chars)):
            row = {"chunk": first + number} | align_chunk(doc_ids, texts, own["known"])
            yield pa.RecordBatch.from_pylist([row], chunk_schema)

    folder = new_run_dir(spark, "alignment")
    pick(documents, "doc_id", "text").mapInArrow(align, CHUNK_TYPE).write.parquet(folder)
    aligned = spark.read.parquet(folder)
    pairs = aligned.select("chunk", F.posexplode("pairs").alias("number", "pair")).select("chunk", "number", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    returned = pairs.join(counts, ["a", "b"]).select("chunk", "number", "count", "best")
    kept = ["docs", "words", "word_links", "links", "times"]
    together = returned.unionByName(aligned.select("chunk", *kept), allowMissingColumns=True)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = [], []
        for batch in batches:
            start = 0
            ends = np.flatnonzero(batch.column("number").is_null().to_numpy(zero_copy_only=False)).tolist()
            for end in [*ends, len(batch)]:
                part = batch.slice(start, end - start)
                counts.append(part.column("count").to_numpy(zero_copy_only=False).astype(np.int64))
                best.append(part.column("best").to_numpy(zero_copy_only=False).astype(np.bool_))
                if end < len(batch):
                    row = {name: batch.column(name)[end] for name in kept}
                    yield scored(row, np.concatenate(counts), np.concatenate(best), result_schema)
                    counts, best = [], []
                start = end + 1

    ordered = together.repartition("chunk").sortWithinPartitions("chunk", F.col("number").asc_nulls_last())
    return ordered.mapInArrow(finish, RESULT_TYPE)


def scored(chunk: dict, counts: np.ndarray, best: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    """The documents of a chunk, given the corpus-wide count of each of its id pairs."""
    word, n_links, links, times = (unpacked(chunk[n].as_py()) for n in ("words", "word_links", "links", "times"))
    owner = np.repeat(np.arange(len(n_links)), n_links)

    def of_words(values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(n_links), np.int64)
        np.add.at(out, owner, values)
        return out

    docs = pa.RecordBatch.from_struct_array(chunk["docs"].values)
    sizes = docs.column("n_words").to_numpy()
    before = lambda values: np.append(0, np.cumsum(values[word]))
    ends = np.cumsum(sizes)
    total = lambda values: before(values)[ends] - before(values)[ends - sizes]
    extra = {"n_best": total(of_words(times * best[links])), "count_sum": total(of_words(times * counts[links]))}
    return pa.RecordBatch.from_arrays([pa.array(extra[n]) if n in extra else docs.column(n) for n in schema.names], schema=schema)
