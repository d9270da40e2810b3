"""Tokenise documents into binary token files in document order, and read them back.

Documents are range-partitioned by id, and every task writes its range as one or more files, so
that the files in name order hold all documents in ascending id order. A file appears under its
final name only once it is complete, and a repeated task writes the same bytes again.

A null text counts as empty; every document ends with ``end_id``. Rows that share an id all stay,
in the order of their texts.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventstrata.llm.columns import pick
from eventstrata.llm.texts import WORD, BytePairs, chunks
from eventstrata.llm.token_codec import pack_documents, unpack_documents
from eventstrata.sinks.raw_zone import arrow_filesystem

END_ID = 2
TOKENS_PER_FILE = 1 << 22
REMEMBERED = 1_200_000
FILES_PER_TASK = 16
# A space at either end of a text or next to other white space; without one, words lie between spaces.
UNEVEN = re.compile(r" (?:\s|\Z|(?<=\s )|(?<=\A ))")


def split_words(text: str) -> list[str]:
    """The words of a text; all but the first without the space in front of them."""
    if UNEVEN.search(text):
        first, *others = WORD.findall(text)
        return [first, *(word[1:] for word in others)]
    return text.split(" ")


class WordEncoder:
    """Encodes texts word by word, each distinct word once as long as it is remembered.

    Ids are kept as little-endian unsigned 32-bit integers. The first words of texts, which need not
    follow a space, are remembered apart.
    """

    def __init__(self, definition: str):
        self.tokenizer = BytePairs(definition)
        self.known: dict[str, bytes] = {}
        self.first: dict[str, bytes] = {}

    def each(self, words: list[str]) -> Iterator[bytes]:
        return (np.array(ids, "<u4").tobytes() for ids in self.tokenizer.each(words))

    def joined(self, words: list[str]) -> Iterator[bytes]:
        """The ids of words that end in a visible character, from texts that hold many of them."""
        for _, ids, cuts in self.tokenizer.joined([f" {word}" for word in words]):
            body = np.array(ids, "<u4").tobytes()
            for start, end in zip([0, *cuts], cuts):
                yield body[4 * start : 4 * end]

    def learn(self, words: set[str]) -> None:
        open_ended = [word for word in words if not word or word[-1].isspace()]
        closed = list(words.difference(open_ended))
        self.known.update(zip(closed, self.joined(closed)))
        self.known.update(zip(open_ended, self.each([f" {word}" for word in open_ended])))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text; null counts as empty."""
        words = [split_words(text or "") for text in texts]
        first = [own.pop(0) for own in words]
        distinct, begins = set().union(*words), set(first)
        if len(self.known) + len(self.first) + len(distinct) + len(begins) > REMEMBERED:
            self.known.clear()
            self.first.clear()
        self.learn(distinct.difference(self.known))
        unseen = list(begins.difference(self.first))
        self.first.update(zip(unseen, self.each(unseen)))
        return [self.first[begin] + b"".join(map(self.known.__getitem__, own)) for begin, own in zip(first, words)]


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, tokens_per_file: int = TOKENS_PER_FILE) -> DataFrame:
    """Write the documents' token files below ``folder``; returns one row per file, in file order.

    ``tokenizer`` is the JSON definition of a byte-level tokenizer. It goes to the executors as a
    broadcast value of a few megabytes; each of their processes keeps one encoder.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"definition": tokenizer})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        if "encoder" not in own:
            own["encoder"] = WordEncoder(own["definition"])
        filesystem, base = arrow_filesystem(folder)
        filesystem.create_dir(base, recursive=True)
        part = TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        doc_ids, bodies, written, held = [], [], [], 0

        def flush():
            name = f"part-{part:06d}-{len(written):05d}.tokens"
            sizes = np.fromiter(map(len, bodies), np.int64, len(bodies)) // 4
            ids = np.frombuffer(b"".join(bodies), "<u4")
            hidden = f"{base}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(hidden) as out:
                out.write(pack_documents(doc_ids, sizes, ids))
            filesystem.move(hidden, f"{base}/{name}")
            written.append((part, len(written), name, len(doc_ids), int(sizes.sum())))
            doc_ids.clear()
            bodies.clear()

        for names, texts in chunks(batches):
            doc_ids += names
            found = [ids + end for ids in own["encoder"].encode(texts)]
            bodies += found
            held += sum(map(len, found)) // 4
            if held >= tokens_per_file:
                flush()
                held = 0
        if doc_ids:
            flush()
        columns = list(zip(*written)) or [()] * 5
        kinds = (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["part", "number", "file", "n_docs", "n_tokens"])

    ordered = pick(documents, "doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "part int, number int, file string, n_docs long, n_tokens long").checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))  # one row per task
    inside = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("part_start") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    return files.join(parts, "part").select("file", "n_docs", "n_tokens", start.alias("start"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of the listed files: doc_id, start, n_tokens, ids_crc32 and file.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is taken over the ids as
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = arrow_filesystem(folder)
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with filesystem.open_input_stream(f"{base}/{file}") as stream:
                    doc_ids, counts, ids = unpack_documents(stream.read())
                body = memoryview(ids.astype("<u4").tobytes())
                ends = np.cumsum(counts)
                starts = ends - counts
                sums = [zlib.crc32(body[4 * s : 4 * e]) for s, e in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts + start), pa.array(counts), pa.array(sums, pa.int64()), pa.array([file] * len(doc_ids), pa.string())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "file"],
                )

    n_files, cores = files.count(), files.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, -(-n_files // FILES_PER_TASK), min(n_files, cores))
    return files.select("file", "start").repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, file string")
