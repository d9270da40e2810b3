"""Write pages as WARC archives, read them back, and merge their indexes into capture histories.

Every page becomes a record of its own gzip member. Of pages with equal payloads of at least
``min_revisit_bytes`` the one with the smallest page_id is stored in full (``response``), the
others refer to it (``revisit``). Indexing reads each archive and sorts its captures by URL key,
time and page_id: one run per archive. Key ranges taken from a sample then split all runs, and a
task per range merges its pieces with a loser tree. ``merge_range`` and ``merge_position`` give
the global order, in which all captures of a URL stand together in time order.

A null html counts as empty. A page without ``captured_at`` is dated by its page_id, one second
after the page before. Pages without URL come first. Rows that repeat a page_id each get a record.
"""

from __future__ import annotations

import base64
import bisect
import datetime
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.llm.columns import pick
from eventstrata.llm.sets import NO_ID
from eventstrata.sinks.raw_zone import arrow_filesystem

ARCHIVE_BYTES = 64 << 20
READ_BYTES = 16 << 10  #: unpacked at a time; what follows a record is copied with it
RANGE_ROWS = 20_000
SAMPLE_ROWS = 20_000
FIRST_CAPTURE = datetime.datetime(2024, 1, 1)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = (
    "url_key string, captured_at string, page_id long, url string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, archive string, offset long, length long"
)


def record_id(page_id: int | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def url_key(url: str | None) -> str:
    """A URL with its host's labels reversed, so that a site's captures sort together."""
    if url is None:
        return ""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url
    labels = ",".join(reversed(host.split(".")))
    return f"{labels}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def capture_record(page: dict, payload: bytes) -> bytes:
    """One WARC record as a gzip member."""
    revisit = page["first"] is not None and page["first"] != page["page_id"]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page['page_id'])}"]
    if page["url"] is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"]))
    head += [f"WARC-Date: {page['captured_at']}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if page["page_id"] is not None:
        head.append(f"Page-Id: {page['page_id']}")
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {record_id(page['first'])}", f"Refers-To-Page-Id: {page['first']}"]
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_records(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, headers and block of every record."""
    at, view = 0, memoryview(archive)
    while at < len(archive):
        member, end, parts = zlib.decompressobj(31), at, []
        while not member.eof:
            if end >= len(archive):
                raise EOFError(f"The record at byte {at} is cut short")
            parts.append(member.decompress(view[end : end + READ_BYTES]))
            end = min(end + READ_BYTES, len(archive))
        length, body = end - at - len(member.unused_data), b"".join(parts)
        head, _, rest = body.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
        yield at, length, headers, rest[: int(headers["Content-Length"])]
        at += length


def capture_row(archive: str, offset: int, length: int, headers: dict[str, str], block: bytes) -> dict:
    """The index entry of a record; a revisit's payload size stands in its stored HTTP headers."""
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = headers["WARC-Type"] == "revisit"
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"Damaged record at byte {offset} of {archive}")
    number = lambda name: int(headers[name]) if name in headers else None
    url = headers.get("WARC-Target-URI")
    return {
        "url_key": url_key(url),
        "captured_at": headers["WARC-Date"],
        "page_id": number("Page-Id"),
        "url": url,
        "record_type": headers["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": number("Refers-To-Page-Id"),
        "archive": archive,
        "offset": offset,
        "length": length,
    }


def order_of(capture: dict) -> tuple[str, str, int]:
    page_id = capture["page_id"]
    return capture["url_key"], capture["captured_at"], NO_ID if page_id is None else page_id


class LoserTree:
    """Merges sorted runs; every inner node remembers the run that lost there."""

    def __init__(self, runs: list[list[dict]]):
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        self.losers = [-1] * len(runs)
        self.winner = self.play(1) if len(runs) > 1 else 0

    def beats(self, a: int, b: int) -> bool:
        one, two = self.heads[a], self.heads[b]
        if one is None or two is None:
            return two is None
        return (order_of(one), a) < (order_of(two), b)

    def play(self, node: int) -> int:
        """The winner below ``node``; leaves follow the inner nodes."""
        if node >= len(self.runs):
            return node - len(self.runs)
        left, right = self.play(2 * node), self.play(2 * node + 1)
        won, lost = (left, right) if self.beats(left, right) else (right, left)
        self.losers[node] = lost
        return won

    def __iter__(self) -> Iterator[dict]:
        while self.heads and (head := self.heads[self.winner]) is not None:
            yield head
            run = self.winner
            self.heads[run] = next(self.runs[run], None)
            node = (run + len(self.runs)) // 2
            while node:
                if self.beats(self.losers[node], run):
                    self.losers[node], run = run, self.losers[node]
                node //= 2
            self.winner = run


def with_first_page(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Adds ``first``, the smallest page_id of equal payloads. Only ids and digests are grouped."""
    keyed = pages.withColumn("digest", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    ids = keyed.where(F.octet_length(F.coalesce("html", F.lit(""))) >= min_revisit_bytes).select("page_id", "digest").distinct()
    firsts = ids.join(ids.groupBy("digest").agg(F.min("page_id").alias("first")), "digest")
    firsts = firsts.select(F.col("page_id").alias("id"), F.col("digest").alias("key"), "first")
    return keyed.join(firsts, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("key")), "left").drop("id", "key", "digest")


def write_archives(pages: DataFrame, folder: str, captured_at: str | None = None, min_revisit_bytes: int = 0) -> DataFrame:
    """Write all pages below ``folder``; returns one row per archive (archive, n_records)."""
    picked = pick(pages, "page_id", "url", "html", **({"captured_at": captured_at} if captured_at else {}))
    if captured_at:
        picked = picked.withColumn("captured_at", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = arrow_filesystem(folder)
        filesystem.create_dir(base, recursive=True)
        part, done = TaskContext.get().partitionId(), []
        records, size = [], 0

        def flush():
            name = f"capture-{part:06d}-{len(done):05d}.warc.gz"
            hidden = f"{base}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(hidden, compression=None) as out:
                for record in records:
                    out.write(record)
            filesystem.move(hidden, f"{base}/{name}")
            done.append((name, len(records)))
            records.clear()

        for batch in batches:
            for page in batch.to_pylist():
                if page.get("captured_at") is None:
                    seconds = (page["page_id"] or 0) % 1_000_000_000
                    page["captured_at"] = (FIRST_CAPTURE + datetime.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")
                records.append(capture_record(page, (page["html"] or "").encode("utf-8")))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    flush()
                    size = 0
        if records:
            flush()
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], names=["archive", "n_records"])

    return with_first_page(picked, min_revisit_bytes).mapInArrow(write, "archive string, n_records long").checkpoint()


def capture_histories(archives: DataFrame, folder: str) -> DataFrame:
    """Read the listed archives and return their captures with their place in the global order."""
    schema = f"run string, place long, {CAPTURE}"
    arrow = archives.sparkSession.createDataFrame([], CAPTURE).toArrow().schema

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = arrow_filesystem(folder)
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                with filesystem.open_input_stream(f"{base}/{archive}", compression=None) as stream:
                    rows = [capture_row(archive, *record) for record in read_records(stream.read())]
                rows.sort(key=order_of)
                table = pa.Table.from_pylist(rows, arrow)
                run = pa.table({"run": pa.array([archive] * len(rows), pa.string()), "place": pa.array(range(len(rows)), pa.int64())})
                for name in arrow.names:
                    run = run.append_column(name, table[name])
                yield from run.to_batches()

    runs = archives.select("archive").mapInArrow(index, schema).checkpoint()
    n_ranges = runs.count() // RANGE_ROWS + 1
    sample = runs.select("url_key", "captured_at", "page_id").orderBy(F.xxhash64("page_id", "url_key"), "page_id").limit(SAMPLE_ROWS)
    keys = sorted(order_of(r.asDict()) for r in sample.collect())
    edges = [keys[len(keys) * i // n_ranges] for i in range(1, n_ranges)] if keys else []

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = [bisect.bisect_right(edges, order_of(c)) for c in batch.select(["url_key", "captured_at", "page_id"]).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(ranges, pa.int32()), *batch.columns], names=["merge_range", *batch.schema.names])

    def merge(table: pa.Table) -> pa.Table:
        runs: dict[str, list[dict]] = {}
        for row in table.to_pylist():
            runs.setdefault(row["run"], []).append(row)
        pieces = [sorted(rows, key=lambda r: r["place"]) for rows in runs.values()]  # a shuffle may mix a run's blocks
        merged = pa.Table.from_pylist(list(LoserTree(pieces)), arrow)
        merged = merged.append_column("merge_range", pa.array([table["merge_range"][0].as_py()] * len(merged), pa.int32()))
        return merged.append_column("merge_position", pa.array(range(len(merged)), pa.int64()))

    dealt = runs.mapInArrow(deal, f"merge_range int, {schema}")
    return dealt.groupBy("merge_range").applyInArrow(merge, f"{CAPTURE}, merge_range int, merge_position long")
