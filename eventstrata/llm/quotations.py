"""Rebuild conversations from messages that quote each other, and remove the quotes.

A line's leading ``>`` signs give its quote level. Successive lines of one level, up to a blank
line, form a passage; its hash ignores case and white space. A quoted passage leads to the latest
older message of its scope (a mailing list, a folder) that wrote it itself. A message replies to
the one its shallowest quotes lead to: of several, the one with most quoted passages, then the
latest. Originals are older than the reply, so replies form trees, and the oldest message of a
tree names the conversation.

A null text is empty and quotes nothing. Messages without a known original begin a conversation.
Rows that repeat a message_id count as one message and keep their own texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.llm.columns import pick
from eventstrata.operators.sequence import running_max

MARKS = re.compile(r"^(?:[ \t]*>)+")
ATTRIBUTION = re.compile(r"\bwrote:\s*$")


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Every line's quote level and its content without the marks."""
    lines = []
    for line in text.split("\n"):
        marks = MARKS.match(line)
        lines.append((marks[0].count(">"), line[marks.end() :].removeprefix(" ")) if marks else (0, line))
    return lines


def own_text(lines: list[tuple[int, str]]) -> str:
    """The message without quotes and the lines that introduce them."""
    kept = [
        line
        for i, (level, line) in enumerate(lines)
        if level == 0 and not (ATTRIBUTION.search(line) and i + 1 < len(lines) and lines[i + 1][0] > 0)
    ]
    return "\n".join(kept).strip("\n")


def passages(lines: list[tuple[int, str]]) -> Iterator[tuple[int, bytes]]:
    """(level, hash) of every passage."""
    held: list[str] = []
    for i, (level, line) in enumerate(lines):
        words = line.lower().split()
        held += words
        last = i + 1 == len(lines) or lines[i + 1][0] != level or not words
        if last and held:
            yield level, hashlib.blake2b(" ".join(held).encode("utf-8"), digest_size=16).digest()
            held = []


def parse_messages(messages: DataFrame) -> DataFrame:
    """Adds ``own``, the text without quotes, and ``passages`` (level, hash) to rows with ``text``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("level", pa.int32()), ("hash", pa.binary())]))
        for batch in batches:
            parsed = [quote_levels(t or "") for t in batch.column("text").to_pylist()]
            own = [own_text(p) for p in parsed]
            # the author's own passages are hashed as they will be quoted
            found = [[{"level": 0, "hash": h} for _, h in passages(quote_levels(o))] + [{"level": n, "hash": h} for n, h in passages(p) if n] for o, p in zip(own, parsed)]
            keep = [c for n, c in zip(batch.schema.names, batch.columns) if n != "text"]
            yield pa.RecordBatch.from_arrays([*keep, pa.array(own, pa.string()), pa.array(found, kind)], names=[*[n for n in batch.schema.names if n != "text"], "own", "passages"])

    plain = messages.drop("text").schema.simpleString()[7:-1]
    return messages.mapInArrow(parse, f"{plain + ',' if plain else ''}own: string, passages: array<struct<level: int, hash: binary>>")


def reply_links(parsed: DataFrame) -> DataFrame:
    """(message_id, reply_to) for every message whose quotes lead to an older one."""
    said = parsed.where("message_id IS NOT NULL AND sent IS NOT NULL").select("message_id", "scope", "sent", F.explode("passages").alias("p"))
    # a message's own passages come behind its quotes, which therefore never lead to itself
    order = ["scope", "hash", "sent", "message_id", "rise"]
    said = said.select("message_id", "scope", "sent", "p.hash", (-F.col("p.level")).alias("rise")).groupBy(*order).agg(F.count("*").alias("n"))
    said = said.withColumn("own", F.when(F.col("rise") == 0, F.struct("scope", "hash", "sent", "message_id")))
    # sorted this way the greatest original so far is the last one, and a frequent passage spreads over many tasks
    found = running_max(said, order, "own", "last", exclusive=True)
    quotes = found.where("rise < 0 AND last.scope <=> scope AND last.hash = hash").withColumn("original", F.struct("last.sent", "last.message_id"))
    counted = quotes.groupBy("message_id", "rise", "original").agg(F.sum("n").alias("n"))
    best = counted.groupBy("message_id").agg(F.max(F.struct("rise", "n", "original")).alias("best"))
    return best.select("message_id", F.col("best.original.message_id").alias("reply_to"))


def trees(links: DataFrame) -> DataFrame:
    """(message_id, root, depth) of every linked message; steps double until all reach their root."""
    at = links.select("message_id", F.col("reply_to").alias("root"), F.lit(1).alias("depth")).checkpoint()
    while True:
        up = at.select(F.col("message_id").alias("m"), F.col("root").alias("next"), F.col("depth").alias("more"))
        joined = at.join(up, at.root == up.m, "left")
        new = joined.select("message_id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")).checkpoint()
        at = new.drop("moved")
        if new.where("moved").isEmpty():
            return at


def conversations(messages: DataFrame, scope: str | None = None) -> DataFrame:
    """Messages without quotes: conversation_id, depth, sent, message_id, reply_to, role, text.

    ``messages`` has message_id, sent (anything that sorts), role and text. Sorting by the first
    four columns puts every reply behind the message it answers; the result is sorted that way.
    """
    picked = pick(messages, "message_id", "sent", "role", "text", **({"scope": scope} if scope else {}))
    if not scope:
        picked = picked.withColumn("scope", F.lit(""))
    parsed = parse_messages(picked).checkpoint()
    links = reply_links(parsed).checkpoint()
    placed = trees(links).join(links, "message_id").select(F.col("message_id").alias("id"), "root", "depth", "reply_to")
    out = parsed.join(placed, F.col("message_id") == F.col("id"), "left")
    out = out.select(F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "sent", "message_id", "reply_to", "role", F.col("own").alias("text"))
    return out.orderBy("conversation_id", "depth", "sent", "message_id")
