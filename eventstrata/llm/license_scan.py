"""Find licence notices in texts, also where words were changed, added or left out.

Every run of three words of a text is joined to the same three words of the known notices. A hit
votes for its diagonal, the distance between its place in the text and its place in the notice: the
words of one copy lie on one diagonal, or on close ones where words were added or left out. Hits of
neighbouring diagonals are merged into a span, and a span counts if it holds
most of the notice's words and is hardly longer than the notice.

A phrase, which must stand word for word, is found the same way: all its runs of three words lie on
one diagonal. Hits compare the words themselves, not only their hashes.

Defined results: a null or empty text has no words and no label. Rows with equal doc_id and text
give equal rows. No row gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstrata.llm.columns import pick
from eventstrata.llm.license_notices import NOTICES, PHRASES
from eventstrata.session import checkpoint_root

RUN = 3
# Bytes below 0x80 that belong to no word, once capitals are lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# How far a copy may slip against the notice by added or missing words at one place.
SLIP = 4
# Least share of a notice's words that a span must hold, and its greatest length against the notice.
LEAST_SHARE, MOST_LENGTH = 0.8, 1.5


def text_words(text: Column) -> Column:
    """The words of a text: letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def notice_runs(spark, phrases: dict[str, str], notices: list[tuple[str, str]]) -> DataFrame:
    """All runs of three words of the phrases and notices, with their places; a small table.

    One more run, of an empty word, stands for the end of every text.
    """
    rows = [(0, None, True, 0, 0, "")]
    texts = [(label, text, True) for text, label in phrases.items()] + [(label, text, False) for label, text in notices]
    for number, (label, text, exact) in enumerate(texts, 1):
        words = [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]
        if len(words) < RUN:
            raise ValueError(f"A notice needs at least {RUN} words: {text!r}")
        rows += [(number, label, exact, len(words), i, " ".join(words[i : i + RUN])) for i in range(len(words) - RUN + 1)]
    frame = spark.createDataFrame(rows, "notice int, label string, exact boolean, length int, place int, run string")
    words = F.split("run", " ")
    return frame.withColumn("run_key", F.xxhash64(*[F.get(words, F.lit(i)) for i in range(RUN)]))


def votes(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Every hit of a known run in the documents, and one row of notice 0 at the end of each text."""
    words = documents.select("doc_id", F.xxhash64("text").alias("text_key"), text_words(F.col("text")).alias("words"))
    ended = words.withColumn("words", F.concat("words", F.array(F.lit(""))))
    here = [F.get("words", F.col("at") + i) for i in range(RUN)]
    placed = ended.select("doc_id", "text_key", "words", F.posexplode("words").alias("at", "_")).select(
        "doc_id", "text_key", "at", F.xxhash64(*here).alias("run_key"), F.concat_ws(" ", *here).alias("words_here")
    )
    # ``between`` keeps the words out of the join's key, which stays one number; they are compared for hits alone.
    hit = (placed["run_key"] == known["run_key"]) & placed["words_here"].between(known["run"], known["run"])
    return placed.join(F.broadcast(known), hit).select("doc_id", "text_key", "at", "notice", "label", "exact", "length", "place")


def spans(hits: DataFrame) -> DataFrame:
    """Merge hits into spans of a text: notice, first and last word, and the share of the notice's words held.

    A span goes on while the next diagonal of the same notice is at most ``SLIP`` words away.
    """
    key = ["doc_id", "text_key", "notice", "label", "exact", "length"]
    diagonal = F.col("at") - F.col("place")
    lines = hits.groupBy(*key, diagonal.alias("diagonal")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.collect_set("place").alias("places")
    )
    order = Window.partitionBy("doc_id", "text_key", "notice").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(2**30)).over(order) > SLIP)
    merged = (
        lines.withColumn("span", F.sum(apart.cast("int")).over(order))
        .groupBy(*key, "span")
        .agg(F.min("first").alias("first_word"), (F.max("last") + RUN - 1).alias("last_word"), F.flatten(F.collect_list("places")).alias("places"))
    )
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + RUN - 1))))
    return merged.withColumn("share", F.size(covered) / F.col("length")).drop("places", "span")


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """The licences that each document names.

    n_words counts the text's words. n_base counts the places where a phrase stands; first_word and
    last_word are the smallest and largest word number at which one starts. base_labels joins the
    labels of these phrases, labels those of the notices as well. score is the largest share of a
    notice's words that a span of the text holds, 1 where a phrase stands.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    hits = votes(pick(documents, "doc_id", "text"), notice_runs(spark, phrases, notices)).checkpoint()
    found = spans(hits.where("notice > 0"))
    whole = F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE)
    close = F.col("last_word") - F.col("first_word") + 1 <= MOST_LENGTH * F.col("length")
    kept = found.where(whole & close)
    ends = hits.where("notice = 0").select("doc_id", "text_key", F.col("at").alias("n_words"))
    base = F.col("exact")
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.collect_set(labels)))
    return (
        kept.unionByName(ends, allowMissingColumns=True)
        .groupBy("doc_id", "text_key")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.count("n_words").alias("copies"),
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
            joined(F.when(base, F.col("label"))).alias("base_labels"),
            joined("label").alias("labels"),
            F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        )
        .withColumn("_", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
        .drop("_", "copies", "text_key")
    )
