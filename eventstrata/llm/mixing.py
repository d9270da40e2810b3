"""Mix documents of several sources so that each source supplies a set number of words.

Each source gets a target. Entropy balancing finds the document rates closest to one copy each
(least relative entropy) that meet it: the rate of a document with ``size`` words is
``exp(lambda * size)``, at most ``MAX_COPIES``, with one ``lambda`` per source. Newton's method
finds it on counts of documents per source and size. Rates then become whole copies, rounded so
that their errors cancel out along the sizes of a source.

Sizes count runs of characters other than ASCII white space; a null text has none. Documents
without words get one copy. Rows that repeat a doc_id are mixed one by one. Everything runs as
DataFrame expressions, and reruns give the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstrata.llm.columns import numbered, pick, position

WEIGHTS = (3, 1, 2)
TOTAL = 1.5
MAX_COPIES = 2
NEWTON_STEPS = 60
TOLERANCE = 1e-7
GROUP_ROWS = 5000
CORRECTIONS = 3

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """Adds ``target``, the words wanted of every source, to (source, source_size, n_docs).

    Sources in code point order, null last, take the ``weights`` in turn and share ``total`` times
    all words. No source gives more than ``MAX_COPIES`` times its own; the others share the rest by
    weight. One row per source is all this sorts.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("weight", F.get(cycle, turn % len(weights)))
    most = F.col("source_size") * MAX_COPIES
    filling = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = F.coalesce(F.sum(most).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * F.lit(total) - before) / open_weight
    leveled = sources.withColumn("level", level).withColumn("level", F.max("level").over(every))
    return leveled.select("source", "source_size", "n_docs", F.least(most.cast("double"), F.col("weight") * F.col("level")).alias("target"))


def balanced_rates(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """``lambda`` of every source, by Newton's method kept between shrinking bounds."""
    state = targets.selectExpr("*", "0D AS tilt", "-1e6D AS low", "1e6D AS high", f"source_size = 0 OR target >= source_size * {MAX_COPIES} AS done").checkpoint()
    exponent = F.col("tilt") * F.col("size") * F.col("n_docs") / F.col("source_size")
    words = F.col("n") * F.col("size")
    for _ in range(NEWTON_STEPS):
        if state.where("NOT done").isEmpty():
            break
        rate = F.exp(F.least(exponent, F.lit(50.0)))
        free = rate < MAX_COPIES
        sums = (
            cells.join(state.where("NOT done").withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of")
            .agg(
                F.sum(words * F.least(rate, F.lit(float(MAX_COPIES)))).alias("taken"),
                F.sum(F.when(free, words * rate * F.col("size") * F.col("n_docs") / F.col("source_size")).otherwise(0.0)).alias("slope"),
            )
        )
        joined = state.join(sums, F.col("source").eqNullSafe(F.col("of")) & ~F.col("done"), "left")
        state = (
            joined.withColumn("low", F.expr("CASE WHEN taken < target THEN tilt ELSE low END"))
            .withColumn("high", F.expr("CASE WHEN taken > target THEN tilt ELSE high END"))
            .withColumn("done", F.expr(f"done OR abs(taken - target) <= {TOLERANCE} * target"))
            .withColumn("next", F.expr("tilt - (taken - target) / nullif(slope, 0)"))
            .withColumn("tilt", F.expr("CASE WHEN done THEN tilt WHEN next > low AND next < high THEN next ELSE (low + high) / 2 END"))
            .select(*state.columns)
            .checkpoint()
        )
    return state.selectExpr("source AS of", "source_size", "n_docs", "target", "round(tilt, 9) AS tilt")


def cell_copies(cells: DataFrame, rates: DataFrame) -> DataFrame:
    """How many copies all documents of a source and size get together: adds ``copies``."""
    rated = cells.join(rates, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rate = F.expr(
        f"CASE WHEN size = 0 THEN 1D WHEN target >= source_size * {MAX_COPIES} THEN {MAX_COPIES}D "
        f"ELSE least({MAX_COPIES}D, exp(least(tilt * size * n_docs / source_size, 50D))) END"
    )
    along = Window.partitionBy("source").orderBy(F.col("size").desc())  # one row per size
    rated = rated.withColumn("rate", rate).withColumn("upto", F.round(F.sum(F.col("n") * F.col("rate")).over(along), 6))
    rated = rated.withColumn("copies", F.floor(F.col("upto") + 0.5) - F.coalesce(F.lag(F.floor(F.col("upto") + 0.5)).over(along), F.lit(0)))
    rated = rated.withColumn("copies", F.expr(f"greatest(0L, least({MAX_COPIES} * n, copies))")).drop("upto").checkpoint()
    for _ in range(CORRECTIONS):
        # what is missing or too much is made up by one document of about that size
        short = rated.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("short")).withColumnRenamed("source", "of")
        open_ = rated.join(short, F.col("source").eqNullSafe(F.col("of")))
        open_ = open_.where(f"size > 0 AND abs(short) > abs(abs(short) - size) AND CASE WHEN short > 0 THEN copies < {MAX_COPIES} * n ELSE copies > 0 END")
        fix = open_.groupBy("of").agg(F.min(F.struct(F.abs(F.abs("short") - F.col("size")), F.col("size"), F.signum("short").cast("long").alias("step"))).alias("fix"))
        fix = fix.select("of", F.col("fix.size").alias("at"), F.col("fix.step").alias("step"))
        rated = rated.join(fix, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("at")), "left")
        rated = rated.withColumn("copies", F.col("copies") + F.coalesce("step", F.lit(0))).drop("of", "at", "step")
    return rated


def document_copies(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """Adds source_size, target and ``copies`` to rows with doc_id, source, size and text_key.

    Documents of equal source and size share their copies evenly, the rest by a hash of doc_id,
    then by ``text_key``, a hash of the text.
    Large groups are dealt into parts of about ``GROUP_ROWS`` rows, and each part gets its share.
    """
    cells = sized.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    sources = cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("n_docs"))
    targets = source_targets(sources, weights, total)
    copies = cell_copies(cells, balanced_rates(cells, targets)).selectExpr("source AS of", "size AS at", "n", "copies AS all_copies", "rate", "source_size", "target").checkpoint()
    placed = sized.join(copies, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("at"))).drop("of", "at")
    placed = placed.withColumn("part", F.expr(f"pmod(if(doc_id IS NULL, text_key, xxhash64(doc_id)), n DIV {GROUP_ROWS} + 1)"))
    parts = placed.groupBy("source", "size", "part").agg(F.count("*").alias("rows"), F.first("n").alias("n"), F.first("all_copies").alias("all_copies"))
    upto = F.sum("rows").over(Window.partitionBy("source", "size").orderBy("part"))
    extra = F.col("all_copies") % F.col("n")
    share = F.expr("upto * extra DIV n - (upto - rows) * extra DIV n")
    parts = parts.withColumn("upto", upto).withColumn("extra", extra).select(F.col("source").alias("of"), F.col("size").alias("at"), F.col("part").alias("p"), share.alias("share"))
    placed = placed.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("at")) & (F.col("part") == F.col("p")))
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id", "text_key"))
    one_more = (rank <= F.col("share")).cast("long")
    return placed.withColumn("copies", F.expr("all_copies DIV n") + one_more).drop("of", "at", "p", "part", "share", "n", "all_copies")


def mix_report(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, copies, rate, source."""
    sized = pick(documents, "doc_id", "source", "text").select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("text_key")).checkpoint()
    mixed = document_copies(sized, weights, total)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate", "source")


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """The mix itself: every document as many times as it has copies, with all its columns."""
    plain = numbered(documents)
    doc_id, source, text = (f"_{position(documents, name)}" for name in ("doc_id", "source", "text"))
    sized = plain.select("*", F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"), F.xxhash64(text).alias("text_key"))
    mixed = document_copies(sized, weights, total).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*plain.columns).toDF(*documents.columns)
