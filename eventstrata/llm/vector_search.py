"""Exact top-k search by inner product over integer vectors, block by block.

Vectors are dealt into shards of similar ones, and a shard into blocks with the largest and the
smallest value of every component. For a query they bound the score of any vector of the block.
Blocks are scored in order of their bounds until a bound falls below the query's k-th best score,
so that only blocks that cannot matter are left out. Queries come in groups, and every group
meets every shard once.

Components become ``floor(1024 * x)``. Vectors that are null or hold null or non-finite components
take no part; of vectors of different lengths, the missing components count as 0. A query does
not find rows with its own id. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventstrata.llm.columns import pick
from eventstrata.llm.sets import pack, unpack

SCALE = 1024
PIVOTS = 64
SHARD_ROWS = 8192
GROUP_ROWS = 1024
BLOCK_ROWS = 256


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, v array<long>) of the vectors that take part."""
    usable = "vec_id IS NOT NULL AND v IS NOT NULL AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    doubles = pick(vectors, "vec_id", "embedding").select(F.col("vec_id").cast("long").alias("vec_id"), F.expr("CAST(embedding AS array<double>)").alias("v"))
    return doubles.where(usable).select("vec_id", F.expr(f"transform(v, x -> CAST(floor({SCALE} * x) AS long))").alias("v"))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """List rows as a matrix, short rows filled with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def exact_type(*parts: np.ndarray) -> type:
    """float64 where every inner product is exact in it, which is much faster; else int64."""
    width = parts[0].shape[1]
    most = np.prod([float(np.abs(p).max(initial=0)) for p in parts]) * width
    return np.float64 if most < 2**53 else np.int64


def search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The k best (query_id, ids, scores) of a shard for each query."""
    kind = exact_type(rows, queries)
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    rows, queries = rows.astype(kind), queries.astype(kind)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1)
    for q, query in enumerate(queries):
        best_ids, best, kth = np.zeros(0, np.int64), np.zeros(0, kind), None
        for b in order[q]:
            if kth is not None and bounds[q, b] < kth:
                break
            block = slice(starts[b], starts[b] + BLOCK_ROWS)
            scores, found = rows[block] @ query, ids[block]
            keep = found != query_ids[q]
            if kth is not None:
                keep &= scores >= kth
            if keep.any():
                best_ids, best = np.append(best_ids, found[keep]), np.append(best, scores[keep])
                top = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[top], best[top]
                kth = best[-1] if len(best) == k else None
        yield int(query_ids[q]), best_ids, best.astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """One row per query and rank: query_id, rank, vec_id, score."""
    rows = integer_vectors(vectors).checkpoint()
    asked = integer_vectors(queries)
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    pivots = [r.v for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()]
    centres = np.array([p + [0] * (width - len(p)) for p in pivots] or [[0] * width], float)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.argmax(matrix(batch.column("v"), width) @ centres.T, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32))], names=["vec_id", "v", "pivot"])

    placed = rows.mapInArrow(nearest, "vec_id long, v array<long>, pivot int").checkpoint()
    counts = {r.pivot: r["count"] for r in placed.groupBy("pivot").count().collect()}  # at most PIVOTS rows
    shards, first = 0, []
    for pivot in range(len(centres)):
        first.append((shards, counts.get(pivot, 0) // SHARD_ROWS + 1))
        shards += first[-1][1]
    start, parts = (F.array(*[F.lit(x) for x in column]) for column in zip(*first))
    placed = placed.withColumn("shard", F.get(start, "pivot") + F.pmod(F.xxhash64("vec_id"), F.get(parts, "pivot")).cast("int"))
    groups = asked.count() // GROUP_ROWS + 1
    asked = asked.withColumn("team", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))

    def bundle(name: str):
        def build(table: pa.Table) -> pa.Table:
            ids, values = table["vec_id"].to_numpy(), matrix(table["v"], width)
            by = np.lexsort((ids, np.argmax(np.abs(values), 1)))
            return pa.table({name: pa.array([table[name][0].as_py()], pa.int32()), f"{name}_rows": pa.array([pack(values[by].reshape(-1))], pa.binary()), f"{name}_ids": pa.array([pack(ids[by])], pa.binary())})

        return build

    def bundles(frame: DataFrame, name: str) -> DataFrame:
        return frame.select("vec_id", "v", name).groupBy(name).applyInArrow(bundle(name), f"{name} int, {name}_rows binary, {name}_ids binary")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (ids,), (query_ids,) = unpack(row["shard_ids"], ("<i8",)), unpack(row["team_ids"], ("<i8",))
                (values,), (asked_values,) = unpack(row["shard_rows"], ("<i8",)), unpack(row["team_rows"], ("<i8",))
                for query, found, scores in search(ids, values.reshape(len(ids), width), query_ids, asked_values.reshape(len(query_ids), width), k):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), query)), pa.array(found), pa.array(scores)], names=["query_id", "vec_id", "score"])

    left = bundles(placed, "shard").withColumn("team", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = bundles(asked, "team").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = left.join(right, ["shard", "team"]).mapInArrow(score, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
