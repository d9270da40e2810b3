"""Numbering and running aggregates in a global order, without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row to one task. Here the rows are
range-partitioned and sorted by the order instead, tagged with their partition and stored,
each partition computes its own running values, and one small row per partition (its total)
yields the offset of every partition.
The offsets table has one row per partition, so broadcasting it is always safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventstrata.session import checkpoint_root

_PART = "_range_part"


def _with_partition(df: DataFrame, order: list[str]) -> DataFrame:
    """Rows sorted globally by ``order``, each tagged with the index of its sorted partition.

    The tagged rows are checkpointed (stored in the session's checkpoint folder) before use.
    The running values read them twice, once for per-partition totals and once for local
    running values, and adaptive execution may split or coalesce the sort's partitions
    differently for each reader; stored tags give both readers the same assignment. Partition
    indexes follow the sort order, since coalescing only merges neighbouring ranges.
    """
    checkpoint_root(df.sparkSession)
    return df.orderBy(*order).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)


def running_sums(df: DataFrame, order: list[str], columns: dict[str, str], exclusive: bool = False) -> DataFrame:
    """Add, for every ``value: out`` pair of ``columns``, ``out``: the sum of ``value`` over all
    rows up to this one in ``order``.

    ``order`` must be a total order (no ties). With ``exclusive`` the row's own value is left
    out. All sums share one sort and one offsets table, so the input is ordered once however
    many running sums are asked for.
    """
    parted = _with_partition(df, order)
    local_window = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    offset_window = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    names = list(columns.items())
    local = parted.withColumns({f"_local{i}": F.sum(v).over(local_window) for i, (v, _) in enumerate(names)})
    totals = parted.groupBy(_PART).agg(*[F.sum(v).alias(f"_total{i}") for i, (v, _) in enumerate(names)])
    offsets = totals.select(
        _PART,
        *[
            F.coalesce(F.sum(f"_total{i}").over(offset_window), F.lit(0)).alias(f"_offset{i}")
            for i in range(len(names))
        ],
    )
    result = local.join(F.broadcast(offsets), [_PART])
    outs = {}
    for i, (value, out) in enumerate(names):
        total = F.col(f"_offset{i}") + F.col(f"_local{i}")
        outs[out] = total - F.col(value) if exclusive else total
    helpers = [_PART] + [f"_{kind}{i}" for kind in ("local", "offset") for i in range(len(names))]
    return result.withColumns(outs).drop(*helpers)


def running_sum(df: DataFrame, order: list[str], value: str, out: str, exclusive: bool = False) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to this one in ``order``.

    ``order`` must be a total order (no ties). With ``exclusive`` the row's own value is left
    out.
    """
    return running_sums(df, order, {value: out}, exclusive)


def running_max(df: DataFrame, order: list[str], value: str, out: str, exclusive: bool = False) -> DataFrame:
    """Add ``out``: the largest non-null ``value`` among earlier rows (and this one, unless
    ``exclusive``) in ``order``; null when there is none."""
    parted = _with_partition(df, order)
    frame_end = -1 if exclusive else 0
    local_window = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = parted.withColumn("_local", F.max(value).over(local_window))
    totals = parted.groupBy(_PART).agg(F.max(value).alias("_total"))
    offsets = totals.withColumn(
        "_offset", F.max("_total").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))
    ).select(_PART, "_offset")
    result = local.join(F.broadcast(offsets), [_PART])
    best = F.greatest(F.col("_offset"), F.col("_local"))
    return result.withColumn(out, best).drop(_PART, "_local", "_offset")


def number_rows(df: DataFrame, order: list[str], out: str) -> DataFrame:
    """Add ``out``: 1, 2, ... in ``order`` (which must have no ties), as BIGINT."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    return running_sum(ones, order, "_one", out).drop("_one")
