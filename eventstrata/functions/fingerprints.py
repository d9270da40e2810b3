"""Order-independent fingerprints of row multisets.

Each row is hashed twice with xxhash64 under two seeds, together with a mask of its null
fields so that a null never hashes like a shifted value. The sums of the hashes over a group,
kept as exact DECIMAL(38,0) so nothing wraps, plus the row count, give a 128-bit fingerprint
that is equal for equal multisets and that partial aggregation computes map-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_mask(cols: list[str]) -> Column:
    mask = F.lit(0)
    for i, c in enumerate(cols):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return mask


def row_hashes(cols: list[str]) -> tuple[Column, Column]:
    mask = null_mask(cols)
    parts = [F.col(c) for c in cols] + [mask]
    h1 = F.xxhash64(*parts)
    h2 = F.xxhash64(F.lit("second-seed"), *parts)
    return h1, h2


def multiset_fingerprint_aggs(cols: list[str], prefix: str = "fp") -> list[Column]:
    h1, h2 = row_hashes(cols)
    return [
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
        F.sum(h1.cast("decimal(38,0)")).alias(f"{prefix}_h1"),
        F.sum(h2.cast("decimal(38,0)")).alias(f"{prefix}_h2"),
    ]
