"""Pick columns by exact name, whatever other columns a table carries.

Spark compares names without regard to case, so a table with both ``text`` and ``TEXT`` makes
``df["text"]`` ambiguous. The operators here take their inputs by exact name; of several columns
with the same exact name the first counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def numbered(df: DataFrame) -> DataFrame:
    """The same rows with columns named ``_0``, ``_1`` and so on."""
    return df.toDF(*[f"_{i}" for i in range(len(df.columns))])


def position(df: DataFrame, name: str) -> int:
    if name not in df.columns:
        raise ValueError(f"No column is named exactly {name!r}: {df.columns}")
    return df.columns.index(name)


def pick(df: DataFrame, *names: str, **renamed: str) -> DataFrame:
    """Only the named columns; ``new="old"`` renames one."""
    wanted = {n: n for n in names} | renamed
    plain = numbered(df)
    return plain.select([F.col(f"_{position(df, old)}").alias(new) for new, old in wanted.items()])
