"""Competition ranks ("1 plus the number with more") without a global sort.

Ranking a million songs with a window orders them all in one task. The rank of
a value only depends on how many rows hold larger values, so we rank the
histogram of values instead: its size is bounded by sqrt(2 x total) when the
values are counts summing to the total, and the ranked histogram is broadcast
back to the rows by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, value: str, partition_by: Sequence[str] = (), name: str = "rank",
              max_rank: int | None = None) -> DataFrame:
    """Add ``name``: 1 + the number of rows in the same partition with a larger ``value``.

    With ``max_rank`` only rows ranked at most that are kept (ties kept too).
    """
    keys = list(partition_by)
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*keys).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = hist.select(*keys, value,
                        (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("int").alias(name))
    if max_rank is not None:
        ranks = ranks.where(F.col(name) <= F.lit(max_rank))
        return df.join(F.broadcast(ranks), [*keys, value], "inner")
    return df.join(F.broadcast(ranks), [*keys, value], "inner")
