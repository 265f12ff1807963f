"""Running totals per group without a window over the whole group.

Rows are cut into chunks that follow the ordering. Within a chunk a window
gives the local running total; a per-chunk summary (one row per group and
chunk) gives each chunk's offset. Their sum is the group's running total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total_before(df: DataFrame, group: Sequence[str], order: Sequence[str], chunk: Column,
                         value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group strictly before
    each row in ``order``. ``order`` must identify rows uniquely within a group
    and ``chunk`` must not decrease along it."""
    group = list(group)
    base = df.withColumn("_chunk", chunk)
    w = (Window.partitionBy(*group, "_chunk").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    local = base.withColumn("_local", F.coalesce(F.sum(value).over(w), F.lit(0)))
    totals = base.groupBy(*group, "_chunk").agg(F.sum(value).alias("_t"))
    wc = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_chunk", F.coalesce(F.sum("_t").over(wc), F.lit(0)).alias("_off"))
    return (local.join(offsets, [*group, "_chunk"])
            .withColumn(name, F.col("_off") + F.col("_local"))
            .drop("_chunk", "_local", "_off"))
