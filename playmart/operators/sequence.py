"""Relate each event to the next one in its group without sorting a whole
group in one task.

A window over ``partitionBy(user).orderBy(ts)`` puts all of a user's history in
one task; a heavy listener makes that task a straggler. Here each group is cut
into chunks that follow the ordering (a UTC day of the event time, say). The
window runs within (group, chunk); the last row of each chunk then learns the
first row of the group's next non-empty chunk from a per-chunk summary that has
one row per (group, chunk), which is tiny by comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, group: Sequence[str], order: Sequence[Column], chunk: Column,
              carry: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``<prefix><c>`` for each ``c`` in ``carry``: that column's value in the
    next row of the same group, ordered by ``order`` (ascending); null for the
    group's last row. ``<prefix>exists`` tells whether a next row exists.

    ``chunk`` must not decrease along ``order`` (for example the day of the
    first ordering column). Rows tying on all of ``order`` are ordered by the
    carried columns so the result does not depend on input order.
    """
    group = list(group)
    okeys = [f"_o{i}" for i in range(len(order))]
    ckeys = [f"_c{i}" for i in range(len(carry))]
    base = df.withColumns({**{k: o for k, o in zip(okeys, order)},
                           **{k: F.col(c) for k, c in zip(ckeys, carry)},
                           "_chunk": chunk})
    sort = [*okeys, *ckeys]
    w = Window.partitionBy(*group, "_chunk").orderBy(*sort)
    local = base.withColumns({**{f"_n{i}": F.lead(k).over(w) for i, k in enumerate(ckeys)},
                              "_has_next": F.lead(F.lit(True)).over(w).isNotNull()})

    firsts = (base.groupBy(*group, "_chunk")
              .agg(F.min(F.struct(*[F.col(k) for k in sort])).alias("_first")))
    wc = Window.partitionBy(*group).orderBy("_chunk")
    follow = (firsts.select(*group, "_chunk", F.lead("_first").over(wc).alias("_next_first"))
              .where(F.col("_next_first").isNotNull()))

    inner = local.where(F.col("_has_next"))
    last = (local.where(~F.col("_has_next")).drop(*[f"_n{i}" for i in range(len(carry))])
            .join(follow, [*group, "_chunk"], "left")
            .withColumns({f"_n{i}": F.col(f"_next_first.{k}") for i, k in enumerate(ckeys)})
            .withColumn("_has_next", F.col("_next_first").isNotNull())
            .drop("_next_first"))
    both = inner.unionByName(last)
    out = both.withColumns({f"{prefix}{c}": F.col(f"_n{i}") for i, c in enumerate(carry)})
    out = out.withColumnRenamed("_has_next", f"{prefix}exists")
    return out.drop(*okeys, *ckeys, "_chunk", *[f"_n{i}" for i in range(len(carry))])
