"""Dense row numbers over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import stage_table

#: Rows of (task, groups, shift) that are sent to every task at most.
BROADCAST_ROWS = 100_000


def number_rows(df: DataFrame, order_by: list[str | Column] | None = None, within: list[str] | None = None,
                name: str = "position") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in the given order (any, without one), starting anew for each value of ``within``.

    A range shuffle sorts the rows across tasks, and each task's rows get
    increasing ids. One row per task and group then suffices to turn these ids
    into dense numbers. End ``order_by`` with a column of many distinct values:
    rows equal in every order column share a task. The numbered rows are
    written to the shared checkpoint folder, because a repeated range shuffle
    may cut the tasks elsewhere.
    """
    within = within or []
    keys = [*within, *(order_by or [])]
    ranked = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
    ids = stage_table(ranked.withColumn("_id", F.monotonically_increasing_id()), "numbered")
    # Row ids hold the task number above their lowest 33 bits.
    ids = ids.withColumn("_task", F.shiftright("_id", 33))
    runs = ids.groupBy("_task", *within).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    runs = runs.select(F.col("_task").alias("_t"), *[F.col(c).alias(f"_w{i}") for i, c in enumerate(within)],
                       (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = F.col("_task") == F.col("_t")
    for i, c in enumerate(within):
        same = same & F.col(c).eqNullSafe(F.col(f"_w{i}"))
    # One row per task, or per group and task that holds it: small unless there are very many groups.
    if runs.count() <= BROADCAST_ROWS:
        runs = F.broadcast(runs)
    return ids.join(runs, same).withColumn(name, F.col("_id") + F.col("_shift")).select(*df.columns, name)
