"""Equi-joins whose left side may hold a few very hot keys.

A single track can account for a tenth of all plays, and one user id for a
third of a log. A plain shuffle join sends every row of such a key to one task.
Here the hot keys are found first with a map-side-combined count; each hot key
is then split into ``ceil(rows / rows_per_task)`` salts: its left rows are
spread over the salts by a hash of the whole row (deterministic, so a lost task
recomputes the same rows) and its right rows are copied once per salt. Cold
keys keep salt 0. Rows with a null key match nothing and are spread by their hash. The set of hot keys holds at most ``left rows /
rows_per_task`` entries, which bounds what is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 2_000_000


def hot_from_counts(counts: DataFrame, keys: Sequence[str], rows_per_task: int,
                    count_col: str = "_rows") -> DataFrame:
    """Keys whose row count reaches ``rows_per_task``, with their salt count, from
    a table of per-key counts (which may be far cheaper than the rows)."""
    return (counts.where(F.col(count_col) >= F.lit(rows_per_task))
            .select(*keys, F.ceil(F.col(count_col) / F.lit(rows_per_task)).cast("int").alias("_salts")))


def hot_keys(left: DataFrame, keys: Sequence[str], rows_per_task: int) -> DataFrame:
    """Keys of ``left`` holding at least ``rows_per_task`` rows, with their salt count."""
    counts = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return hot_from_counts(counts, keys, rows_per_task)


def salted_left_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                     right_keys: Sequence[str], how: str = "left",
                     rows_per_task: int = DEFAULT_ROWS_PER_TASK, hot: DataFrame | None = None) -> DataFrame:
    """``left`` joined to ``right`` where left_keys[i] == right_keys[i], nulls never matching.

    The result holds the columns of both sides (right key columns included);
    right columns must not clash with left ones. ``how`` is 'left' or 'inner'.
    ``hot`` may give the hot keys (left key names and ``_salts``) when they can
    be derived more cheaply than by counting ``left``.
    """
    left_keys, right_keys = list(left_keys), list(right_keys)
    if hot is None:
        hot = hot_keys(left.where(_all_not_null(left_keys)), left_keys, rows_per_task)
    hot_l = F.broadcast(hot)
    hot_r = F.broadcast(hot.select(*[F.col(lk).alias(rk) for lk, rk in zip(left_keys, right_keys)], "_salts"))

    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = (left.join(hot_l, left_keys, "left")
                   .withColumn("_salt", F.when(~_all_not_null(left_keys), F.hash(*left.columns))
                               .when(F.col("_salts").isNull(), F.lit(0))
                               .otherwise(F.pmod(row_hash, F.col("_salts")).cast("int")))
                   .select(*left.columns, "_salt"))
    salted_right = (right.where(_all_not_null(right_keys))
                    .join(hot_r, right_keys, "left")
                    .withColumn("_rsalt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
                    .drop("_salts"))
    # The join keys are renamed on the right so both sides keep their own names.
    renamed = {rk: f"_rk_{i}" for i, rk in enumerate(right_keys)}
    salted_right = salted_right.withColumnsRenamed(renamed)
    cond = [F.col(lk) == F.col(renamed[rk]) for lk, rk in zip(left_keys, right_keys)]
    cond.append(F.col("_salt") == F.col("_rsalt"))
    joined = salted_left.join(salted_right, cond, how)
    back = {v: k for k, v in renamed.items()}
    return joined.drop("_salt", "_rsalt").withColumnsRenamed(back)


def _all_not_null(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
