"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import stage_table

#: Links that one task handles in later, smaller turns, about.
LINKS_PER_TASK = 500_000


def _tie_break(links, node, turn: int):
    return F.struct(links, F.xxhash64(node, F.lit(turn)).alias("r"), node.alias("to"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a``, ``b``) to one node of its component.

    Returns ``node`` and ``root``. In each turn every node points to the one with
    most links among itself and its neighbours, pointers are followed once more,
    and links are redrawn between the nodes pointed to. Wide groups meet in their
    centre at once, and long chains shrink by a constant share each turn, since
    nodes with equally many links are ranked at random. The links left are written
    to the shared checkpoint folder. Repeated links count once; a node linked only
    with itself, or with null, has no component.
    """
    left = stage_table(links.where("a <> b").distinct(), "links")
    nodes = left.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    pointers, turn = [], 0
    while rows := left.count():
        # Later turns are small; many tasks would only cost time.
        tasks = 8 + rows // LINKS_PER_TASK
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links_of = both.groupBy("a").agg(F.count(F.lit(1)).alias("n")).select(F.col("a").alias("b"), "n")
        near = (both.join(links_of, "b").groupBy("a")
                .agg(F.max(_tie_break(F.col("n"), F.col("b"), turn)).alias("m"), F.count(F.lit(1)).alias("n"))
                .select(F.col("a").alias("at"), F.greatest("m", _tie_break(F.col("n"), F.col("a"), turn))["to"].alias("to")))
        near = stage_table(near.coalesce(tasks), "pointers")
        step = near.join(near.select(F.col("at").alias("to"), F.col("to").alias("further")), "to").select(
            "at", F.col("further").alias("to"))
        step = stage_table(step.coalesce(tasks), "pointers")
        pointers.append(step)
        ends = [step.select(F.col("at").alias(c), F.col("to").alias(f"_{c}")) for c in ("a", "b")]
        left = stage_table(left.join(ends[0], "a").join(ends[1], "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
                           .where("a <> b").distinct().coalesce(tasks), "links")
        turn += 1
    out = nodes.withColumn("root", F.col("node"))
    for step in pointers:
        out = out.join(step, out["root"] == step["at"], "left").select("node", F.coalesce("to", "root").alias("root"))
    return out
