"""Chat training texts from trees of replies.

Messages form trees: each names the message it answers. Every root-to-leaf path
is a possible conversation. Self-joins that double their reach each time add up
the scores along all paths, so a thread of any length takes few rounds; the
best branches of each tree are then walked back and written out with a template.

The template marks where turns begin and end. Control strings that a text
itself contains are escaped and come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import stage_table

#: A turn is OPEN, role, AFTER_ROLE, text, CLOSE.
OPEN, AFTER_ROLE, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
#: Goes in after every character that starts a control string of this or another template.
ESCAPE = "\u2060"
STARTS = ("<", "[")


def escape(text: Column) -> Column:
    """Break up whatever could be a control string, such as ``</s>`` or ``[INST]``."""
    for c in STARTS:
        text = F.replace(text, F.lit(c), F.lit(c + ESCAPE))
    return text


def unescape(text: Column) -> Column:
    """Undo ``escape`` exactly: each starting character is followed by one mark that ``escape`` put there."""
    for c in STARTS:
        text = F.replace(text, F.lit(c + ESCAPE), F.lit(c))
    return text


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages on the best root-to-leaf paths of each tree.

    ``messages`` has tree, id, parent (null at a root) and score; ids are unique
    in a tree. A path ranks by its mean score, then by length, then by leaf id. Returns
    tree, branch (1 is the best), id and depth (0 at the root). A message whose
    parent is missing starts a path of its own; messages that answer each other
    in a circle lead to no root and are left out.
    """
    nodes = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = nodes.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    # up: the ancestor 2**round steps above; steps and total: messages and scores from there down to here.
    reach = stage_table(nodes.join(known, ["tree", "parent"], "left").select(
        "tree", "id", F.when(F.col("known"), F.col("parent")).alias("up"), F.lit(1).cast("long").alias("steps"),
        F.col("score").alias("total")), "reach")
    first, jumps = reach, [reach.select("tree", "id", "up")]
    left, before = reach.where("up is not null").count(), None
    while left and left != before:  # without progress, only circles are left
        above = reach.select("tree", F.col("id").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"),
                             F.col("total").alias("_total"))
        reach = stage_table(reach.join(above, ["tree", "up"], "left").select(
            "tree", "id", F.col("_up").alias("up"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total")), "reach")
        jumps.append(reach.select("tree", "id", "up"))
        left, before = reach.where("up is not null").count(), left
    answered = first.where("up is not null").select("tree", F.col("up").alias("id")).distinct()
    leaves = reach.where("up is null").join(answered, ["tree", "id"], "left_anti")
    order = Window.partitionBy("tree").orderBy((F.col("total") / F.col("steps")).desc(), F.col("steps").desc(), "id")
    chosen = leaves.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
    # Steps of 2**k, from large to small, reach every ancestor of a leaf exactly once.
    path = chosen.select("tree", "branch", "id")
    for jump in reversed(jumps):
        path = path.unionByName(path.join(jump.where("up is not null"), ["tree", "id"]).select(
            "tree", "branch", F.col("up").alias("id")))
        path = stage_table(path, "path")
    return path.join(reach.select("tree", "id", (F.col("steps") - 1).alias("depth")), ["tree", "id"])


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Write the best branches of each reply tree as one text each.

    Besides the columns of ``best_branches``, ``messages`` has role and text; null
    texts count as empty and null roles as ''. Returns tree, branch, n_turns, formatted (the
    whole text) and loss_spans: start and length, in characters, of each
    assistant text within it, which a training loss should cover.
    """
    path = best_branches(messages, branches)
    turns = path.join(messages.select("tree", "id", F.coalesce("role", F.lit("")).alias("role"),
                                      F.coalesce("text", F.lit("")).alias("text")), ["tree", "id"])
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(AFTER_ROLE))
    before = Window.partitionBy("tree", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.select("tree", "branch", "depth", F.col("role") == "assistant", head, escape(F.col("text"))).toDF(
        "tree", "branch", "depth", "loss", "head", "text")
    size = F.length("head") + F.length("text") + len(CLOSE)
    turns = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    whole = turns.groupBy("tree", "branch").agg(F.array_sort(F.collect_list(F.struct(
        "depth", "loss", "start", F.length("text").alias("length"), F.concat("head", "text", F.lit(CLOSE)).alias("turn")))).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: F.struct(t["start"], t["length"]))
    return whole.select("tree", "branch", F.size("turns").cast("long").alias("n_turns"),
                        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
                        spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs that a formatted conversation was written from."""
    parts = F.filter(F.split(formatted, r"<\|turn\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, AFTER_ROLE, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, AFTER_ROLE, -1), CLOSE, 1)).alias("text")))


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"])))


def threads(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), each answering the one before it.

    Turns that repeat follow each other in order of role and text; a null turn
    comes first. Conversations without an id are one tree, named ''.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order)
    return conversations.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("tree"), at.alias("id"),
        F.when(at > 1, at - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")
