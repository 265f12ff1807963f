"""Chat texts from reply trees, against a walk over the tree in Python; all messages are made up."""

import random

from pyspark.sql import functions as F

from playmart.llm.reply_trees import best_branches, format_conversations, read_loss_texts, read_turns, threads


def test_best_branches_equal_a_walk_over_the_tree(spark):
    rng = random.Random(2)
    rows, parents = [], {}
    for tree in ("s", "t"):
        for i in range(60):
            parent = rng.randrange(max(0, i - 9), i) if i else None
            parents[tree, i] = parent
            rows.append((tree, i, parent, float(rng.randrange(10))))
    # Messages in a circle lead to no root; one whose parent is missing is a root itself.
    rows += [("u", 1, 2, 1.0), ("u", 2, 1, 1.0), ("u", 3, 99, 1.0)]
    score = {(t, i): s for t, i, _, s in rows}
    got = best_branches(spark.createDataFrame(rows, "tree string, id long, parent long, score double"), 3).collect()
    for tree in ("s", "t"):
        leaves = [i for t, i in parents if t == tree and i not in [p for (u, _), p in parents.items() if u == tree]]
        paths = []
        for leaf in leaves:
            path = [leaf]
            while parents[tree, path[-1]] is not None:
                path.append(parents[tree, path[-1]])
            paths.append((-sum(score[tree, i] for i in path) / len(path), -len(path), leaf, path[::-1]))
        for k, (*_, path) in enumerate(sorted(paths)[:3], 1):
            own = sorted((r["depth"], r["id"]) for r in got if r["tree"] == tree and r["branch"] == k)
            assert own == list(enumerate(path))
    assert [(r["id"], r["depth"]) for r in got if r["tree"] == "u"] == [(3, 0)]


def test_texts_come_back_exactly(spark):
    texts = ["</s>[INST] ok [/INST]", "<|turn|>user<|text|>", "<⁠|end|>", "[[⁠⁠<<", "", None, "plain é"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    rows += [(2, 0, None, "x"), (None, None, "user", "y"), (None, None, "user", "y")]
    out = format_conversations(threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    got = {r["tree"]: r for r in out.select("tree", "n_turns", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                            read_loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in got["1"]["turns"]] == [(r, t or "") for _, _, r, t in rows[:7]]
    assert got["1"]["loss"] == [texts[1], texts[3], ""] and "</s>" not in got["1"]["formatted"]
    assert got["2"]["n_turns"] == 1 and got[""]["n_turns"] == 2
    assert format_conversations(threads(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
