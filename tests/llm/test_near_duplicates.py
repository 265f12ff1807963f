"""Near duplicates against a comparison of all pairs, on texts made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from playmart.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, n_shingles string"


def brute_force(rows, width, percent):
    sets = []
    for _, text, _ in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, *_) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return {doc: (len(sets[i]), least[find(i)]) for i, (doc, *_) in enumerate(rows)}


def made_up_rows():
    """Chains of ever more edited copies, a shared passage, and texts without words."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = " ".join(word() for _ in range(12))
    texts = [None, "", " \n\t", "one", "ONE", "one two three", "One  two\nthree", "Éa éa"]
    for _ in range(12):
        words = [word() for _ in range(rng.choice([8, 40, 90]))]
        for _ in range(rng.choice([2, 3, 25])):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = word()
    texts += [passage + " " + " ".join(word() for _ in range(rng.choice([2, 3, 60]))) for _ in range(60)]
    texts.append(" ".join(word() for _ in range(30000)))
    rng.shuffle(texts)
    return [(i * 3, t, "other") for i, t in enumerate(texts)]


@pytest.mark.parametrize("block, short", [(2000, 32), (20, 5)])
def test_equals_all_pairs(spark, monkeypatch, block, short):
    monkeypatch.setattr(nd, "BLOCK", block)
    monkeypatch.setattr(nd, "SHORT_LIST", short)
    monkeypatch.setattr(nd, "HUBS", 4)
    rows = made_up_rows()
    got = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3), 4, 80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force(rows, 4, 80)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "a b c d e f g"
    rows = [(1, text, "x"), (1, text, "x"), (None, text, "y"), (None, None, None), (2, "other words here", "z"),
            (1, "quite another text", "w")]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = nd.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r["text"] or "" for r in kept.collect()) == ["", text, "other words here", "quite another text"]
    assert nd.near_duplicates(df.limit(0)).count() == 0


def test_full_table_matches_all_pairs(spark, data):
    docs = spark.read.parquet(str(data / "sf0.001" / "documents.parquet"))
    rows = [(r["doc_id"], r["text"], None) for r in docs.collect()]
    got = nd.near_duplicates(docs.withColumn("kept", F.lit(1)), 4, 80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force(rows, 4, 80)


def test_texts_move_once(spark):
    """Dropping near duplicates deals out the documents by one key, for the join as for repeated rows."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = nd.drop_near_duplicates(spark.createDataFrame([(1, "a b c d e f", "x"), (2, "other words", "y")], SCHEMA))
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2  # the documents and the keys of those that stay


def test_marked_hashes(spark):
    """Every wanted hash passes the bitmap, whatever its sign, and few others do."""
    rows = spark.range(-5000, 5000).select(F.xxhash64("id").alias("h"), "id")
    wanted = rows.where("id % 10 = 0").select(F.col("h").alias("w"))
    left = {r["id"] for r in nd._perhaps_in(rows, "h", wanted, "w").collect()}
    assert {i for i in range(-5000, 5000) if i % 10 == 0} <= left and len(left) < 1100


@pytest.mark.parametrize("short", [32, 5])
def test_shared_passages_do_not_join_groups(spark, monkeypatch, short):
    """Texts that share a passage with the next one are no candidates; only true copies are compared in full."""
    monkeypatch.setattr(nd, "SHORT_LIST", short)
    rng = random.Random(7)
    passages = [" ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(60)) for _ in range(41)]
    made_up = [(i, f"{passages[i]} {passages[i + 1]} {passages[i % 2]}") for i in range(40)]
    made_up.append((40, made_up[20][1] + " end"))
    compared, confirmed = [], nd._confirmed
    monkeypatch.setattr(nd, "_confirmed", lambda sets, *rest: compared.append(sets.count()) or confirmed(sets, *rest))
    got = {r["doc_id"]: r["component_id"] for r in nd.near_duplicates(spark.createDataFrame(made_up, "doc_id long, text string")).collect()}
    assert got == {i: 20 if i == 40 else i for i in range(41)} and compared == [2]
