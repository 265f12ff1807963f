"""Training-data operators against plain Python, on small rows made up for the test and on held-out documents."""

import collections
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import jobs
from playmart.llm.decontamination import drop_leaks, find_leaks
from playmart.llm.fingerprints import add_codes, likeness, packed, unpacked
from playmart.llm.language_model import score_texts
from playmart.llm.licenses import license_report
from playmart.llm.packing import bucket_boundaries, pack
from playmart.llm.quality import fit_quality, score_quality
from playmart.llm.sharding import assign_shards, read_shard, write_shards
from playmart.llm.training_order import byte_encoder, permute, rank_encoder, read_from, training_shards, write_shard_files

# Made up: nulls, empty and blank texts, repeats, a long text, and columns named like the operators' own.
ODD = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, None, None), (3, "", "y"), (None, " \n\t ", "z"),
       (4, "É é 3.5 km <s>", "w"), (5, "word " * 20000, "v")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, score string").withColumn("slot", F.lit("taken"))


def test_language_model_counts_and_probabilities(spark, odd):
    got = score_texts(odd, F.col("doc_id") == 5).collect()
    assert len(got) == len(ODD)
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    seen = collections.Counter(t for doc, text, _ in ODD if doc != 5 for t in tokens(text))
    n, v = sum(seen.values()), len(seen)
    base = collections.Counter()
    for doc, text, _ in ODD:
        base[doc, len(tokens(text)), round(sum(math.log10((seen[t] + 1) / (n + v + 1)) for t in tokens(text)), 5)] += 1
    assert collections.Counter((r["doc_id"], r["n_tokens"], round(r["base_score"], 5)) for r in got) == base
    assert {r["train_tokens"] for r in got} == {n}
    assert score_texts(odd.limit(0), F.lit(False)).count() == 0


def test_language_model_probabilities_sum_to_one(spark):
    """After one word, the probabilities of all known tokens and of an unknown one sum to one."""
    training = ["p q p r", "q p q", "r"]
    rows = [(i, t) for i, t in enumerate(training)] + [(10 + i, f"p {w}") for i, w in enumerate("pqrz")] + [(20, "p")]
    got = {r["doc_id"]: r["score"] for r in score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 10).collect()}
    ends = {r["doc_id"]: r["score"] for r in score_texts(
        spark.createDataFrame(rows[:3] + [(30 + i, w) for i, w in enumerate("pqrz")], "doc_id long, text string"),
        F.col("doc_id") >= 10).collect()}
    # "p" alone is p and an end; "p w" less what follows "w" is p and w.
    start = math.log10((3 + 1) / (11 + 4 + 1))
    total = 10 ** (got[20] - start)
    for i, w in enumerate("pqrz"):
        alone = math.log10(({"p": 3, "q": 3, "r": 2, "z": 0}[w] + 1) / 16)
        total += 10 ** (got[10 + i] - start - (ends[30 + i] - alone))
    assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_equals_plain_python(spark, monkeypatch, order):
    """Every score follows from counts of word sequences, however texts are dealt out to chunks and buckets."""
    from playmart.llm import language_model
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 300)
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 20)
    rng = random.Random(8)
    texts = {i: " ".join(rng.choices("the cat sat on a mat É zebra".split(), [9, 5, 4, 3, 3, 2, 1, 1], k=rng.randint(0, 40)))
             for i in range(80)}
    tokens = {i: [*t.split(), None] for i, t in texts.items()}
    seen = collections.Counter(tuple(t[i:i + size]) for d, t in tokens.items() if d % 5
                               for size in range(1, order + 1) for i in range(len(t) - size + 1))
    alone = [count for run, count in seen.items() if len(run) == 1]

    def weight(state, word):
        """The arc for ``word`` from ``state``, or what its failure arcs lead to."""
        if not state:
            return (seen[word,] + 1) / (sum(alone) + len(alone) + 1)
        k = language_model.SMOOTHING
        return (seen[*state, word] + k * weight(state[1:], word)) / (seen[state] + k)

    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    for r in score_texts(df, F.col("doc_id") % 5 == 0, order).collect():
        t = tokens[r["doc_id"]]
        want = sum(math.log10(weight(tuple(t[max(0, i - order + 1):i]), w)) for i, w in enumerate(t))
        assert r["score"] == pytest.approx(want)


def test_language_model_counts_beyond_32_bits():
    import numpy as np
    import pyarrow as pa
    from playmart.llm.language_model import _counted, _totals
    keys = [np.array([3, 5], np.uint64), np.array([3], np.uint64)]
    answers, _ = _totals(keys, [np.array([2**32 - 1, 1], np.uint32).tobytes(), np.array([9], np.uint32).tobytes()])
    table = pa.table({"bucket": [1], "words": [answers[0]]})
    assert _counted(table, "words", np.array([0, 0, 2])).tolist() == [2**32 + 8, 1]


def test_held_out_texts_gain_from_the_model(spark, data):
    held = jobs.corpus_language_scores(spark, str(data / "sf0.01")).where("held_out")
    gain = held.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.1


def test_quality_on_held_out_labels(spark, data):
    root = data / "sf0.1"
    labels = spark.read.parquet(str(root / "labels.parquet"))
    got = jobs.text_quality_scores(spark, str(root)).where("held_out").join(labels, "doc_id")
    right, n = got.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("quality")).first()
    assert n > 500 and right > 0.97


def test_quality_does_not_fade_with_length(spark, data):
    """Good held-out texts, joined into texts of 2 MB and more, still count as good; bad ones as bad."""
    root = data / "sf0.1"
    docs = spark.read.parquet(str(root / "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(str(root / "labels.parquet"))
    model = fit_quality(docs, labels, jobs.fold(4) != 2)
    held = docs.join(labels.where(jobs.fold(4) == 2), "doc_id").where("text <> ''")
    joined = held.groupBy("quality").agg(F.array_join(F.collect_list("text"), "\n").alias("text")).select(
        "quality", F.expr("repeat(text, cast(ceil(2.1e6 / length(text)) as int))").alias("text"))
    for r in score_quality(joined, model).select("quality", "score", F.length("text").alias("n")).collect():
        assert r["n"] > 2_000_000 and (r["score"] >= 0.7) == (r["quality"] == 1), r


def test_quality_of_odd_texts(spark, odd):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = odd.select("doc_id", "text", "slot")
    assert {r["score"] for r in score_quality(docs, fit_quality(docs, none, F.lit(True))).collect()} == {0.5}
    few = spark.createDataFrame([(1, 1), (4, 0), (5, None), (None, 1)], "doc_id long, quality int")
    got = score_quality(docs, fit_quality(docs, few, F.lit(True))).collect()
    assert len(got) == len(ODD) and all(0 <= r["score"] <= 1 for r in got)


def test_shards_fit_their_limit(spark, odd):
    docs = odd.unionByName(spark.range(100, 900).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.col("id").cast("int")).alias("text"), F.lit("").alias("score"),
        F.lit("").alias("slot"))).unionByName(odd.where("doc_id = 1").crossJoin(spark.range(500)).drop("id"))
    got = assign_shards(docs, 3000).toPandas()
    assert len(got) == len(ODD) + 800 + 1000 and got.n_bytes.sum() == docs.agg(F.sum(F.octet_length("text"))).first()[0]
    sizes = got.groupby("shard").n_bytes.agg(["sum", "size"])
    assert ((sizes["sum"] <= 3000) | (sizes["size"] == 1)).all()
    assert (got.groupby("shard").n_bytes.transform("sum") == got.shard_bytes).all()
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    # A shard's sibling prefix was too large together with it.
    assert assign_shards(docs, 10**9).select("shard").distinct().collect() == [("",)]


def test_written_shards_hold_their_documents(spark, odd, tmp_path):
    path = str(tmp_path / "shards")
    directory = write_shards(odd, 100, path).collect()
    assert sum(r["shard_docs"] for r in directory) == len(ODD) and len(directory) > 1
    rows = []
    for r in directory:
        found = read_shard(spark, path, r["shard"]).select(odd.columns).collect()
        assert len(found) == r["shard_docs"] and sum(len((x["text"] or "").encode()) for x in found) == r["shard_bytes"]
        rows += found
    assert collections.Counter(rows) == collections.Counter(odd.collect())


def test_boundaries_have_the_least_padding():
    rng = random.Random(3)
    for _ in range(30):
        counts = {rng.randrange(1, 40): rng.randrange(1, 9) for _ in range(rng.randrange(1, 9))}
        lengths, k = sorted(counts), rng.randrange(1, 5)
        cost = lambda ends: sum(n * (min(e for e in ends if e >= x) - x) for x, n in counts.items())
        import itertools
        best = min(cost([*c, lengths[-1]]) for r in range(k) for c in itertools.combinations(lengths[:-1], r))
        ends = bucket_boundaries(counts, k)
        assert len(ends) <= k and cost(ends) == best
    assert bucket_boundaries({}, 3) == []


def test_batches_hold_whole_texts(spark, odd):
    got = pack(odd, budget=1000, longest=300, buckets=4).toPandas()
    whole = got.sort_values("piece").groupby("doc_id", dropna=False).text.agg("".join)
    assert whole[5] == "word " * 20000 and whole[4] == ODD[5][1] and whole[1] == ODD[0][1] * 2
    assert (got.n_tokens <= got.bucket_length).all()
    batches = got.groupby(["bucket_length", "batch"])
    assert all(n * length <= 1000 for (length, _), n in batches.size().items())
    assert not got.duplicated(["bucket_length", "batch", "slot"]).any()
    assert pack(odd.limit(0)).count() == 0


def test_a_very_long_text_is_packed_whole(spark):
    # Made up: 4 million words, after white space.
    text = " \n" + "word of, text\t " * 1_300_000
    rows = pack(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("piece").collect()
    assert "".join(r["text"] for r in rows) == text
    assert sum(r["n_tokens"] - 1 for r in rows) == 3_900_001 and {r["n_tokens"] for r in rows[:-1]} == {4096}


def test_batches_of_a_folder_hold_all_texts(spark, data):
    root = data / "sf0.001"
    size = F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    whole = spark.read.parquet(str(root / "documents.parquet")).agg(size).first()[0]
    assert jobs.packed_batches(spark, str(root)).agg(size).first()[0] == whole > 0


def test_permutation_and_resumed_reads(spark, odd):
    for n in (1, 2, 3, 100, 4097):
        assert sorted(permute(np.arange(n), n, 7).tolist()) == list(range(n))
    shards = training_shards(odd.repartition(2), key=7, length=64, slots=10)
    rows = shards.orderBy("shard").collect()
    assert all(r["n_sequences"] == 10 for r in rows[:-1]) and [r["first_slot"] for r in rows] == [10 * i for i in range(len(rows))]
    ids = np.frombuffer(b"".join(bytes(r["tokens"]) for r in rows), np.uint16)
    assert (ids < 256).sum() == sum(len((t or "").encode()) for _, t, _ in ODD)
    later = read_from(shards, 25, length=64, slots=10).collect()
    assert b"".join(bytes(r["tokens"]) for r in later) == ids[25 * 64:].tobytes()
    assert training_shards(odd.limit(0), key=1).count() == 0


def test_training_files_can_be_read_at_any_slot(spark, tmp_path):
    # Made-up texts, with bytes of every kind in their ids.
    docs = spark.createDataFrame([(i, chr(i * 37 % 3000 + 1) * (i * 7 % 90) + "\n\r") for i in range(200)], "doc_id long, text string")
    shards = training_shards(docs, key=5, length=16, slots=8).persist()
    path = tmp_path / "files"
    write_shard_files(shards, str(path))
    for r in read_from(shards, 0, 16, 8).collect():
        file, = path.glob(f"shard={r['slot'] // 8}/part-*")
        with open(file, "rb") as f:
            f.seek(r["slot"] % 8 * 32)
            assert f.read(32) == bytes(r["tokens"])


def test_cached_words_encode_like_whole_texts(data):
    import os
    from pathlib import Path
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of rank files")
    ranks = Path(folder, "byte_bpe_50k.tiktoken").read_bytes()
    encode = rank_encoder(ranks)
    import base64

    import tiktoken
    from playmart.llm.training_order import SPLIT
    own = tiktoken.Encoding("t", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
        base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})
    for text in ["", " ", "a  b", "it's 12 km. it's 12 km.\n New line", " lead", "trail ", "Éa\tb c", "x \n y", "don't don't"]:
        assert encode(text).tolist() == own.encode_ordinary(text)
    assert bytes(byte_encoder()("é").astype(np.uint8)) == "é".encode()


def test_leaks_with_other_values(spark, odd):
    # Made up: a question as it stands, with other values, with unsteady values, and a short one.
    question = "A train leaves Boston at 60 mph and after 3 hours it meets Anna who left at 60 mph too; how far did it go by then?"
    items = spark.createDataFrame([(1, question), (2, "seven lonely wizards ride"), (3, None), (4, "1 2 3 4 5 6 7 8 9"),
                                   (5, "El ñandú corrió más allá del río según él")],
                                  "item_id long, text string")
    other = question.replace("60", "75.5").replace("Boston", "Oslo").replace("Anna", "Olav").replace("3", "12")
    mixed = "A train leaves Boston at 61 mph and after 62 hours it stops. " * 3
    docs = spark.createDataFrame([(10, "So: " + question + " Yes."), (11, "intro words here " + other), (12, mixed), (13, None),
                                  (14, "The SEVEN lonely wizards ride on"), (15, "9 8 7 6 5 4 3 2 1 0 1 2"), (16, question[:40]),
                                  (17, "¡EL ÑANDÚ CORRIÓ MÁS ALLÁ DEL RÍO SEGÚN ÉL!")],
                                 "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["exact"] for r in find_leaks(docs, items).collect()}
    assert got == {(10, 1): True, (11, 1): False, (14, 2): True, (17, 5): True}
    assert {r["doc_id"] for r in drop_leaks(docs, items).collect()} == {12, 13, 15, 16}
    assert drop_leaks(odd, items).count() == len(ODD) and find_leaks(odd, items.limit(0)).count() == 0


def test_leaks_in_documents_that_repeat_a_question(spark):
    # Made up: exercise sheets that hold a question several times, with other numbers each time.
    question = ("Tom buys 14 red apples and 35 green pears at the market, then gives 6 of them away to his sister. "
                "How many pieces of fruit does he still have in the basket?")
    def other(a, b, c):
        return question.replace("14", str(a)).replace("35", str(b)).replace(" 6 ", f" {c} ")
    many = [other(20 + i, 90 - i, 3 + 7 * i % 11) for i in range(12)]
    longer = [q.replace("red apples", "very red apples") for q in many]
    sheets = [question + " " + other(21, 18, 9), other(90, 2, 71) + " " + question, " ".join(many), "\n".join([*many, question]),
              " ".join(longer)]
    docs = spark.createDataFrame(list(enumerate(sheets)), "doc_id long, text string")
    got = {r["doc_id"]: r["exact"] for r in find_leaks(docs, spark.createDataFrame([(1, question)], "item_id long, text string")).collect()}
    assert got == {0: True, 1: True, 2: False, 3: True, 4: False}


def test_leaks_of_questions_without_a_template(spark):
    # Made up: sums and other questions of few words.
    items = ["What is 17 * 23 + 5?", "Evaluate log 8", "1 2 3 4 5 6 7 8 9 10", "7 7 7 7 7 7 7 7 7 7"]
    docs = ["Warm up. What is 17*23 + 5? Answer: 396", "So, EVALUATE log 8.", "0 1 2 3 4 5 6 7 8 9 10 11", "What is 17 + 23 * 5?",
            "Evaluate log 8.5 now", "1 2 3 4 5 6 7 8 and 2 3 4 5 6 7 8 9 10", "7 7 7 7 7 7 7 7 7", "7 " * 10]
    table = lambda texts, name: spark.createDataFrame(list(enumerate(texts)), f"{name} long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in find_leaks(table(docs, "doc_id"), table(items, "item_id")).collect()}
    assert got == {(0, 0), (1, 1), (2, 2), (7, 3)}


def test_license_phrases_and_statements(spark, odd):
    # Made up license lines.
    texts = ["Released under the MIT License. mit license", "Licensed under the Apache License, Version 2.0.",
             "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
             "SPDX-License-Identifier: BSD-3-Clause", "we license nothing", None, "mit licenses; GENERAL public\nlicense"]
    got = [tuple(r)[1:] for r in license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
           .orderBy("doc_id").collect()]
    assert [(r[0], r[1], r[2], r[3], r[4]) for r in got] == [
        (7, 2, 3, 5, "mit"), (8, 1, 3, 3, "apache"), (12, 1, 7, 7, "gpl"), (7, 0, None, None, ""), (6, 0, None, None, ""),
        (3, 0, None, None, ""), (0, 0, None, None, ""), (5, 1, 2, 2, "gpl")]
    assert [r[5] for r in got[:6]] == ["mit", "apache,apache-2.0", "gpl,gpl-3.0", "cc-by-nc-4.0", "bsd-3-clause", ""]
    assert license_report(odd).count() == len(ODD)


def test_licenses_named_without_the_word(spark):
    # Made up license lines.
    texts = {"Released under the GPLv3": "gpl-3.0", "(c) Ann. Distributed under CC BY-SA 4.0.": "cc-by-sa-4.0",
             "This tool uses the GPLv3 license": "gpl-3.0", "the GPLv2 license": "gpl-2.0", "an AGPLv3 license": "agpl-3.0",
             "Released under the Beer-ware license": "beerware", "Beerware license": "beerware", "we released it under pressure": ""}
    got = license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in got] == list(texts.values())


def test_licenses_by_their_own_text_and_expressions(spark):
    # Made up lines around the public texts of well-known licenses.
    texts = {
        "The paper was published by MIT in 2004.": "", "Standards are published by W3C.": "", "Best used with Ruby.": "",
        "Released under MIT.": "mit", "License: MIT": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
        "documentation files (the \"Software\"), to deal": "mit",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that": "isc",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation, either version 3 of the License": "gpl,gpl-3.0",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
        "SPDX-License-Identifier: GPL-2.0-or-later AND (ISC OR BSD-3-Clause) and more": "bsd-3-clause,gpl-2.0,isc",
        "SPDX-License-Identifier: Zlib or so": "zlib", "This or Apache 2.0 and MIT, no license": ""}
    got = license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert {t: r["labels"] for t, r in zip(texts, got)} == texts


def test_license_phrases_equal_plain_python(spark, data):
    """Places of phrases in all documents."""
    docs = spark.read.parquet(f"{data}/sf0.01/documents.parquet").select("doc_id", "text")
    phrases = [["mit", "license"], ["apache", "license"], ["general", "public", "license"]]
    want = {}
    for doc, text in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        starts = [i for i in range(len(words)) for p in phrases if words[i:i + len(p)] == p]
        want[doc] = (len(words), len(starts), min(starts, default=None), max(starts, default=None))
    got = license_report(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_fingerprints_estimate_likeness(spark, odd):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = []
    for i in range(60):
        a = [word() for _ in range(rng.choice([3, 12, 80, 500]))]
        b = a[:len(a) * i // 60] + [word() for _ in range(10)]
        rows.append((" ".join(a), "\n".join(b)))
    df = add_codes(add_codes(spark.createDataFrame(rows, "a string, b string"), "a", "x"), "b", "y")
    got = df.select("a", "b", likeness(F.col("x"), F.col("y")).alias("near"), (unpacked(packed(F.col("x"))) == F.col("x")).alias("same"))
    sets = lambda t: (lambda w: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))})(t.split())
    errors = [r["near"] - len(sets(r["a"]) & sets(r["b"])) / len(sets(r["a"]) | sets(r["b"])) for r in got.collect()]
    assert abs(np.mean(errors)) < 0.03 and np.abs(errors).max() < 0.25
    assert all(r["same"] for r in got.collect())
    codes = add_codes(odd).collect()
    assert [len(r["codes"]) for r in codes] == [0 if not (t or "").strip() else 128 for _, t, _ in ODD]
    assert codes[0]["codes"] == codes[1]["codes"]


def test_folds_follow_the_checksum_of_the_id(spark):
    got = spark.range(50).select(F.col("id").alias("doc_id")).select("doc_id", jobs.fold(7).alias("f")).collect()
    assert all(r["f"] == zlib.crc32(str(r["doc_id"]).encode()) % 7 for r in got)


def test_texts_stay_in_place_when_leaks_are_dropped(spark):
    question = "how many red apples does the old farmer sell at the market on monday"  # made up for the test
    docs = spark.createDataFrame([(1, f"so {question} then"), (2, "nothing of the kind")], "doc_id long, text string")
    kept = drop_leaks(docs, spark.createDataFrame([(1, question)], "item_id long, text string"))
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert [r["doc_id"] for r in kept.collect()] == [2]
