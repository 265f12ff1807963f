"""Songs under several ids, shared accounts, published plays and compared builds, against plain Python."""

from __future__ import annotations

import hashlib
import hmac
import random
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.plans import canonical, concurrency
from playmart.sources.tables import read_input


def test_canonical_songs(spark):
    """Made-up records: a chain of close lengths, other spellings, and values that match nothing."""
    records = [("s1", "Song", "Band", 10.0), ("s2", " song ", "BAND", 10.01), ("s3", "SONG", "band", 10.02), ("s4", "song", "band", 10.04),
               ("s5", "Café", "x", 3.0), ("s0", "café", "X", 3.0), ("s6", None, "x", 3.0), ("s7", "t", None, 3.0),
               ("s8", "t", "u", None), ("s9", "t", "u", float("nan")), ("s9b", "t", "u", float("nan")), ("e1", "", "", 9.999), ("e2", "", "", 10.0),
               (None, "t", "u", 1.0), ("s1", "Song", "Band", 10.0), ("s4", "Other", "band", 7.0), ("zz", "other", "Band", 7.001)]
    records += [(f"r{i}", "run", "run", 50 + 0.009 * i) for i in range(150)]

    def form(t):
        return None if t is None else unicodedata.normalize("NFC", t).lower().strip()

    root = {r[0]: r[0] for r in records if r[0]}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in records:
        for b in records:
            if a[0] and b[0] and None not in (*a, *b) and form(a[1]) == form(b[1]) and form(a[2]) == form(b[2]) and abs(a[3] - b[3]) <= 0.01:
                x, y = sorted((find(a[0]), find(b[0])))
                root[y] = x
    size = Counter(map(find, root))
    df = spark.createDataFrame(records, "song_id string, title string, artist_name string, duration double").repartition(4)
    assert sorted(map(tuple, canonical.canonical_songs(df).collect())) == sorted((s, find(s), size[find(s)]) for s in root)


def test_shared_accounts(spark, data):
    """Made-up plays within two days, held against a list of what plays in every second."""
    rng = random.Random(9)
    start = 1_541_030_300
    rows = [(f"u{rng.randint(0, 7)}", rng.randint(0, 9), start + rng.randint(0, 3000), rng.choice([0.5, 30.9, 200.0, 7.0])) for _ in range(300)]
    rows += rows[:20] + [("one", 1, start, 50.0), ("one", 1, start + 9, 50.0), ("next", 1, start, 50.0), ("next", 2, start + 50, 50.0), ("", 1, start, 9.0),
                         ("", 2, start, 9.0), (None, 1, start, 9.0), ("bad", 1, start, float("nan")), ("bad", 2, start, float("inf")), ("bad", 3, start, None)]
    playing = defaultdict(lambda: defaultdict(set))
    for user, session, at, length in rows:
        if user and length is not None and 1 <= length < 1e9:
            for second in range(at, at + int(length)):
                playing[user][second].add(session)
    want = {}
    for user, seconds in playing.items():
        shared = {s: who for s, who in seconds.items() if len(who) > 1}
        if shared:
            want[user] = (len(set().union(*shared.values())), max(map(len, shared.values())), len(shared), min(shared))
    one = read_input(spark, str(data / "sf0.001"), "listen_events").limit(1)
    events = spark.createDataFrame(rows, "u string, s long, t long, l double").crossJoin(one).select(*[
        {"userId": F.col("u"), "sessionId": F.col("s"), "ts": F.col("t") * 1000, "length": F.col("l"), "page": F.lit("NextSong")}
        .get(c, F.col(c)).alias(c) for c in schemas.EVENT_COLUMNS])
    got = concurrency.shared_accounts(events).withColumn("first_overlap", F.unix_timestamp("first_overlap")).collect()
    assert {r["user_id"]: tuple(r)[1:] for r in got} == want and len(want) > 5
