"""SimHash fingerprints and their groups equal a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from playmart.llm import simhash
from playmart.llm.simhash import FEW_LOOKUPS, LONG_SEGMENTS, fingerprint, fingerprint_links, similar_fingerprints


def plain_fingerprint(text: str | None, width: int) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(codes, links):
    """Each code's smallest partner, by following links until nothing changes."""
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {c: find(c) for c in codes}


def near_pairs(codes):
    return [(a, b) for a in codes for b in codes if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]


@pytest.fixture(scope="module")
def codes():
    """Made-up fingerprints: single ones, chains of small steps, and a dense cloud around one value."""
    rng = random.Random(3)
    out = {rng.getrandbits(64) for _ in range(150)}
    for centre in list(out)[:30]:
        for flips in (1, 3, 4, 5, 8):
            out.add(centre ^ sum(1 << b for b in rng.sample(range(64), flips)))
    cloud = rng.getrandbits(64)
    out |= {cloud ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(150)}
    return sorted(c - 2**64 if c >= 2**63 else c for c in out | {0})


@pytest.mark.parametrize("segments", [FEW_LOOKUPS, LONG_SEGMENTS])
@pytest.mark.parametrize("crowded", [3, 10**6])
def test_links_equal_all_pairs(spark, codes, segments, crowded):
    df = spark.createDataFrame([(c,) for c in codes], "code long").repartition(4)
    found = {tuple(sorted(r)) for r in fingerprint_links(df, segments, crowded).collect()}
    pairs = near_pairs(codes)
    assert found <= set(pairs)
    if crowded > len(codes):
        assert found == set(pairs)
    assert groups(codes, found) == groups(codes, pairs)


@pytest.mark.parametrize("segments", [FEW_LOOKUPS, LONG_SEGMENTS])
def test_segments_cover_every_pair(segments):
    assert sum(bits for bits, _ in segments) == 64
    assert sum(radius + 1 for _, radius in segments) > simhash.DISTANCE


def test_fingerprints_equal_plain_python():
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "One two", "a b c d", "a b c d e", "É ÀB c d\x1ce f g\x0bh", "x" * 10**6,
             " ".join(rng.choices("alpha Beta gamma delta".split(), k=30000))]
    for width in (1, 4, 5):
        assert [fingerprint((t or "").encode(), width) for t in texts] == [plain_fingerprint(t, width) for t in texts]


def test_documents(spark, data):
    docs = spark.read.parquet(str(data / "sf0.001" / "documents.parquet")).select("doc_id", "text").collect()
    rows = [(r["doc_id"] + 10, r["text"], "x") for r in docs]
    rows += [(1, None, None), (2, "", "y"), (None, "  ", "y"), (3, docs[5]["text"], "y"), (3, docs[5]["text"], "y"), (None, "zz", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, code string").repartition(6)
    got = sorted(map(tuple, similar_fingerprints(df, 4).collect()), key=str)
    code = [plain_fingerprint(r[1], 4) for r in rows]
    root = groups(set(code), near_pairs(sorted(set(code))))
    first = {}
    for r, c in zip(rows, code):
        if r[0] is not None:
            first[root[c]] = min(first.get(root[c], r[0]), r[0])
    assert got == sorted(((r[0], f"{c:016x}", first.get(root[c])) for r, c in zip(rows, code)), key=str)


def test_empty_table(spark):
    assert similar_fingerprints(spark.createDataFrame([], "doc_id long, text string")).collect() == []
