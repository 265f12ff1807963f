"""Near-duplicate documents by an inverted join over MinHash signatures.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``percent`` / 100. The search works in four steps.

1. Every text becomes its shingle set and a signature: for each of many hash
   functions (coordinates), the smallest hash in the set. Texts with equal sets
   are one class from here on.
2. Linked documents agree in at least ``threshold`` coordinates. So it suffices
   to post each class under a prefix of its coordinate values, rarest first:
   any two that agree so often share a posting there. Values that very many
   documents have, such as those of a common line, come last and are skipped.
3. Classes that collide in several postings and agree in enough coordinates form
   candidate groups. Texts that only share passages thus stay apart, however
   many there are. Inside a group, pairs above the threshold are
   confirmed on full shingle sets. Large groups are dealt out in blocks.
4. Links form components; the smallest document id names each.

The prefix order only decides the work, never the result.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import hashing
from playmart.operators.components import connected_components
from playmart.session import stage_table

COORDINATES = 96
_RNG = np.random.default_rng(417)
_FACTORS = _RNG.integers(1, 2**32, (COORDINATES, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, (COORDINATES, 1), dtype=np.uint32)
#: A value is frequent from this share of all documents on; this bounds the table of frequent values.
FREQUENT_SHARE = 1 / 8192
#: Pairs are counted in lists of up to this many classes.
SHORT_LIST = 32
#: In lists of up to this many classes, all signatures are compared by one task.
LONG_LIST = 10_000
#: Postings that two linked classes share at least, unless one of these is a long list. The threshold on
#: whole signatures makes sure of one; pairs at the similarity limit share twenty on average.
COLLISIONS = 4
BLOCK = 2000
#: Bits of the map that tells which texts have to be compared.
MARKS = 1 << 26
HUBS = 64


def match_threshold(percent: int, missed: float = 1e-6) -> int:
    """The most agreements that a pair at the similarity limit reaches but for a chance of ``missed``."""
    p, total = percent / 100, 0.0
    for k in range(COORDINATES + 1):
        total += math.comb(COORDINATES, k) * p**k * (1 - p) ** (COORDINATES - k)
        if total > missed:
            return k
    return COORDINATES


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate, the smallest hash among the shingles."""
    low = np.full(COORDINATES, 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 4096):
        np.minimum(low, (_FACTORS * values[at:at + 4096] + _SHIFTS).min(1), out=low)
    return low


def _sign(width: int):
    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for a, b in hashing.slices(texts):
                sets = hashing.shingle_sets(texts[a:b], width)
                keys = [np.frombuffer(hashlib.blake2b(s.tobytes(), digest_size=16).digest(), np.int64) if len(s)
                        else (None, None) for s in sets]
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()),
                    pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                    ["doc_id", "text_hash", "n_shingles", "k1", "k2", "signature"])
    return run


def _tokens(column) -> np.ndarray:
    """One row per signature, one column per coordinate; coordinate and value make one number."""
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return data.astype(np.int64) | (np.arange(COORDINATES, dtype=np.int64) << 32)


def _repeated(batches):
    for batch in batches:
        if batch.num_rows:
            ranked = np.sort(_tokens(batch.column("signature")), axis=None)
            first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
            n = np.diff(np.append(first, len(ranked)))
            yield pa.RecordBatch.from_arrays([pa.array(ranked[first[n > 1]]), pa.array(n[n > 1])], ["token", "n"])


def _post(frequent, length: int):
    def run(batches):
        known, counts = frequent.value
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = _tokens(batch.column("signature"))
            order = hashing.mix(tokens.astype(np.uint64)) >> np.uint64(24)
            if len(known):
                at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                order += np.where(known[at] == tokens, counts[at], 0).astype(np.uint64) << np.uint64(40)
            chosen = np.argpartition(order, length - 1, axis=1)[:, :length]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.take_along_axis(tokens, chosen, 1).ravel()),
                pa.array(np.repeat(batch.column("node").to_numpy(), length))], ["token", "node"])
    return run


def _sketch(batches):
    """One byte of each coordinate's value. Two classes agree in at least as many bytes as values."""
    for batch in batches:
        if batch.num_rows:
            low = _tokens(batch.column("signature")).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([r.tobytes() for r in low], pa.binary())],
                                             ["node", "sketch"])


def _sketched(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, COORDINATES)


def _agreeing(threshold: int):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                same = (_sketched(batch.column("sketch_a")) == _sketched(batch.column("sketch_b"))).sum(1)
                yield batch.select(["a", "b"]).filter(pa.array(same >= threshold))
    return run


def _agreeing_in_list(threshold: int):
    """Links that join all members of one list that agree, directly or through others."""
    def run(table: pa.Table) -> pa.Table:
        nodes, sketches = table.column("node").to_numpy(), _sketched(table.column("sketch"))
        label, a, b = np.arange(len(nodes)), [], []
        for i in range(len(nodes) - 1):
            later = i + 1 + np.flatnonzero(label[i + 1:] != label[i])
            near = later[(sketches[later] == sketches[i]).sum(1) >= threshold]
            if len(near):
                joined, first = np.unique(label[near], return_index=True)
                a += [nodes[i]] * len(first)
                b += nodes[near[first]].tolist()
                label[np.isin(label, joined)] = label[i]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _shingles(width: int):
    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for a, b in hashing.slices(texts):
                sets = pa.array([s.tobytes() for s in hashing.shingle_sets(texts[a:b], width)], pa.binary())
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("node", "grp", "size")), sets],
                                                 ["node", "grp", "size", "shingles"])
    return run


def _link(percent: int, threshold: int, across: bool):
    """Links that join the members of one block; ``across``: only between sought rows and others.

    A pair already joined through others is not compared, so a group of close
    copies costs little more than one comparison per member, and at most one
    link per member comes out.
    """
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        sought = table.column("sought").to_numpy(zero_copy_only=False)
        signs = np.stack([signature(s) for s in sets])
        sizes = np.array([len(s) for s in sets])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        _, place = hashing.distinct(np.concatenate(sets))
        seen = np.zeros(len(place), bool)
        label, found = np.arange(len(nodes)), []
        later = np.arange(len(nodes))
        for i in np.flatnonzero(sought) if across else range(len(nodes)):
            able = label != label[i]
            able &= ~sought if across else later > i
            able &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
            near = np.flatnonzero(able)
            near = near[(signs[near] == signs[i]).sum(1) >= threshold]
            if not len(near):
                continue
            own = place[ends[i]:ends[i + 1]]
            seen[own] = True
            for j in near:
                if label[j] != label[i]:
                    common = int(seen[place[ends[j]:ends[j + 1]]].sum())
                    if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                        found.append((nodes[i], nodes[j]))
                        label[label == label[j]] = label[i]
            seen[own] = False
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _candidates(postings: DataFrame, sketches: DataFrame, threshold: int) -> DataFrame:
    """Links between classes that may be alike, from postings that at least two classes share.

    Collisions are counted for all pairs in short lists, and pairs with enough of them are
    compared by their sketches. In a long list all members are compared at once. A list of more than
    ``LONG_LIST`` links its members through one of them, since comparing its pairs would take too long.
    """
    pairs = (postings.where(F.col("n") <= SHORT_LIST).groupBy("token").agg(F.collect_list("node").alias("nodes"))
             .select(F.explode("nodes").alias("a"), "nodes")
             .select("a", F.explode(F.filter("nodes", lambda x: x > F.col("a"))).alias("b"))
             .groupBy("a", "b").count().where(F.col("count") >= COLLISIONS).select("a", "b"))
    for end in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("node").alias(end), F.col("sketch").alias(f"sketch_{end}")), end)
    pairs = pairs.mapInArrow(_agreeing(threshold), "a long, b long")
    long = postings.where((F.col("n") > SHORT_LIST) & (F.col("n") <= LONG_LIST)).join(sketches, "node")
    within = long.select("token", "node", "sketch").groupBy("token").applyInArrow(_agreeing_in_list(threshold), "a long, b long")
    return pairs.unionByName(within).unionByName(
        postings.where(F.col("n") > LONG_LIST).select(F.col("node").alias("a"), "b"))


def _confirmed(sets: DataFrame, percent: int, threshold: int) -> DataFrame:
    """Enough true links to join whatever belongs together in each candidate group."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("long")
    own = F.pmod(F.xxhash64("node"), "blocks")
    # A few members stand in every block of their group, so that what is alike in two blocks meets through them.
    hub = F.pmod(F.xxhash64("node", F.lit(1)), F.ceil(F.col("size") / HUBS).cast("long")) == 0
    dealt = sets.withColumn("blocks", blocks).withColumn(
        "block", F.explode(F.when(hub & (F.col("blocks") > 1), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
                           .otherwise(F.array(own))))
    links = stage_table(dealt.withColumn("sought", F.lit(False)).groupBy("grp", "block").applyInArrow(
        _link(percent, threshold, False), "a long, b long"), "links")
    large = sets.where(F.col("size") > BLOCK).withColumn("blocks", blocks)
    if large.isEmpty():
        return links
    # In large groups, members outside the group's largest component are held against all others.
    roots = connected_components(links)
    placed = stage_table(large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed")
    n = placed.groupBy("grp", "root").agg(F.count(F.lit(1)).alias("n"))
    most = n.groupBy("grp").agg(F.max(F.struct("n", "root")).alias("most")).select("grp", F.col("most.root").alias("main"))
    apart = placed.join(most, "grp").where("root <> main")
    parts = apart.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("long").alias("parts"))
    everyone = placed.join(parts, "grp").select(
        "grp", "node", "shingles", own.alias("block"), F.lit(False).alias("sought"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    sought = apart.join(parts, "grp").select(
        "grp", "node", "shingles", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.lit(True).alias("sought"), F.pmod(F.xxhash64("node", F.lit(2)), "parts").alias("part"))
    more = everyone.unionByName(sought).groupBy("grp", "block", "part").applyInArrow(
        _link(percent, threshold, True), "a long, b long")
    return links.unionByName(more)


def _perhaps_in(rows: DataFrame, column: str, wanted: DataFrame, other: str) -> DataFrame:
    """Leave out most rows whose hash is not among the wanted ones, so that a join need not move their texts.

    The wanted hashes are marked in a bitmap of ``MARKS`` bits, which every task gets whatever the number of rows.
    """
    def place(c):
        return F.pmod(F.col(c), F.lit(MARKS)) + 1

    marks = wanted.groupBy(F.bitmap_bucket_number(place(other)).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place(other))).alias("_bits"))
    bit = F.bitmap_bit_position(place(column))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(marks), F.bitmap_bucket_number(place(column)) == F.col("_bucket"))
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(rows.columns))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a similarity of at least ``percent`` / 100.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id that links lead to, its own included) and ``kept`` (this row stays
    when each component keeps one), and ``text_hash``, which tells apart rows
    that share a doc_id. Null and empty texts have no shingles, are linked with
    nothing and are kept. Of repeated rows, one is kept. A null doc_id
    counts as larger than all others.
    """
    threshold = match_threshold(percent)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    signed = stage_table(texts.mapInArrow(
        _sign(width), "doc_id long, text_hash long, n_shingles long, k1 long, k2 long, signature binary")
        .withColumn("row", F.monotonically_increasing_id()), "signatures")

    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "text_hash")).alias("first")
    classes = stage_table(signed.where("n_shingles > 0").groupBy("k1", "k2").agg(first)
                          .select("k1", "k2", "first", F.col("first.row").alias("node")), "classes")

    least = max(SHORT_LIST, int(signed.count() * FREQUENT_SHARE))
    frequent = (signed.where("n_shingles > 0").select("signature").mapInArrow(_repeated, "token long, n long")
                .groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow().sort_by("token"))
    frequent = docs.sparkSession.sparkContext.broadcast(
        (frequent.column("token").to_numpy(), np.minimum(frequent.column("n").to_numpy(), 2**23)))

    postings = (signed.join(classes.select(F.col("node").alias("row")), "row").select(F.col("row").alias("node"), "signature")
                .mapInArrow(_post(frequent, COORDINATES - threshold + 1), "token long, node long"))
    heads = postings.groupBy("token").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    sketches = signed.where("n_shingles > 0").select(F.col("row").alias("node"), "signature").mapInArrow(
        _sketch, "node long, sketch binary")
    groups = connected_components(_candidates(stage_table(postings.join(heads, "token"), "postings"), sketches, threshold))

    members = groups.select("node", F.col("root").alias("grp"))
    sized = members.join(members.groupBy("grp").agg(F.count(F.lit(1)).alias("size")), "grp")
    wanted = stage_table(sized.join(classes, "node").select(
        "node", "grp", "size", F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash")), "wanted")
    sets = _perhaps_in(texts, "text_hash", wanted, "_hash").join(
        wanted, (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    sets = stage_table(sets.select("node", "grp", "size", "text").mapInArrow(
        _shingles(width), "node long, grp long, size long, shingles binary"), "shingles")

    roots = connected_components(_confirmed(sets, percent, threshold))
    placed = stage_table(classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "roots")
    named = placed.groupBy("root").agg(F.min("first").alias("head"))
    classes = stage_table(placed.join(named, "root").select("k1", "k2", "head"), "components")
    alone = F.col("head").isNull()
    return signed.join(classes, ["k1", "k2"], "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
        (alone | (F.col("row") == F.col("head.row"))).alias("kept"), "text_hash")


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns."""
    # One key for the join and for repeated rows, so that texts move between tasks once. Null ids are equal in it.
    kept = stage_table(near_duplicates(docs, width, percent).where("kept").select(
        F.struct("doc_id", "text_hash").alias("_key")), "kept")
    # Only keys of just the same type, whether their parts may be null included, are not dealt out again.
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).cast(kept.schema["_key"].dataType)
    marked = docs.withColumn("_key", key)
    return marked.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)
