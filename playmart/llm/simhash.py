"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in few bits.

A bit of a text's fingerprint tells whether more than half of the text's word shingles have that bit
set in their hashes, so similar texts get fingerprints a few bits apart. To find these without
comparing all pairs, each fingerprint is cut into segments. If two fingerprints differ in at most
four bits, then in at least one segment they differ in no more bits than its radius. So each
fingerprint is stored under the value of every segment, and looked up under all values within the
radius; what is found is compared on all 64 bits.

Where very many fingerprints share a segment value, such lookups would return pairs by the square of
their number. There, each fingerprint instead meets the others at all values within half the
distance of its own: two fingerprints at most four bits apart have such a value in common, and any
two that have one are at most four bits apart. At most 2,081 fingerprints can meet at one value.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.components import connected_components
from playmart.llm.hashing import LOWER, slices
from playmart.session import stage_table

#: Fingerprints are linked when at most so many bits differ.
DISTANCE = 4
#: Bits and radius of each segment. The radii, plus one each, add up to more than DISTANCE.
FEW_LOOKUPS = ((23, 1), (23, 1), (18, 0))
LONG_SEGMENTS = ((34, 2), (30, 1))
#: From so many distinct fingerprints on, short segments would hold too many each.
MANY = 1 << 24
#: Segment values shared by more fingerprints than this are met half-way.
CROWDED = 64
_SEED = 42
_LOWERED = bytes(LOWER)


def fingerprint(text: bytes, width: int) -> int:
    """The SimHash of a text's shingles of ``width`` words, repeats included; 0 for a text without words.

    A-Z is lower-cased and words end at ASCII white space. A text with fewer words is one shingle.
    """
    words = text.translate(_LOWERED).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= width:
        return xxhash.xxh64_intdigest(joined, _SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-width]).tolist()
    ends = (ends[width - 1:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), 8192):
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts[at:at + 8192], ends[at:at + 8192])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes())


def _fingerprints(width: int):
    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for a, b in slices(texts.to_pylist()):
                codes = np.array([fingerprint(t or b"", width) for t in texts[a:b].to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], pa.array(codes.view(np.int64))],
                                                 ["doc_id", "code"])
    return run


def flips(bits: int, radius: int, shift: int = 0) -> np.ndarray:
    """All 64-bit masks with up to ``radius`` ones among ``bits`` places from ``shift`` on."""
    places = [1 << (shift + i) for i in range(bits)]
    return np.array([sum(c) for k in range(radius + 1) for c in combinations(places, k)], np.uint64)


def _lookups(segments, radii: bool):
    """Per segment of each code, its value or (with ``radii``) all values within the radius."""
    def run(batches):
        for batch in batches:
            codes = batch.column("code").to_numpy().view(np.uint64)
            shift = 0
            for number, (bits, radius) in enumerate(segments):
                own = codes & np.uint64((1 << bits) - 1 << shift)
                near = (own[:, None] ^ flips(bits, radius if radii else 0, shift)).ravel()
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(near), number, np.int32)), pa.array(near.view(np.int64)),
                    pa.array(np.repeat(codes, len(near) // max(len(codes), 1)).view(np.int64))], ["segment", "value", "code"])
                shift += bits
    return run


def _half_way(batches):
    around = flips(64, DISTANCE // 2)
    for batch in batches:
        codes = batch.column("code").to_numpy().view(np.uint64)
        for at in range(0, len(codes), 256):
            part = codes[at:at + 256]
            yield pa.RecordBatch.from_arrays([
                pa.array((part[:, None] ^ around).ravel().view(np.int64)),
                pa.array(np.repeat(part, len(around)).view(np.int64))], ["value", "code"])


def fingerprint_links(codes: DataFrame, segments=None, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``code``) at most DISTANCE bits apart.

    Outside crowded segment values every such pair is returned; within them, enough pairs to connect the same fingerprints.
    """
    segments = segments or (FEW_LOOKUPS if codes.count() < MANY else LONG_SEGMENTS)
    columns = "segment int, value long, code long"
    stored = codes.mapInArrow(_lookups(segments, False), columns)
    looked_up = codes.mapInArrow(_lookups(segments, True), columns)
    sizes = stage_table(stored.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowded), "crowded")
    table = stored.join(sizes, ["segment", "value"], "left_anti").withColumnRenamed("code", "b")
    pairs = (looked_up.withColumnRenamed("code", "a").join(table, ["segment", "value"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE))
             .select("a", "b"))
    if sizes.isEmpty():
        return pairs
    close = looked_up.join(sizes, ["segment", "value"], "left_semi").select("code").distinct()
    met = (close.mapInArrow(_half_way, "value long, code long").groupBy("value").agg(F.collect_list("code").alias("codes"))
           .where(F.size("codes") > 1))
    return pairs.unionByName(met.select(F.array_min("codes").alias("a"), F.explode("codes").alias("b")).where("a <> b"))


def similar_fingerprints(docs: DataFrame, width: int = 5) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest doc_id of the group. Null, empty and
    blank texts have fingerprint 0 and are linked like any other. A null doc_id is never the smallest, but for a
    group that has no other.
    """
    marked = stage_table(docs.select("doc_id", "text").mapInArrow(_fingerprints(width), "doc_id long, code long"), "fingerprints")
    codes = stage_table(marked.groupBy("code").agg(F.min("doc_id").alias("first")), "codes")
    roots = connected_components(fingerprint_links(codes.select("code")))
    placed = codes.join(roots, codes["code"] == roots["node"], "left").select(
        "code", "first", F.coalesce("root", "code").alias("root"))
    named = stage_table(placed, "roots")
    heads = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = named.join(heads, "root").select("code", "component_id")
    return marked.join(groups, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
