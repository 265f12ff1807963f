"""Short fingerprints of texts whose agreement estimates how alike the texts are.

One-permutation MinHash: every five-word shingle is hashed once. The hash picks
one of ``BINS`` bins, and each bin keeps its smallest value. An empty bin borrows
from a filled one that a hash of both bin numbers picks, the same way in every
text. Only the low ``BITS`` bits of each value are kept, and likeness corrects
for values that agree by chance. All of it is built from SQL functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH, BINS, BITS = 5, 128, 8


#: For each attempt and each empty bin, the bin it tries to borrow from.
_LENDERS = [[int(v) for v in np.random.default_rng(90 + a).integers(0, BINS, BINS)] for a in range(6)]
_BLANKS = r"[ \t\n\x0B\f\r]+"


def add_codes(docs: DataFrame, text: str = "text", name: str = "codes") -> DataFrame:
    """Add the low bits of all bins, as an array of ``BINS`` numbers; empty for a text without words.

    Words stand between ASCII white space. A text with fewer than five words is one shingle.
    """
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r")), _BLANKS)
    out = docs.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))

    def ranked(first, i):
        """Bin number in the high bits, value below: the natural order sorts by bin, then value."""
        h = F.xxhash64(first, *[F.get("_words", i + k) for k in range(1, WIDTH)])
        return F.shiftrightunsigned(h, 1)

    bin_of = lambda v: F.shiftright(v, 63 - (BINS - 1).bit_length())
    shingles = F.slice(F.transform("_words", ranked), 1, F.greatest(F.size("_words") - WIDTH + 1, F.lit(1)))
    out = out.withColumn("_ranked", F.sort_array(shingles))
    # The smallest value of a bin differs from the value before it in the bin's bits.
    out = out.withColumn("_low", F.filter("_ranked", lambda v, i: F.coalesce(
        v.bitwiseXOR(F.get("_ranked", i - 1)) >= F.lit(2**63 // BINS), F.lit(True))))
    code = lambda v: v.bitwiseAND(F.lit(2**BITS - 1)).cast("int")
    out = out.withColumn("_codes", F.transform("_low", code)).withColumn(
        "_bins", F.transform("_low", lambda v: bin_of(v).cast("int")))
    every = F.lit(list(range(BINS)))
    out = out.withColumn("_filled", F.when(F.size("_low") < BINS, F.transform(
        every, lambda k: F.get("_codes", F.array_position("_bins", k).cast("int") - 1))))
    # A few draws nearly always find a lender. In texts of few words, all filled bins draw lots instead.
    lots = lambda k: F.array_min(F.transform("_low", lambda v: F.struct(F.xxhash64(k, v).alias("h"), code(v).alias("c"))))["c"]
    dense = F.transform("_filled", lambda c, k: F.coalesce(
        c, *[F.get("_filled", F.get(F.lit(draw), k)) for draw in _LENDERS], lots(k)))
    none = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r")) == ""
    codes = F.when(none, F.array().cast("array<int>")).when(F.size("_low") == BINS, F.col("_codes")).otherwise(dense)
    return out.withColumn(name, codes).drop("_words", "_ranked", "_low", "_codes", "_bins", "_filled")


def packed(codes: Column) -> Column:
    """The codes as one hexadecimal string of ``BINS * BITS`` bits."""
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c), BITS // 4, "0")), "")


def unpacked(fingerprint: Column) -> Column:
    """The codes of a packed fingerprint."""
    size = BITS // 4
    return F.when(fingerprint == "", F.array().cast("array<int>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.lit(BINS - 1)),
        lambda i: F.conv(F.substring(fingerprint, i * size + 1, F.lit(size)), 16, 10).cast("int")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts from their codes, from 0 to 1.

    Bins of unlike texts agree with a chance of 2**-BITS, which is taken out.
    Two texts without words are alike; one without words is unlike all others.
    """
    chance = 2.0**-BITS
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda s: s)) / BINS
    return F.when(F.size(a) == 0, (F.size(b) == 0).cast("double")).when(F.size(b) == 0, 0.0).otherwise(
        F.greatest(F.lit(0.0), (same - chance) / (1 - chance)))
