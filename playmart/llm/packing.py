"""Batches of equally padded sequences with the least padding.

Texts are cut into pieces of at most ``longest`` tokens. The histogram of piece
lengths over the whole table decides where length buckets end: dynamic
programming finds the boundaries with the fewest padding tokens. Inside a
bucket every sequence is padded to the boundary, and batches take as many as
the token budget allows.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.numbering import number_rows

#: A word with the white space after it, or white space that a text begins with.
TOKEN = r"\S++\s*+|\s++"


def bucket_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Ends of at most ``buckets`` length buckets that minimise the padding of all sequences.

    The cost of closing a bucket at length L after a boundary i is
    L * (sequences since i) less their tokens. For fixed i that is a line in L, so
    the best i for growing L comes from the lower envelope of lines.
    """
    lengths = sorted(histogram)
    n, tokens = [0], [0]
    for length in lengths:
        n.append(n[-1] + histogram[length])
        tokens.append(tokens[-1] + length * histogram[length])
    best, choices = [0] + [None] * len(lengths), []
    for _ in range(min(buckets, len(lengths))):
        lines, after, chosen = deque(), [0] + [None] * len(lengths), [0] * (len(lengths) + 1)
        for j, length in enumerate(lengths, 1):
            i = j - 1
            if best[i] is not None:
                new = (-n[i], best[i] + tokens[i], i)
                while len(lines) > 1 and _above(lines[-2], lines[-1], new):
                    lines.pop()
                lines.append(new)
            while len(lines) > 1 and lines[1][0] * length + lines[1][1] <= lines[0][0] * length + lines[0][1]:
                lines.popleft()
            if lines:
                slope, base, i = lines[0]
                after[j] = slope * length + base + length * n[j] - tokens[j]
                chosen[j] = i
        after[0] = 0
        best = after
        choices.append(chosen)
    ends, j = [], len(lengths)
    for chosen in reversed(choices):
        if j:
            ends.append(lengths[j - 1])
            j = chosen[j]
    return ends[::-1]


def _above(a, b, c) -> bool:
    """Whether line b is nowhere below both a and c (slopes fall from a to c)."""
    return (c[1] - a[1]) * (a[0] - b[0]) <= (b[1] - a[1]) * (a[0] - c[0])


def pack(docs: DataFrame, budget: int = 65536, longest: int = 4096, buckets: int = 16, with_text: bool = True) -> DataFrame:
    """Deal every text out to batches of at most ``budget`` tokens, padding included.

    Tokens are words with the white space after them, and one end mark for
    each piece. Reads ``doc_id`` and ``text``; a null or empty text is a piece of one end mark.
    Returns one row per piece: doc_id, piece (from 0), n_tokens, bucket_length
    (the padded length), batch (from 0 in each bucket), slot (place in the
    batch) and, if asked for, text. The pieces of a document put together are its text.
    """
    if not 2 <= longest <= budget:
        raise ValueError("longest must be from 2 to budget")
    text = F.coalesce("text", F.lit(""))
    # One pass over the text finds all its pieces; nothing is given back, so the longest texts need no more stack than short ones.
    cut = F.regexp_extract_all(text, F.lit(f"(?:{TOKEN}){{1,{longest - 1}}}+"), F.lit(0))
    pieces = (docs.select("doc_id", F.posexplode(F.when(text == "", F.array(F.lit(""))).otherwise(cut)).alias("piece", "text"))
              .select("doc_id", "piece", (F.regexp_count("text", F.lit(TOKEN)) + 1).alias("n_tokens"), *(["text"] if with_text else [])))
    # The histogram has at most ``longest`` rows.
    counts = {r["n_tokens"]: r["count"] for r in pieces.groupBy("n_tokens").count().collect()}
    ends = bucket_boundaries(counts, buckets)
    bucket = F.coalesce(*[F.when(F.col("n_tokens") <= e, F.lit(e)) for e in ends]) if ends else F.lit(longest)
    placed = (pieces.withColumn("bucket_length", bucket)
              .withColumn("_mixed", F.xxhash64("doc_id", "piece", F.monotonically_increasing_id())))
    room = F.floor(F.lit(budget) / F.col("bucket_length"))
    return number_rows(placed, ["_mixed"], ["bucket_length"]).select(
        "doc_id", "piece", "n_tokens", "bucket_length", F.floor(F.col("position") / room).alias("batch"),
        F.pmod("position", room).cast("int").alias("slot"), *(["text"] if with_text else []))
