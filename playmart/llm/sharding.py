"""Shards of bounded size by extendible hashing.

Every document has a 64-bit hash. A directory maps hash prefixes to shards: at
first the empty prefix holds everything, and a shard that exceeds the byte
limit is split on one more bit, until all fit. Shards that fit are never touched,
so a new document moves at most the rows of its own shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.match import salted_left_join
from playmart.session import stage_table

#: Leading bits that group documents into cells, split together before single documents are.
CELL_BITS = 24
#: Directory levels worked out in one pass.
LEVELS = 8


def _prefix(depth):
    """The leading ``depth`` bits of ``key``, as a number."""
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(F.expr("shiftrightunsigned(key, 64 - depth)"))


def _split(items: DataFrame, limit: int, first: int, last: int) -> tuple[DataFrame, DataFrame]:
    """Give each item (key, bytes, n) the shortest prefix from ``first`` to ``last`` bits whose items fit.

    Returns the items placed, with ``depth`` and ``prefix``, and those that no
    depth in the range makes fit.
    """
    placed = None
    for low in range(first, last + 1, LEVELS):
        depths = F.array(*[F.lit(d) for d in range(low, min(low + LEVELS, last + 1))])
        tried = items.withColumn("depth", F.explode(depths)).withColumn("prefix", _prefix(F.col("depth")))
        fits = (tried.groupBy("depth", "prefix").agg(F.sum("bytes").alias("_b"), F.sum("n").alias("_n"))
                .where((F.col("_b") <= limit) | (F.col("_n") == 1)).select(F.col("depth").alias("_d"), F.col("prefix").alias("_p")))
        # Short prefixes hold most items, so this join splits keys of many rows.
        least = salted_left_join(tried, fits, ["depth", "prefix"], ["_d", "_p"], "inner").groupBy("key").agg(F.min("depth").alias("depth"))
        marked = stage_table(items.join(least, "key", "left"), "split")
        done = marked.where("depth is not null").withColumn("prefix", _prefix(F.col("depth")))
        placed = done if placed is None else placed.unionByName(done)
        items = marked.where("depth is null").drop("depth")
        if items.isEmpty():
            break
    return placed, items


def assign_shards(docs: DataFrame, limit_bytes: int) -> DataFrame:
    """Give every document a shard whose texts hold at most ``limit_bytes`` bytes together.

    Reads ``doc_id`` and ``text``. Returns one row per input row: doc_id,
    n_bytes (UTF-8 length; 0 for null), shard (its hash prefix as a string of
    0s and 1s), depth (bits of that prefix), shard_bytes and shard_docs. Only a
    single text longer than the limit makes a larger shard, which it has to
    itself. Equal rows have equal leading bits; their last bits differ, so even
    a table of repeated rows splits.
    """
    return _assigned(docs.select("doc_id", F.col("text").alias("_text")), limit_bytes)


def write_shards(docs: DataFrame, limit_bytes: int, path: str) -> DataFrame:
    """Write every document, with all its columns, into the folder of its shard below ``path``.

    Shards are those of ``assign_shards``; folders are named ``shard=`` and the
    prefix after a ``p``, so that the empty prefix has a folder too. One task writes each shard. Returns the
    directory: shard, depth, shard_bytes and shard_docs. Read documents back with ``read_shard``.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    placed = stage_table(_assigned(docs.select("doc_id", F.col("text").alias("_text"), row), limit_bytes), "sharded")
    name = F.concat(F.lit("p"), F.col("shard"))
    # The hint lets adaptive execution join small shards in one task; a shard is never larger than the limit.
    placed.select(name.alias("shard"), "_row").hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return placed.select("shard", "depth", "shard_bytes", "shard_docs").distinct()


def read_shard(spark: SparkSession, path: str, shard: str) -> DataFrame:
    """The documents of one shard that ``write_shards`` wrote."""
    return spark.read.parquet(f"{path}/shard=p{shard}").select("_row.*")


def _assigned(docs: DataFrame, limit_bytes: int) -> DataFrame:
    """Shards for rows of ``doc_id`` and ``_text``; a column ``_row``, if there, is kept."""
    carried = [c for c in docs.columns if c == "_row"]
    leading = F.xxhash64("doc_id", "_text").bitwiseAND(F.lit(-(1 << 32)))
    own = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << 32) - 1))
    rows = stage_table(docs.select("doc_id", F.coalesce(F.octet_length("_text"), F.lit(0)).cast("long").alias("n_bytes"),
                                   leading.bitwiseOR(own).alias("key"), *carried), "keys")
    cell = F.shiftleft(F.shiftrightunsigned("key", 64 - CELL_BITS), 64 - CELL_BITS)
    rows = rows.withColumn("cell", cell)
    cells = rows.groupBy(F.col("cell").alias("key")).agg(F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("n"))
    placed, rest = _split(cells, limit_bytes, 0, CELL_BITS)
    out = rows.join(placed.select(F.col("key").alias("cell"), "depth", "prefix"), "cell").select(
        "doc_id", "n_bytes", "depth", "prefix", *carried)
    if not rest.isEmpty():
        deep = rows.join(rest.select(F.col("key").alias("cell")), "cell").select(
            "doc_id", "key", F.col("n_bytes").alias("bytes"), F.lit(1).cast("long").alias("n"), *carried)
        fine, _ = _split(deep, limit_bytes, CELL_BITS + 1, 64)
        out = out.unionByName(fine.select("doc_id", F.col("bytes").alias("n_bytes"), "depth", "prefix", *carried))
    sizes = out.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"), F.count(F.lit(1)).alias("shard_docs"))
    name = F.when(F.col("depth") == 0, "").otherwise(F.expr("right(lpad(bin(prefix), 64, '0'), depth)"))
    return out.join(sizes, ["depth", "prefix"]).select(
        "doc_id", "n_bytes", name.alias("shard"), "depth", "shard_bytes", "shard_docs", *carried)
