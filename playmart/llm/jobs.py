"""Training-data jobs over the tables documents, labels and benchmark of an input folder.

Each function takes the session and the folder, and returns its result for the whole table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.decontamination import find_leaks
from playmart.llm.language_model import score_texts
from playmart.llm.licenses import license_report
from playmart.llm.near_duplicates import near_duplicates
from playmart.llm.packing import pack
from playmart.llm.quality import fit_quality, score_quality
from playmart.llm.sharding import assign_shards
from playmart.llm.simhash import similar_fingerprints
from playmart.llm.token_alignment import align_tokens
from playmart.llm.training_order import training_shards
from playmart.llm.whitening import fit_whitening, identity_error, whiten
from playmart.sources.tables import read_input

#: Bytes of text in a shard at most.
SHARD_BYTES = 64 << 20
#: Names the order of the training sequences.
ORDER_KEY = 20240229
#: From this probability on, a text counts as good.
GOOD = 0.7


def fold(parts: int) -> Column:
    """The part, from 0 to ``parts`` - 1, that a document's id puts it in."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped with their near duplicates, by four-word shingles, so that one of each group can stay."""
    return near_duplicates(read_input(spark, root, "documents"), width=4).select(
        "doc_id", "n_shingles", "component_id", "kept")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, none larger than ``SHARD_BYTES``."""
    return assign_shards(read_input(spark, root, "documents"), SHARD_BYTES)


def corpus_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each text is under a model of six sevenths of the corpus."""
    return score_texts(read_input(spark, root, "documents"), fold(7) == 2)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark question, with the question's id."""
    return find_leaks(read_input(spark, root, "documents"), read_input(spark, root, "benchmark"))


def text_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each text is of good quality, judged by labels of three quarters of the documents."""
    docs = read_input(spark, root, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_input(spark, root, "labels"), fold(4) != 2)
    return score_quality(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def packed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every text in its batch and slot, with as little padding as the length buckets allow."""
    return pack(read_input(spark, root, "documents"))


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and statements of every document."""
    return license_report(read_input(spark, root, "documents"))


def training_order(spark: SparkSession, root: str) -> DataFrame:
    """All texts as shards of token sequences in training order.

    Uses the byte-pair ranks in the folder that TOKENIZER_DIR names, or else UTF-8 bytes as token ids.
    """
    folder = os.environ.get("TOKENIZER_DIR")
    ranks = Path(folder, "byte_bpe_50k.tiktoken").read_bytes() if folder else None
    return training_shards(read_input(spark, root, "documents"), ORDER_KEY, ranks=ranks)


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How every text's tokens of one tokenizer line up with those of another.

    Reads byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    folder = Path(os.environ["TOKENIZER_DIR"])
    return align_tokens(read_input(spark, root, "documents"), (folder / "byte_bpe_50k.json").read_text(),
                        (folder / "piece_bpe_32k.model").read_bytes())


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of four-word shingles that differ in few bits."""
    return similar_fingerprints(read_input(spark, root, "documents"), width=4)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's strongest 16 uncorrelated components, one row each, with how much of the variance each explains."""
    vectors = read_input(spark, root, "embeddings")
    model, distinct = fit_whitening(vectors, most=16)
    error = identity_error(model, distinct)
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "entry"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       F.col("entry").alias("whitened"), F.get(shares, F.col("at")).alias("explained"),
                       F.lit(error).alias("identity_error"))
