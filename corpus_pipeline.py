"""From raw documents to training batches: quality, near duplicates, benchmark leaks, packing.

Each stage takes the session, the documents that the stage before it kept, and the input
folder. ``run`` writes every stage's result as Parquet and reads it back for the next.

All stages but the last return the documents they keep with all their columns, whatever their
names. Null and empty texts count as one another: no stage takes them for leaks, the quality stage gives
them the score of a text without evidence, and packing makes them a piece of one
end mark. Rows that repeat an id and a text count as near duplicates of each other. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.decontamination import drop_leaks
from playmart.llm.near_duplicates import drop_near_duplicates
from playmart.llm.packing import pack
from playmart.llm.quality import fit_quality, score_quality
from playmart.session import stage_table
from playmart.sources.tables import read_input

#: Documents less likely good than this go.
LEAST_QUALITY = 0.5


def _keep(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``choose`` with all columns but doc_id and text inside one, so that their names clash with none of its own."""
    main = ("doc_id", "text")
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in main]
    kept = choose(docs.select(*main, *([F.struct(*rest).alias("others")] if rest else [])))
    return kept.select(*[F.col(c if c in main else f"others.`{c}`").alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier takes for good."""
    model = fit_quality(docs, read_input(spark, sf_dir, "labels"), F.lit(True))
    return _keep(docs, lambda rows: score_quality(rows, model).where(F.col("score") >= LEAST_QUALITY))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _keep(docs, drop_near_duplicates)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without benchmark questions."""
    return _keep(docs, lambda rows: drop_leaks(rows, read_input(spark, sf_dir, "benchmark")))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the texts out to training batches."""
    return pack(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_leaks", keep_unleaked),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs
