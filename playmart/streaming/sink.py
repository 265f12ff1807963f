"""Idempotent micro-batch output.

``write_batch`` writes a batch's rows under ``batch_id=<id>`` (below any other
partition columns) with dynamic partition overwrite: replaying a batch after a
restart replaces exactly what that batch wrote before, and files of a write
that stopped stay in a staging folder readers never list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batch outputs under ``path`` (an empty frame of ``schema`` when none exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)
