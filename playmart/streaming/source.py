"""Streaming sources: typed events and raw log lines from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas

LOG_LINE = schemas.struct(("file_path", schemas.S), ("line_no", schemas.L), ("line", schemas.S))


def event_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Log events (the event table's columns) from Parquet files landing in ``landing``.

    Files are taken oldest first, ``files_per_batch`` per micro-batch.
    """
    return (spark.readStream.schema(schemas.EVENT)
            .option("maxFilesPerTrigger", files_per_batch).option("latestFirst", "false")
            .parquet(landing))


def log_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Raw log lines (file_path, line_no, line) from Parquet files landing in ``landing``."""
    return (spark.readStream.schema(LOG_LINE)
            .option("maxFilesPerTrigger", files_per_batch).option("latestFirst", "false")
            .parquet(landing))
