"""Typed input tables stored as Parquet under a root folder.

``<root>/song_records.parquet`` and ``<root>/listen_events.parquet`` hold the
catalog and the log already read from JSON; ``song_json`` and ``log_json`` hold
raw JSON deliveries, one line per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.session import join_path

DECLARED = {
    "song_records": schemas.CATALOG,
    "listen_events": schemas.EVENT,
    "song_json": schemas.struct(("file_path", schemas.S), ("line", schemas.S)),
    "log_json": schemas.struct(("file_path", schemas.S), ("line_no", schemas.L), ("line", schemas.S)),
}


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` under ``root`` with its declared schema.

    Declaring the schema skips footer inference and pins the column types; the
    Parquet scan still prunes columns and pushes filters down.
    """
    path = join_path(root, f"{name}.parquet")
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(path)
