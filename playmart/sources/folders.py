"""Write tables of very many small partition folders to a disk that all tasks share.

Without its native library, Hadoop starts a process for every folder and file it makes on such a disk,
which takes far longer than the writing. Here the tasks make them with Arrow. Names and layout are those
of a table that Spark partitions itself, so Spark reads it like any other.
"""

from __future__ import annotations

import os
import re
import uuid
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that a folder name holds as % and two hexadecimal digits.
ESCAPED = re.compile(r"[\x01-\x1f\x7f\"#%'*/:=?\\{\[\]^]")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it, or None on any other file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(found).toUri().getPath() if system.getUri().getScheme() == "file" else None


def folder_name(column: str, value: str | None) -> str:
    return f"{column}={ESCAPED.sub(lambda c: f'%{ord(c[0]):02X}', value) if value else NO_VALUE}"


def _write_folders(staged: str, keys: list[str], job: str):
    """Write each run of rows with equal ``keys`` to a file in their folder below ``staged``; yields the number of files."""
    def run(batches):
        task, files, folder, out = TaskContext.get().partitionId(), 0, None, None
        # A file gets its name once it is whole. A repeated task gives its files the same names.
        part = os.path.join(staged, f".{uuid.uuid4().hex}")

        def finish():
            out.close()
            os.makedirs(os.path.join(staged, "table", folder), exist_ok=True)
            os.replace(part, os.path.join(staged, "table", folder, f"part-{task:05}-{files:06}-{job}.snappy.parquet"))

        for batch in batches:
            rows, start = batch.drop_columns(keys), 0
            for values, run_of in groupby(zip(*[batch.column(k).to_pylist() for k in keys])):
                name = "/".join(map(folder_name, keys, values))
                if name != folder:
                    if out:
                        finish()
                    folder, files, out = name, files + 1, pq.ParquetWriter(part, rows.schema)
                size = sum(1 for _ in run_of)
                out.write_batch(rows.slice(start, size))
                start += size
        if out:
            finish()
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})
    return run


def _move_into(source: str, target: str) -> None:
    """Move all that ``source`` holds to ``target``, whole folders at once where ``target`` has none of their name."""
    for entry in list(os.scandir(source)):
        there = os.path.join(target, entry.name)
        if entry.is_dir() and os.path.isdir(there):
            _move_into(entry.path, there)
        else:
            os.rename(entry.path, there)


def write_folders(dealt: DataFrame, path: str, folder: str, keys: list[str], mode: str) -> None:
    """Write ``dealt`` to ``path`` (``folder`` on disk), with a folder for each value of ``keys``.

    Rows of one folder should lie in one task. All files are written aside first. Spark itself clears a table that is
    replaced, and in the end removes what lies aside and sets the marker of a finished table.
    """
    def write_nothing(mode: str, **options: str) -> None:
        dealt.sparkSession.createDataFrame([], dealt.schema).write.mode(mode).options(**options).partitionBy(*keys).parquet(path)

    write_nothing(mode, **{"partitionOverwriteMode": "static", "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    job = uuid.uuid4().hex
    staged = os.path.join(folder, "_temporary", job)
    os.makedirs(os.path.join(staged, "table"))
    named = dealt.withColumns({k: F.col(k).cast("string") for k in keys}).sortWithinPartitions(*keys)
    named.mapInArrow(_write_folders(staged, keys, job), "files long").write.format("noop").mode("overwrite").save()
    _move_into(os.path.join(staged, "table"), folder)
    write_nothing("append")
