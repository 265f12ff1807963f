"""Write and read the star-schema tables as Parquet folders under a root.

Each write replaces the whole table (static overwrite, whatever the session
says). Spark's file commit protocol keeps a stopped write invisible: task
output stays under ``_temporary`` until the job commits, and a ``_SUCCESS``
marker is written last, so a table without it is known to be unfinished.
Reads use the declared schema, so partition columns keep their declared types
and positions, and an empty or missing partition set still loads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import schemas
from playmart.session import join_path
from playmart.sources.folders import local_folder, write_folders


#: Rows in one output file of a partitioned table, at most about.
ROWS_PER_FILE = 5_000_000


#: Without its native library, Hadoop starts a process for every file it makes on a local disk, and its default local file
#: system adds a checksum file to each. Parquet pages have checksums of their own. Other file systems do not read these options.
LOCAL_WITHOUT_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


#: Star tables with one folder for each month. Adaptive execution deals these out by size while they are written.
BY_MONTH = ("time", "songplays")


def write_table(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = (),
                mode: str = "overwrite", rows_per_file: int = ROWS_PER_FILE, by_size: bool = True) -> None:
    """Write ``df`` as Parquet at ``path``, replacing the table by default.

    Before a partitioned write the rows are dealt out by partition value, so a
    small folder gets one file rather than one from every task. Partition
    values with more than ``rows_per_file`` rows are counted first (a pass over
    the partition columns only) and spread over as many tasks as they need
    files. The task count is fixed, and grows with the rows, so adaptive
    execution cannot fold thousands of small folders into a single writing task.

    Counting computes ``df`` once more. Where that is dear and folders are few, ``by_size=False``
    leaves it to adaptive execution to split large folders and join small ones.
    """
    if partition_by and by_size:
        df = _dealt_by_partition(df, list(partition_by), rows_per_file)
        if folder := local_folder(df.sparkSession, path):
            return write_folders(df, path, folder, list(partition_by), mode)
    elif partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).options(partitionOverwriteMode="static", **LOCAL_WITHOUT_CHECKSUM_FILES)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _dealt_by_partition(df: DataFrame, keys: list[str], rows_per_file: int) -> DataFrame:
    spark = df.sparkSession
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    # At most (all rows / rows_per_file) values are large.
    large = F.when(F.col("_rows") > rows_per_file, F.struct(*keys, F.ceil(F.col("_rows") / rows_per_file).alias("_files")))
    total, found = sizes.agg(F.coalesce(F.sum("_rows"), F.lit(0)), F.collect_list(large)).first()
    tasks = max(2 * spark.sparkContext.defaultParallelism, -(-total // rows_per_file))
    if not found:
        return df.repartition(tasks, *keys)
    schema = T.StructType([*[df.schema[k] for k in keys], T.StructField("_files", T.LongType())])
    files = spark.createDataFrame([tuple(r) for r in found], schema).withColumnsRenamed({k: f"_k_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    part = F.pmod(F.xxhash64(*df.columns), F.coalesce("_files", F.lit(1)))
    dealt = df.join(F.broadcast(files), same, "left").withColumn("_part", part)
    return dealt.repartition(tasks, *keys, "_part").select(df.columns)


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               glob: str | None = None) -> DataFrame:
    """Read a Parquet table with its declared schema, columns in declared order.

    ``glob`` reads only the partition folders matching a path pattern below
    ``path`` (for example ``"year=2018/*"``); ``basePath`` restores the
    partition columns from the folder names.
    """
    reader = spark.read.schema(schema).option("basePath", path)
    df = reader.parquet(join_path(path, glob) if glob else path)
    return df.select(*schema.fieldNames())


def _text_keys(schema: T.StructType, parts: list[str]) -> list[str]:
    """Partition columns that hold text. A folder name cannot tell '' from null, so the files hold these too."""
    return [k for k in parts if schema[k].dataType == T.StringType()]


def _copy(column: str) -> str:
    return f"{column}_text"


def read_star_table(spark: SparkSession, root: str, name: str, glob: str | None = None) -> DataFrame:
    """Read star table ``name`` (songs, artists, users, time, songplays) under ``root``."""
    schema, parts = schemas.STAR_TABLES[name]
    texts = _text_keys(schema, parts)
    stored = T.StructType([*schema.fields, *[T.StructField(_copy(k), T.StringType()) for k in texts]])
    df = read_table(spark, join_path(root, name), stored, glob)
    return df.select(*[F.col(_copy(c)).alias(c) if c in texts else c for c in schema.fieldNames()])


def write_star_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    """Write star table ``name`` under ``root`` with its partitioning; returns its path."""
    schema, parts = schemas.STAR_TABLES[name]
    path = join_path(root, name)
    copies = [F.col(k).alias(_copy(k)) for k in _text_keys(schema, parts)]
    write_table(df.select(*schema.fieldNames(), *copies), path, parts, mode, by_size=name not in BY_MONTH)
    return path


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """The data files of a stored table: ``path``, ``length`` in bytes, and the table's partition columns."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("basePath", path).load(path)
    return listed.drop("content", "modificationTime")


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, parts: list[str], emptied: list[tuple] = ()) -> None:
    """Replace the partitions that ``rows`` fall in, and leave all others as they are.

    ``rows`` may read the table itself: new files take the old ones' place only once all are written.
    ``emptied`` names partitions (values of ``parts``) that keep no row.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    nothing = spark.createDataFrame([], T.StructType([f for f in rows.schema.fields if f.name not in parts]))
    for values in emptied:
        folder = join_path(path, *[f"{c}={v}" for c, v in zip(parts, values)])
        nothing.write.mode("overwrite").parquet(folder)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the table at ``path`` finished writing (its _SUCCESS marker exists)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(join_path(path, "_SUCCESS"))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of each table, counted when the report is collected.

    Each count is a distributed aggregate over the table as read back, so the
    report reflects what storage holds, not what was meant to be written.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionAll, parts)
