"""Load the activity log one delivery date at a time into existing tables.

A ledger holds the path of every log file loaded. Files not in it are parsed
and matched to the catalog once, then loaded date by date, oldest first. For each date:

* new distinct users rows are appended, anti-joined null-safely against the
  stored table, so repeats across days never duplicate a row;
* new distinct play timestamps are appended to their year/month partitions,
  anti-joined against only the stored partitions of the same months (a late
  event never re-adds a timestamp an earlier file brought);
* songplays are written under one partition for each file, with dynamic
  partition overwrite. A file that arrives after its date was loaded adds its
  own plays, and loading a file twice replaces its rows;
* the date's files enter the ledger last, so a restart resumes after the last
  finished date, and repeating a load changes nothing.

Rejected lines go to a quarantine table, partitioned by file as well.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.time import file_date
from playmart.plans import star
from playmart.plans.load import QUARANTINE, _events_from_scan
from playmart.session import join_path, stage_table
from playmart.sources.json_lines import checked_lines
from playmart.sources.lake import is_complete, read_star_table, table_row_counts

LEDGER = "_loaded_files"
LOAD_FILE = "load_file"


def loaded_files(spark: SparkSession, output_root: str) -> DataFrame:
    """Paths of the log files already loaded under ``output_root``: column file_path."""
    path = join_path(output_root, LEDGER)
    if not is_complete(spark, path):
        return spark.createDataFrame([], "file_path string")
    return spark.read.schema("file_path string").parquet(path)


def _null_safe_anti(new: DataFrame, stored: DataFrame, cols: list[str]) -> DataFrame:
    # Sent to the driver and broadcast for every date, the stored rows would add up to many times their size.
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in cols]).hint("merge")
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in cols])
    return new.join(s, cond, "left_anti")


def _append_users(spark: SparkSession, ev: DataFrame, output_root: str) -> None:
    new = star.users_table(ev)
    if is_complete(spark, join_path(output_root, "users")):
        new = _null_safe_anti(new, read_star_table(spark, output_root, "users"), schemas.USERS.fieldNames())
    new.write.mode("append").parquet(join_path(output_root, "users"))


def _append_time(spark: SparkSession, ev: DataFrame, output_root: str) -> None:
    new = star.time_table(ev)
    if is_complete(spark, join_path(output_root, "time")):
        stored = read_star_table(spark, output_root, "time").select("ts", "year", "month")
        months = new.select("year", "month").distinct()
        # Only the stored partitions of the months the new timestamps fall in are read.
        stored = stored.join(F.broadcast(months), ["year", "month"], "left_semi").select("ts")
        new = _null_safe_anti(new, stored, ["ts"])
    new.write.mode("append").partitionBy("year", "month").parquet(join_path(output_root, "time"))


def _replace_files(df: DataFrame, path: str, *parts: str) -> None:
    """Write rows under one partition for each file, replacing only those files' rows."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts, LOAD_FILE).parquet(path))


def _load_date(spark: SparkSession, rows: DataFrame, plays: DataFrame, output_root: str) -> None:
    """Append one date's parsed lines and matched plays to users, time and songplays, then enter its files in the ledger."""
    ev = _events_from_scan(rows.where(F.col("reason").isNull()).drop("line", "reason", "_day"))
    bad = rows.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason", LOAD_FILE)
    writes = [
        lambda: _append_users(spark, ev, output_root),
        lambda: _append_time(spark, ev, output_root),
        lambda: _replace_files(plays.drop("_day"), join_path(output_root, "songplays"), "year", "month"),
        lambda: _replace_files(bad, join_path(output_root, QUARANTINE, "log_lines_daily")),
    ]
    # The tables do not depend on each other, and one date's jobs are too small to fill a cluster alone.
    with ThreadPoolExecutor(len(writes)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()
    rows.select("file_path").distinct().coalesce(1).write.mode("append").parquet(join_path(output_root, LEDGER))


def daily_log_append(spark: SparkSession, lines: DataFrame, catalog: DataFrame, output_root: str) -> DataFrame:
    """Load every log file not yet loaded, one delivery date at a time, oldest first; report table row counts."""
    new = _null_safe_anti(lines, loaded_files(spark, output_root), ["file_path"])
    marked = new.withColumn(LOAD_FILE, F.hex(F.xxhash64("file_path"))).withColumn("_day", file_date("file_path"))
    parsed = stage_table(checked_lines(marked, schemas.LOG_JSON_KINDS, schemas.SCANNED_LOG.fieldNames(),
                                       carry=[LOAD_FILE, "_day"]).repartitionByRange("_day").sortWithinPartitions("_day"), "pending")
    # The catalog is the same for all dates, so it is read and joined once.
    events = _events_from_scan(parsed.where(F.col("reason").isNull()).drop("line", "reason"))
    plays = stage_table(star.songplays_table(events, catalog, carry=[LOAD_FILE, "_day"])
                        .hint("rebalance", "_day").sortWithinPartitions("_day"), "pending_plays")
    # One row per calendar day.
    for row in parsed.select("_day").distinct().orderBy("_day").collect():
        of_day = F.col("_day").eqNullSafe(F.lit(row["_day"]).cast("date"))
        _load_date(spark, parsed.where(of_day), plays.where(of_day), output_root)
    return table_row_counts({name: read_star_table(spark, output_root, name) for name in ("users", "time", "songplays")})
