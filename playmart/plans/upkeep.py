"""Care of the stored tables: merging small files, erasing listeners, filling in a new catalog delivery.

Each job finds the partitions it has to change first, and rewrites only those.
Spark swaps a partition's new files in once all of them are written, so a
stopped run leaves the old files in place and can be repeated.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.events import CANCEL_PAGE, is_listener
from playmart.functions.time import utc_month, utc_year
from playmart.plans import star
from playmart.session import join_path, stage_table
from playmart.sources.lake import (
    data_files, read_star_table, read_table, replace_partitions, write_star_table, write_table,
)

#: Two files of a month hold at least so many bytes together after merging.
TARGET_BYTES = 128 << 20
MONTH = ["year", "month"]


def _in_months(months: list[tuple[int, int]]) -> Column:
    """Whether a row falls in one of the given (year, month) partitions. A plain filter on them prunes folders."""
    found = F.lit(False)
    for year, month in months:
        found = found | ((F.col("year") == year) & (F.col("month") == month))
    return found


# Merging small files --------------------------------------------------------

def _file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Per month: number of files, their bytes, and the bytes of the two smallest together (null for a single file)."""
    two = F.slice(F.array_sort(F.collect_list("length")), 1, 2)
    return data_files(spark, path).groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), two.alias("two")).select(
        *MONTH, "files", "bytes", F.when(F.size("two") == 2, F.col("two")[0] + F.col("two")[1]).alias("smallest_two"))


def compact_songplays(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of each month of the stored songplays until no two together stay below ``target_bytes``.

    Months that already meet this keep their files. Returns, per month, the rows read back and the
    number of files before and after.
    """
    path = join_path(root, "songplays")
    before = stage_table(_file_sizes(spark, path), "file_sizes")
    sizes = before
    while months := sizes.where(F.col("smallest_two") < target_bytes).collect():  # one row per month
        # Merged files may come out smaller than their parts, so each pass writes fewer files than it finds. Files of 5/8 of
        # the target are large enough in pairs, and the task that writes one sorts fewer rows.
        wanted = [(r["year"], r["month"], max(1, min(8 * r["bytes"] // (5 * target_bytes), r["files"] - 1))) for r in months]
        rows = read_star_table(spark, root, "songplays").where(_in_months([w[:2] for w in wanted]))
        ends = list(accumulate(w[2] for w in wanted))
        files = spark.createDataFrame([(*w, end - w[2]) for w, end in zip(wanted, ends)], "year int, month int, _files long, _first long")
        dealt = rows.withColumn("_row", F.monotonically_increasing_id()).join(F.broadcast(files), MONTH)
        # One task for each file: a task that got several would sort the rows of all of them.
        part = (F.col("_first") + F.pmod("_row", "_files")).cast("int")
        replace_partitions(spark, dealt.repartitionById(ends[-1], part).select(rows.columns), path, MONTH)
        sizes = _file_sizes(spark, path)
    after = _file_sizes(spark, path).select(*MONTH, F.col("files").alias("files_after"))
    counts = read_star_table(spark, root, "songplays").groupBy(*MONTH).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(before.select(*MONTH, F.col("files").alias("files_before")), MONTH).join(after, MONTH).select(
        *MONTH, "row_count", "files_before", "files_after")


# Erasing listeners ----------------------------------------------------------

STORED_EVENTS = schemas.struct(*[(f.name, f.dataType) for f in schemas.EVENT.fields], ("year", schemas.I), ("month", schemas.I))


def store_events(events: DataFrame, root: str) -> None:
    """Store the activity log under ``root`` by UTC year and month."""
    write_table(events.withColumns({"year": utc_year("ts"), "month": utc_month("ts")}), join_path(root, "listen_events"), MONTH,
                by_size=False)


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """The stored activity log, with the year and month it is stored by."""
    return read_table(spark, join_path(root, "listen_events"), STORED_EVENTS)


def cancelled_listeners(events: DataFrame) -> DataFrame:
    """Ids of all listeners who cancelled: column ``user_id``."""
    gone = events.where((F.col("page") == CANCEL_PAGE) & is_listener())
    return gone.select(F.col("userId").alias("user_id")).distinct()


def _erase(spark: SparkSession, table: DataFrame, user: str, listeners: DataFrame, path: str, parts: list[str]) -> int:
    """Erase the listeners' rows from the partitions that hold any; returns how many went."""
    who = listeners.select(F.col("user_id").alias(user))
    held = table.join(who, user, "left_semi").groupBy(*parts).agg(F.count(F.lit(1)).alias("n")).collect()  # a row per partition
    removed = sum(r["n"] for r in held)
    if not removed:
        return 0
    if not parts:
        # The table is replaced as a whole, so the rows that stay are first written elsewhere.
        write_table(stage_table(table.join(who, user, "left_anti"), "rows_left"), path)
        return removed
    months = [tuple(r[c] for c in parts) for r in held]
    left = table.where(_in_months(months)).join(who, user, "left_anti").select(table.columns)
    kept = {tuple(r) for r in left.select(*parts).distinct().collect()}
    replace_partitions(spark, left.hint("rebalance", *parts), path, parts, [m for m in months if m not in kept])
    return removed


def erase_listeners(spark: SparkSession, root: str, listeners: DataFrame) -> DataFrame:
    """Erase all rows of ``listeners`` (column ``user_id``) from the stored log, users and songplays.

    Rows with a null or empty user id stay, whatever is asked for. Returns, per table, the rows
    removed and those left, read back from storage. Erasing again removes nothing.
    """
    who = stage_table(listeners.where(is_listener("user_id")).select("user_id").distinct(), "erased")
    tables = {"listen_events": (lambda: read_events(spark, root), "userId", MONTH),
              "users": (lambda: read_star_table(spark, root, "users"), "user_id", []),
              "songplays": (lambda: read_star_table(spark, root, "songplays"), "user_id", MONTH)}
    removed = {name: _erase(spark, read(), user, who, join_path(root, name), parts)
               for name, (read, user, parts) in tables.items()}
    rows = [(name, removed[name], read().count()) for name, (read, _, _) in tables.items()]
    return spark.createDataFrame(rows, "table_name string, rows_removed long, rows_left long")


# A new catalog delivery -----------------------------------------------------

def backfill_catalog(spark: SparkSession, events: DataFrame, stored: DataFrame, delivered: DataFrame, root: str) -> DataFrame:
    """Merge ``delivered`` catalog records into the tables under ``root``, built over ``stored`` records and ``events``.

    Songs and artists gain the new records' rows. Songplays are built again only for months with a play
    that matches a new record. Merge each delivery once. Returns, per month with plays: ``plays``;
    ``filled``, those that only a new record matches; ``unmatched``, those that none does; and
    ``row_count``, the month's songplays read back.
    """
    write_star_table(star.songs_table(delivered), root, "songs", mode="append")
    write_star_table(star.artists_table(delivered), root, "artists", mode="append")

    keys = list(star.PLAY_MATCH_KEYS)
    played = (star.plays(events).select(utc_year("ts").alias("year"), utc_month("ts").alias("month"), *keys)
              .groupBy(*MONTH, *keys).agg(F.count(F.lit(1)).alias("n")))
    for mark, records in (("old", stored), ("new", delivered)):
        known = records.select(*[F.col(c).alias(k) for c, k in zip(star.CATALOG_MATCH_KEYS, keys)]).distinct()
        played = played.join(known.withColumn(mark, F.lit(True)), keys, "left")
    plays_where = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    months = stage_table(played.groupBy(*MONTH).agg(
        F.sum("n").alias("plays"), plays_where(F.col("old").isNull() & F.col("new")).alias("filled"),
        plays_where(F.col("old").isNull() & F.col("new").isNull()).alias("unmatched"),
        F.max(F.coalesce("new", F.lit(False))).alias("changed")), "matched_months")

    changed = [(r["year"], r["month"]) for r in months.where("changed").collect()]  # one row per month
    if changed:
        part = events.withColumns({"year": utc_year("ts"), "month": utc_month("ts")}).where(_in_months(changed))
        again = star.songplays_table(part.select(events.columns), stored.unionByName(delivered))
        replace_partitions(spark, again.hint("rebalance", *MONTH), join_path(root, "songplays"), MONTH)
    back = read_star_table(spark, root, "songplays").groupBy(*MONTH).agg(F.count(F.lit(1)).alias("row_count"))
    return months.join(back, MONTH).select(*MONTH, "plays", "filled", "unmatched", "row_count")
