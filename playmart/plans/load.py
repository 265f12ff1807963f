"""Load JSON deliveries into the star schema, in bulk or one day at a time.

The catalog load parses song-file lines once into a typed staging table,
split by validity, then writes ``songs`` (partitioned by year and artist_id),
``artists`` and a quarantine of rejected lines. The log load does the same for
log lines and writes ``users``, ``time`` (partitioned by year and month) and
``songplays`` (partitioned by year and month of start_time), matching plays to
the valid catalog records. Staging through Parquet parses each line once and
cuts the lineage, so a lost executor never re-parses the JSON.

Every table is replaced as a whole; a rerun rewrites them all, so a run that
stopped part-way is repaired by running again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.plans import star
from playmart.session import join_path
from playmart.sources.json_lines import checked_lines
from playmart.sources.lake import (
    read_star_table, read_table, table_row_counts, write_star_table, write_table,
)

log = logging.getLogger(__name__)

STAGING = "_staging"
QUARANTINE = "quarantine"


def _stage(spark: SparkSession, checked: DataFrame, path: str, good_schema, bad_schema) -> tuple[DataFrame, DataFrame]:
    """Write parsed lines once, split by validity; returns (valid, rejected) as read back."""
    part = F.when(F.col("reason").isNull(), "valid").otherwise("rejected")
    checked.withColumn("part", part).write.mode("overwrite").partitionBy("part").parquet(path)
    staged = spark.read.schema(schemas.T.StructType([*checked.schema.fields, schemas.T.StructField("part", schemas.S)])).parquet(path)
    return (staged.where(F.col("part") == "valid").select(*[f.name for f in good_schema.fields]),
            staged.where(F.col("part") == "rejected").select(*[f.name for f in bad_schema.fields]))


CATALOG_REJECT = schemas.struct(("file_path", schemas.S), ("line", schemas.S), ("reason", schemas.S))
LOG_REJECT = schemas.struct(("file_path", schemas.S), ("line_no", schemas.L), ("line", schemas.S),
                            ("reason", schemas.S))


def stage_catalog_lines(spark: SparkSession, lines: DataFrame, output_root: str) -> tuple[DataFrame, DataFrame]:
    """Parse song-file lines once; returns (valid catalog records, rejected lines)."""
    checked = checked_lines(lines, schemas.CATALOG_JSON_KINDS, schemas.SCANNED_CATALOG.fieldNames())
    return _stage(spark, checked, join_path(output_root, STAGING, "catalog_lines"),
                  schemas.SCANNED_CATALOG, CATALOG_REJECT)


def stage_log_lines(spark: SparkSession, lines: DataFrame, output_root: str,
                    name: str = "log_lines") -> tuple[DataFrame, DataFrame]:
    """Parse log lines once; returns (valid events, rejected lines)."""
    checked = checked_lines(lines, schemas.LOG_JSON_KINDS, schemas.SCANNED_LOG.fieldNames())
    return _stage(spark, checked, join_path(output_root, STAGING, name),
                  schemas.SCANNED_LOG, LOG_REJECT)


def catalog_load(spark: SparkSession, lines: DataFrame, output_root: str,
                 quarantine_name: str = "song_lines",
                 quality_limits: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Write songs, artists and the rejected catalog lines under ``output_root``.

    ``quality_limits`` maps data-quality rules (see
    ``quality.catalog_quality_report``) to the most offending records allowed;
    the load stops with ``QualityLimitExceeded`` before writing any table when
    one is exceeded. Returns (report of row counts read back, valid catalog
    records for the log load).
    """
    records, rejected = stage_catalog_lines(spark, lines, output_root)
    if quality_limits:
        from playmart.plans.quality import catalog_quality_report, enforce_limits
        enforce_limits(catalog_quality_report(records.drop("file_path")), quality_limits)
    write_star_table(star.songs_table(records), output_root, "songs")
    write_star_table(star.artists_table(records), output_root, "artists")
    qpath = join_path(output_root, QUARANTINE, quarantine_name)
    write_table(rejected, qpath)
    report = table_row_counts({
        "songs": read_star_table(spark, output_root, "songs"),
        "artists": read_star_table(spark, output_root, "artists"),
        "rejected": read_table(spark, qpath, CATALOG_REJECT),
    })
    return report, records


def _events_from_scan(scanned: DataFrame) -> DataFrame:
    """Typed log records in the column layout of the event table.

    The delivering file path stands in for ``source_file``; other extra
    columns of ``scanned`` are kept after the event columns.
    """
    extra = [c for c in scanned.columns if c not in schemas.SCANNED_LOG.fieldNames()]
    return scanned.select(*[F.col(c) if c in scanned.columns else F.col("file_path").alias(c)
                            for c in schemas.EVENT_COLUMNS], *extra)


def log_load(spark: SparkSession, lines: DataFrame, catalog: DataFrame, output_root: str,
             quarantine_name: str = "log_lines") -> DataFrame:
    """Write users, time, songplays and the rejected log lines under ``output_root``.

    Returns the row counts read back: users, time, songplays, rejected.
    """
    events, rejected = stage_log_lines(spark, lines, output_root)
    ev = _events_from_scan(events)
    write_star_table(star.users_table(ev), output_root, "users")
    write_star_table(star.time_table(ev), output_root, "time")
    write_star_table(star.songplays_table(ev, catalog), output_root, "songplays")
    qpath = join_path(output_root, QUARANTINE, quarantine_name)
    write_table(rejected, qpath)
    return table_row_counts({
        "users": read_star_table(spark, output_root, "users"),
        "time": read_star_table(spark, output_root, "time"),
        "songplays": read_star_table(spark, output_root, "songplays"),
        "rejected": read_table(spark, qpath, LOG_REJECT),
    })


def full_load(spark: SparkSession, song_lines: DataFrame, log_lines: DataFrame,
              output_root: str) -> DataFrame:
    """Rebuild all five tables: the catalog load, then the log load.

    Returns row counts read back for the five tables and both quarantines.
    """
    cat_report, records = catalog_load(spark, song_lines, output_root)
    log_report = log_load(spark, log_lines, records, output_root)
    names = {"rejected": "rejected_song_lines"}
    lnames = {"rejected": "rejected_log_lines"}
    return (cat_report.replace(names, subset=["table_name"])
            .unionByName(log_report.replace(lnames, subset=["table_name"])))


SONG_FILES, LOG_FILES = "song_data/*/*/*/*.json", "log-data/*/*/*.json"


def read_lines(spark: SparkSession, input_root: str, pattern: str) -> DataFrame:
    """Lines of all files under ``input_root`` that match ``pattern``, but for blank ones.

    Columns: file_path (below the root), line_no (null, as files are read in parallel) and line.
    """
    text = spark.read.text(join_path(input_root, pattern)).where(~F.col("value").rlike(r"^\s*$"))
    return text.select(F.substring_index("_metadata.file_path", "/", -len(pattern.split("/"))).alias("file_path"),
                       F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))


def load_files(spark: SparkSession, input_root: str, output_root: str) -> DataFrame:
    """Load the JSON files under ``input_root`` into the five star tables under ``output_root``.

    Song files lie in three levels of folders below ``song_data``, log files in
    two below ``log-data``. Returns row counts read back, as ``full_load`` does.
    """
    return full_load(spark, read_lines(spark, input_root, SONG_FILES), read_lines(spark, input_root, LOG_FILES), output_root)


def write_star_tables(catalog: DataFrame, events: DataFrame, output_root: str) -> None:
    """Write the five star tables from typed catalog records and log events."""
    write_star_table(star.songs_table(catalog), output_root, "songs")
    write_star_table(star.artists_table(catalog), output_root, "artists")
    write_star_table(star.users_table(events), output_root, "users")
    write_star_table(star.time_table(events), output_root, "time")
    write_star_table(star.songplays_table(events, catalog), output_root, "songplays")


def star_load(spark: SparkSession, catalog: DataFrame, events: DataFrame, output_root: str) -> DataFrame:
    """Write the five star tables and report their row counts as read back."""
    write_star_tables(catalog, events, output_root)
    return table_row_counts({n: read_star_table(spark, output_root, n) for n in schemas.STAR_TABLES})


# A pattern for the years suffices: Spark finds the many artist folders below them in parallel.
PARTITION_GLOBS = {"songs": "year=*", "time": "year=*/month=*", "songplays": "year=*/month=*"}


def star_roundtrip(spark: SparkSession, catalog: DataFrame, events: DataFrame, output_root: str) -> DataFrame:
    """Write the five tables, read them back through partition path patterns
    with their declared schemas, and report row counts and column types."""
    write_star_tables(catalog, events, output_root)
    parts = []
    for name, (schema, _) in schemas.STAR_TABLES.items():
        back = read_star_table(spark, output_root, name, PARTITION_GLOBS.get(name))
        cols = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in back.schema.fields)
        parts.append(back.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count", F.lit(cols).alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unfinished_tables(spark: SparkSession, output_root: str) -> list[str]:
    """Star tables under ``output_root`` that are missing or were not committed."""
    from playmart.sources.lake import is_complete
    return [n for n in schemas.STAR_TABLES if not is_complete(spark, join_path(output_root, n))]


def full_load_rerun(spark: SparkSession, song_lines: DataFrame, log_lines: DataFrame,
                    output_root: str) -> DataFrame:
    """Run the full load again over an output root a stopped or earlier run left behind.

    Every table is replaced as a whole, so rows of the earlier run cannot
    survive and none is written twice; tables without a commit marker are
    logged before they are redone. Output files of
    a stopped job sit in ``_temporary`` folders that readers never list, and
    are replaced by the overwrite.
    """
    log.warning("unfinished tables under %s: %s", output_root, unfinished_tables(spark, output_root) or "none")
    return full_load(spark, song_lines, log_lines, output_root)
