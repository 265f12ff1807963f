"""Streaming jobs: songplays, running counts, hourly windows, sessions,
de-duplication and log ingestion.

Each ``start_*`` function starts a query and returns it; ``trigger`` is passed
to ``DataStreamWriter.trigger`` (for example ``{"availableNow": True}`` to
drain what has landed and stop, or ``{"processingTime": "1 minute"}``).
Each ``read_*`` function returns the job's result from its output folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playmart import schemas
from playmart.functions.events import is_listener, is_play
from playmart.functions.time import MS_PER_HOUR, ms_to_timestamp, utc_date
from playmart.operators.pick import asc_nulls_last, pick_first
from playmart.plans import star
from playmart.plans.load import LOG_REJECT
from playmart.sources.json_lines import parse_log_lines
from playmart.streaming.sink import BATCH, read_batches, write_batch

DEFAULT_TRIGGER = {"availableNow": True}


def _start(df: DataFrame, name: str, checkpoint: str, trigger: dict | None, batch_fn=None,
           output_mode: str = "append") -> StreamingQuery:
    w = (df.writeStream.queryName(name).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)))
    return w.foreachBatch(batch_fn).start()


# Songplays ----------------------------------------------------------------------

def start_songplays(events: DataFrame, catalog: DataFrame, output: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Match each batch's plays to the static catalog and add them to songplays.

    The batch is matched with the same skew-aware join as the batch table
    (hot tracks split across tasks) and written under year/month partitions.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        write_batch(star.songplays_table(df, catalog), output, batch_id, ["year", "month"])
        df.unpersist()
    return _start(events.where(is_play()), "songplays", checkpoint, trigger, batch)


def read_songplays(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, _with_batch(schemas.SONGPLAYS)).select(
        *schemas.SONGPLAYS.fieldNames())


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])


# Running counts per user ------------------------------------------------------------

def start_plays_per_user(events: DataFrame, output: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running play counts per user id; each batch emits the users whose count changed."""
    counts = (events.where(is_play()).groupBy(F.col("userId").alias("user_id"))
              .agg(F.count(F.lit(1)).alias("count")))

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, output, batch_id)
    return _start(counts, "plays_per_user", checkpoint, trigger, batch, "update")


def read_plays_per_user(spark: SparkSession, output: str) -> DataFrame:
    """Latest count of each user id."""
    schema = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("count", T.LongType()),
                           T.StructField(BATCH, T.LongType())])
    updates = read_batches(spark, output, schema)
    return (updates.groupBy("user_id").agg(F.max(F.struct(BATCH, "count")).alias("_l"))
            .select("user_id", F.col("_l.count").alias("count")))


# Hourly windows ------------------------------------------------------------------

def start_hourly_plays(events: DataFrame, output: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Plays per hourly event-time window and user, late events included.

    Spark keeps the (window, user) counts in its state store; each batch
    emits the keys it changed. Distinct listeners come from those keys.
    """
    plays = events.where(is_play()).withColumn("_t", ms_to_timestamp("ts"))
    counts = (plays.groupBy(F.window("_t", "1 hour").alias("w"), F.col("userId"))
              .agg(F.count(F.lit(1)).alias("plays")))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "userId", "plays")

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, output, batch_id)
    return _start(out, "hourly_plays", checkpoint, trigger, batch, "update")


def read_hourly_plays(spark: SparkSession, output: str) -> DataFrame:
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType()),
                           T.StructField("userId", T.StringType()), T.StructField("plays", T.LongType()),
                           T.StructField(BATCH, T.LongType())])
    updates = read_batches(spark, output, schema)
    latest = (updates.groupBy("window_start", "window_end", "userId")
              .agg(F.max(F.struct(BATCH, "plays")).alias("_l")))
    return (latest.groupBy("window_start", "window_end")
            .agg(F.sum("_l.plays").alias("plays"), F.count(F.when(is_listener("userId"), 1)).alias("listeners")))


WINDOW_PLAYS = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("plays", T.LongType())])
#: Without it, Spark tells late rows by the watermark of one batch earlier.
_ONE_STATEFUL_OPERATOR = "spark.sql.streaming.statefulOperator.allowMultiple"


def start_hourly_plays_watermark(events: DataFrame, output: str, checkpoint: str,
                                 delay_ms: int = 24 * MS_PER_HOUR,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Hourly play counts with a lateness bound.

    Spark keeps the open windows in its state. In each batch the watermark is the
    largest ts of all earlier batches, plays or not, minus ``delay_ms``; a play whose hour ends
    at or before it is dropped. A window is written once, after the watermark has
    passed its end. Times before 1970 always count as late.
    """
    # Plays are counted, not filtered: a filter would move below the watermark and hide the other events from it.
    counts = (events.select(ms_to_timestamp("ts").alias("_t"), is_play().alias("_play"))
              .withWatermark("_t", f"{delay_ms} milliseconds").groupBy(F.window("_t", "1 hour").alias("w"))
              .agg(F.count_if("_play").alias("plays")).select(F.col("w.start").alias("window_start"), "plays"))

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df.where("plays > 0"), output, batch_id)

    conf = events.sparkSession.conf
    before = conf.get(_ONE_STATEFUL_OPERATOR)
    conf.set(_ONE_STATEFUL_OPERATOR, "false")
    try:
        return _start(counts, "hourly_plays_watermark", checkpoint, trigger, batch)
    finally:
        conf.set(_ONE_STATEFUL_OPERATOR, before)


def read_hourly_plays_watermark(events: DataFrame, output: str, delay_ms: int = 24 * MS_PER_HOUR) -> DataFrame:
    """Kept and dropped plays of every window, once the stream has read all of ``events``.

    ``events`` are the stream's events as a stored table. What a closed window lacks of
    their plays was dropped; a window that is still open has dropped none.
    """
    final = read_batches(events.sparkSession, output, _with_batch(WINDOW_PLAYS)).select("window_start", F.col("plays").alias("_kept"))
    start = F.floor(F.col("ts") / F.lit(MS_PER_HOUR)) * F.lit(MS_PER_HOUR)
    total = events.where("ts is not null").groupBy(start.cast("long").alias("_ms")).agg(F.count_if(is_play()).alias("_all"), F.max("ts").alias("_last"))
    newest = total.agg(F.max("_last").alias("_newest"))  # one row
    end = F.col("_ms") + F.lit(MS_PER_HOUR)
    plays = F.when(end <= F.greatest(F.col("_newest") - F.lit(delay_ms), F.lit(0)), F.coalesce("_kept", F.lit(0))).otherwise(F.col("_all"))
    return (total.where("_all > 0").crossJoin(F.broadcast(newest)).withColumn("window_start", ms_to_timestamp("_ms"))
            .join(final, "window_start", "left")
            .select("window_start", ms_to_timestamp(end).alias("window_end"), plays.cast("long").alias("plays"),
                    (F.col("_all") - plays).cast("long").alias("dropped")))


# Listening sessions -----------------------------------------------------------

SESSION_STATE = T.StructType([T.StructField("starts", T.ArrayType(T.LongType())),
                              T.StructField("lasts", T.ArrayType(T.LongType())),
                              T.StructField("counts", T.ArrayType(T.LongType()))])
SESSION_OUT = T.StructType([T.StructField("user_id", T.StringType()),
                            T.StructField("start_ms", T.LongType()),
                            T.StructField("last_ms", T.LongType()),
                            T.StructField("plays", T.LongType())])


def merge_sessions(starts: list[int], lasts: list[int], counts: list[int], new_ts: list[int],
                   gap_ms: int) -> tuple[list[int], list[int], list[int]]:
    """Merge new play times into sessions (start, last, plays) split by gaps over ``gap_ms``."""
    items = [(s, l, c) for s, l, c in zip(starts, lasts, counts)] + [(t, t, 1) for t in new_ts]
    items.sort()
    out_s, out_l, out_c = [], [], []
    for s, l, c in items:
        if out_s and s - out_l[-1] <= gap_ms:
            out_l[-1] = max(out_l[-1], l)
            out_c[-1] += c
        else:
            out_s.append(s)
            out_l.append(l)
            out_c.append(c)
    return out_s, out_l, out_c


def start_listening_sessions(events: DataFrame, output: str, checkpoint: str,
                             gap_ms: int = 30 * 60 * 1000, trigger: dict | None = None) -> StreamingQuery:
    """Per user, plays grouped into sessions separated by more than ``gap_ms``.

    A custom stateful operator (``applyInPandasWithState``) keeps each user's
    sessions; a late play merges into, or joins, earlier sessions. Each batch
    emits the sessions it changed; one that went into an earlier one, or now
    starts sooner, is taken back with 0 plays at its old start.
    """
    plays = (events.where(is_play() & is_listener() & F.col("ts").isNotNull())
             .select(F.col("userId").alias("user_id"), "ts"))

    def update(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new_ts = [int(t) for pdf in pdfs for t in pdf["ts"].tolist()]
        if state.exists:
            s, l, c = state.get
            s, l, c = list(s), list(l), list(c)
        else:
            s, l, c = [], [], []
        before = set(zip(s, l, c))
        gone = set(s)
        s, l, c = merge_sessions(s, l, c, new_ts, gap_ms)
        state.update((s, l, c))
        changed = [x for x in zip(s, l, c) if x not in before] + [(t, t, 0) for t in gone.difference(s)]
        yield pd.DataFrame([(key[0], *x) for x in changed], columns=SESSION_OUT.fieldNames())

    sessions = plays.groupBy("user_id").applyInPandasWithState(
        update, SESSION_OUT, SESSION_STATE, "update", GroupStateTimeout.NoTimeout)

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, output, batch_id)
    return _start(sessions, "listening_sessions", checkpoint, trigger, batch, "update")


def read_listening_sessions(spark: SparkSession, output: str, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """Each user's sessions as last emitted."""
    rows = read_batches(spark, output, _with_batch(SESSION_OUT))
    current = (rows.groupBy("user_id", "start_ms").agg(F.max(F.struct(BATCH, "last_ms", "plays")).alias("_l"))
               .select("user_id", "start_ms", "_l.last_ms", "_l.plays").where("plays > 0"))
    return current.select("user_id", ms_to_timestamp("start_ms").alias("session_start"),
                          ms_to_timestamp(F.col("last_ms") + F.lit(gap_ms)).alias("session_end"), "plays")


# De-duplication ------------------------------------------------------------------

def start_dedup_events(events: DataFrame, output: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Pass each event on once: the first batch carrying it, its smallest file name there.

    Output is partitioned by the UTC event date; copies share the event time,
    so each batch only reads the stored partitions of the dates it carries.
    """
    spark = events.sparkSession
    content = schemas.EVENT_CONTENT_COLUMNS
    out_schema = T.StructType([*schemas.EVENT.fields, T.StructField("event_date", T.DateType()),
                               T.StructField(BATCH, T.LongType())])

    def batch(df: DataFrame, batch_id: int) -> None:
        first = pick_first(df, content, asc_nulls_last("source_file"), ["source_file"])
        first = first.withColumn("event_date", utc_date("ts"))
        stored = read_batches(spark, output, out_schema).where(F.col(BATCH) < batch_id)
        dates = first.select("event_date").distinct()
        stored = stored.join(F.broadcast(dates), "event_date", "left_semi")
        cond = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in content]
        s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in content])
        from functools import reduce
        new = first.join(s, reduce(lambda a, b: a & b, cond), "left_anti")
        write_batch(new.select(*schemas.EVENT_COLUMNS, "event_date"), output, batch_id, ["event_date"])

    return _start(events, "dedup_events", checkpoint, trigger, batch)


def read_dedup_events(spark: SparkSession, output: str) -> DataFrame:
    schema = T.StructType([*schemas.EVENT.fields, T.StructField("event_date", T.DateType()),
                           T.StructField(BATCH, T.LongType())])
    return read_batches(spark, output, schema).select(*schemas.EVENT_COLUMNS)


# Log ingestion -----------------------------------------------------------------

def start_log_ingest(lines: DataFrame, output: str, quarantine: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Parse landing log lines with the declared schema; append valid records
    to ``output`` and rejected lines, with their reason, to ``quarantine``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        good, bad = parse_log_lines(df)
        write_batch(good, output, batch_id)
        write_batch(bad, quarantine, batch_id)
        df.unpersist()
    return _start(lines, "log_ingest", checkpoint, trigger, batch)


def read_log_ingest(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, _with_batch(schemas.SCANNED_LOG)).select(
        *schemas.SCANNED_LOG.fieldNames())


def read_log_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_batches(spark, quarantine, _with_batch(LOG_REJECT)).select(*LOG_REJECT.fieldNames())
