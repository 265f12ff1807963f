"""User dimensions kept over time: level history and the current profile.

``users_level_history`` is a slowly changing dimension: one row per continuous
period a user spent at one level. ``current_users`` keeps one row per user from
the user's latest event. Both have merge functions that fold a new batch into
a stored table, so a daily job only reads the day's events and the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.events import is_listener
from playmart.functions.time import MS_PER_DAY, file_date, ms_to_timestamp
from playmart.operators.match import salted_left_join
from playmart.operators.pick import asc_nulls_last, pick_first
from playmart.operators.prefix import running_total_before
from playmart.operators.sequence import with_next
from playmart.schemas import EVENT_COLUMNS
from playmart.session import stage_table, work_dir
from playmart.sources.lake import write_table


def _day():
    return F.floor(F.col("ts") / F.lit(MS_PER_DAY))


def level_periods(events: DataFrame) -> DataFrame:
    """Periods as epoch values: user_id, level, from_ts, to_ts, events and, for a listener's last period, last_ts: its last event."""
    # Written once, since the steps below read it several times.
    keyed = stage_table(events.where(is_listener() & F.col("level").isNotNull())
                        .groupBy("userId", "ts", "level").agg(F.count(F.lit(1)).alias("_n")), "level_events")
    seq = with_next(keyed, ["userId"], [F.col("ts"), F.col("level")], _day(), ["ts", "level"])
    changed = (seq.where(F.col("next_exists") & (F.col("next_level") != F.col("level")))
               .select("userId", F.col("next_ts").alias("ts"), F.col("next_level").alias("level")))
    firsts = (keyed.groupBy("userId").agg(F.min(F.struct("ts", "level")).alias("_f"))
              .select("userId", "_f.ts", "_f.level"))
    starts = changed.unionByName(firsts)
    cum = running_total_before(keyed, ["userId"], ["ts", "level"], _day(), "_n", "_before")
    totals = keyed.groupBy("userId").agg(F.sum("_n").alias("_total"), F.max("ts").alias("_last"))
    s = starts.join(cum.select("userId", "ts", "level", "_before"), ["userId", "ts", "level"])
    w = Window.partitionBy("userId").orderBy("ts", "level")
    return (s.join(totals, "userId")
            .select(F.col("userId").alias("user_id"), "level", F.col("ts").alias("from_ts"),
                    F.lead("ts").over(w).alias("to_ts"),
                    (F.coalesce(F.lead("_before").over(w), F.col("_total")) - F.col("_before")).alias("events"), "_last")
            .withColumn("last_ts", F.when(F.col("to_ts").isNull(), F.col("_last"))).drop("_last"))


def users_level_history(events: DataFrame) -> DataFrame:
    """One row per user and continuous period at one level."""
    return _history(level_periods(events))


def _history(periods: DataFrame) -> DataFrame:
    return periods.select("user_id", "level", ms_to_timestamp("from_ts").alias("valid_from"),
                          ms_to_timestamp("to_ts").alias("valid_to"),
                          F.col("to_ts").isNull().alias("is_current"), "events")


def merge_level_periods(stored: DataFrame, log: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch of events, late ones included, into stored periods (as ``level_periods`` returns them).

    ``log`` holds all events so far, those of the batch too. Where all of a listener's events in
    the batch are newer than the stored ones, the last period goes on or ends,
    and ``log`` is not read. Otherwise the listener's periods are worked out again from the last one that
    began before the batch's first event, from the part of ``log`` since then. Earlier periods and other
    listeners' stay as stored.
    """
    batch = batch.where(is_listener() & F.col("level").isNotNull()).select("userId", "ts", "level")
    since = batch.groupBy(F.col("userId").alias("user_id")).agg(F.min("ts").alias("_since"))
    begins = F.struct("from_ts", "level")
    known = stored.join(since, "user_id").groupBy("user_id").agg(
        F.max("last_ts").alias("_last"), F.max(F.when(F.col("from_ts") < F.col("_since"), begins)).alias("_restart"))
    touched = stage_table(since.join(known, "user_id", "left").select(
        "user_id", "_since", "_restart", F.coalesce(F.col("_last") >= F.col("_since"), F.lit(False)).alias("_late")), "touched")
    kept = (stored.join(touched, "user_id", "left")
            .where(F.col("_late").isNull() | F.when(F.col("_late"), begins < F.col("_restart")).otherwise(F.col("to_ts").isNotNull()))
            .select(stored.columns))
    late, in_order = touched.where("_late"), touched.where("not _late").select("user_id")
    last = stored.where("to_ts is null").join(in_order, "user_id", "left_semi")
    new = level_periods(salted_left_join(batch, in_order, ["userId"], ["user_id"], "inner").select("userId", "ts", "level"))
    merged = kept.unionByName(_continued(last.unionByName(new)))
    earliest = late.agg(F.min(F.coalesce("_restart.from_ts", "_since"))).first()[0]
    if earliest is None:
        return merged
    again = (salted_left_join(log.where(F.col("ts") >= earliest), late, ["userId"], ["user_id"], "inner")
             .where(F.col("_restart").isNull() | (F.struct(F.col("ts").alias("from_ts"), "level") >= F.col("_restart"))))
    return merged.unionByName(level_periods(again.select("userId", "ts", "level")))


def _continued(periods: DataFrame) -> DataFrame:
    """Join a listener's periods that follow each other at the same level."""
    w = Window.partitionBy("user_id").orderBy("from_ts", "level")
    joined = (periods.withColumn("_new", F.when(F.lag("level").over(w) == F.col("level"), 0).otherwise(1))
              .withColumn("_period", F.sum("_new").over(w)).groupBy("user_id", "level", "_period")
              .agg(F.min("from_ts").alias("from_ts"), F.sum("events").alias("events"), F.max("last_ts").alias("_last")))
    return joined.withColumn("to_ts", F.lead("from_ts").over(w)).select(
        "user_id", "level", "from_ts", "to_ts", "events", F.when(F.col("to_ts").isNull(), F.col("_last")).alias("last_ts"))


def _by_delivery_month(events: DataFrame, first, merge, label: str) -> DataFrame:
    """Store ``first`` of the first month's deliveries, then merge one month after another into it.

    ``merge`` takes the stored table, all events delivered so far and those of the month.
    The events are stored by month first, so that each merge reads only the months it needs.
    """
    month = F.coalesce(F.date_format(file_date("source_file"), "yyyy-MM"), F.lit("undated"))
    dated = events.withColumn("delivered", month)
    path = work_dir(events.sparkSession, "events_by_month")
    write_table(dated, path, ["delivered"], by_size=False)
    events = events.sparkSession.read.schema(dated.schema).parquet(path)
    months = sorted(r[0] for r in events.select("delivered").distinct().collect())
    stored = stage_table(first(events.where(F.col("delivered") == months[0]) if months else events), label)
    for m in months[1:]:
        stored = stage_table(merge(stored, events.where(F.col("delivered") <= m), events.where(F.col("delivered") == m)), label)
    return stored


def stored_level_history(events: DataFrame) -> DataFrame:
    """The level history, kept in a stored table that each month's deliveries are merged into."""
    return _history(_by_delivery_month(events, level_periods, merge_level_periods, "level_history"))


def stored_current_users(events: DataFrame) -> DataFrame:
    """Current users, kept in a stored table that each month's deliveries are merged into."""
    return current_users_from_state(_by_delivery_month(
        events, current_users_state, lambda stored, _, batch: merge_current_users(stored, batch), "current_users"))


CURRENT_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level", "location",
                   "first_seen", "last_seen"]
_REST = [c for c in EVENT_COLUMNS if c not in ("userId", "ts", "level", "sessionId", "itemInSession")]


def _rows_at(rows: DataFrame, best: DataFrame) -> DataFrame:
    """Rows whose (ts, level, sessionId, itemInSession) is ``_k`` of their user. A null there equals a null."""
    same = F.col("userId") == F.col("_user")
    for name in ("ts", "level", "sessionId", "itemInSession"):
        same = same & F.col(name).eqNullSafe(F.col(f"_k.{name}"))
    return rows.join(best.withColumnRenamed("userId", "_user"), same).drop("_user", "_k")


def _latest_candidates(events: DataFrame) -> DataFrame:
    """Per user: the latest event (greatest ts, level, sessionId, itemInSession,
    then the other columns ascending, nulls last) and the first ts seen.

    The greatest key is an ordinary aggregate; only the events carrying it
    are joined back, on keys that include ts, so no user's history is
    gathered in one task.
    """
    e = events.where(is_listener())
    key = F.struct("ts", "level", "sessionId", "itemInSession")
    best = e.groupBy("userId").agg(F.max(key).alias("_k"), F.min("ts").alias("_first"))
    ties = _rows_at(e, best.select("userId", "_first", "_k"))
    order = [x for c in _REST for x in asc_nulls_last(c)]
    picked = pick_first(ties, ["userId"], order,
                        ["ts", "level", "sessionId", "itemInSession", "_first", *_REST])
    return picked


def current_users(events: DataFrame) -> DataFrame:
    """One row per listener from its latest event, with first and last seen times."""
    return _current_from_candidates(_latest_candidates(events))


def _current_from_candidates(c: DataFrame) -> DataFrame:
    return c.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level", "location",
                    ms_to_timestamp("_first").alias("first_seen"), ms_to_timestamp("ts").alias("last_seen"))


def current_users_state(events: DataFrame) -> DataFrame:
    """The stored form of current users: the latest event's columns plus first ts."""
    return _latest_candidates(events)


def merge_current_users(stored_state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch into stored state by user id; the result does not depend
    on how the events were split into batches or on repeated rows."""
    incoming = _latest_candidates(batch)
    both = stored_state.unionByName(incoming)
    key = F.struct("ts", "level", "sessionId", "itemInSession")
    best = both.groupBy("userId").agg(F.max(key).alias("_k"), F.min("_first").alias("_first_all"))
    ties = _rows_at(both, best)
    order = [x for c in _REST for x in asc_nulls_last(c)]
    picked = pick_first(ties, ["userId"], order,
                        ["ts", "level", "sessionId", "itemInSession", "_first_all", *_REST])
    return picked.withColumnRenamed("_first_all", "_first")


def current_users_from_state(state: DataFrame) -> DataFrame:
    return _current_from_candidates(state)
