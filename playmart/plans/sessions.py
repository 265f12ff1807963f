"""Sessions, navigation and listener histories from the activity log.

Where a report says rows identical but for the delivering file count once,
the log is first reduced to distinct event content (``distinct_events``).
Sequences (the next event of a session, a user's previous level) use
``operators.sequence.with_next``, which splits long histories by UTC day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import CANCEL_PAGE, is_listener, is_play, row_key
from playmart.functions.time import MS_PER_DAY, monday_of, ms_to_timestamp, utc_date, utc_month, utc_year
from playmart.operators.match import salted_left_join
from playmart.operators.pick import asc_nulls_last
from playmart.operators.sequence import with_next
from playmart.schemas import EVENT_CONTENT_COLUMNS


def distinct_events(events: DataFrame, *columns: str) -> DataFrame:
    """The given columns of each event: rows equal in all columns but source_file count once."""
    return events.select(*columns, *row_key(EVENT_CONTENT_COLUMNS)).distinct()


def _day(ts: str = "ts"):
    return F.floor(F.col(ts) / F.lit(MS_PER_DAY))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: its user, time span, events, plays and seconds played."""
    e = distinct_events(events.where(F.col("sessionId").isNotNull()), "sessionId", "userId", "ts", "page", "length")
    play = is_play()
    return (e.groupBy(F.col("sessionId").alias("session_id"))
            .agg(F.min("userId").alias("user_id"),
                 F.count_distinct("userId").alias("users"),
                 F.min("ts").alias("_min"), F.max("ts").alias("_max"),
                 F.count(F.lit(1)).alias("events"),
                 F.count(F.when(play, 1)).alias("plays"),
                 F.sum(F.when(play, F.col("length"))).alias("seconds"))
            .select("session_id", "user_id", "users",
                    ms_to_timestamp("_min").alias("started"), ms_to_timestamp("_max").alias("ended"),
                    "events", "plays", "seconds",
                    ((F.col("_max") - F.col("_min")) / F.lit(60000.0)).alias("minutes")))


def sessions_per_user(events: DataFrame) -> DataFrame:
    """Per listener: sessions, plays, plays per session and active days."""
    e = distinct_events(events.where(is_listener() & F.col("sessionId").isNotNull()), "userId", "sessionId", "ts", "page")
    # One row per session and day is all that the distinct counts have to hold.
    days = e.groupBy("userId", "sessionId", utc_date("ts").alias("_date")).agg(F.count(F.when(is_play(), 1)).alias("_plays"))
    return (days.groupBy(F.col("userId").alias("user_id"))
            .agg(F.count_distinct("sessionId").alias("sessions"),
                 F.sum("_plays").alias("plays"),
                 F.count_distinct("_date").alias("active_days"))
            .select("user_id", "sessions", "plays",
                    (F.col("plays") / F.col("sessions")).alias("plays_per_session"), "active_days"))


# Ties on (ts, itemInSession, page) are broken by the remaining columns, so the
# order within a session is total and results do not depend on input order.
_TIE_BREAK = ["userId", "auth", "method", "status", "level", "firstName", "lastName", "gender",
              "location", "userAgent", "registration", "song", "artist", "length"]


def _dealt_by_session(events: DataFrame, *columns) -> DataFrame:
    """Distinct rows of sessions with the given columns and ``_day``, dealt out once for all that follows.

    Neither removing copies nor finding next events within a session's day has to move the rows again.
    """
    return (events.where(F.col("sessionId").isNotNull()).select(*columns, _day().alias("_day"))
            .repartition("sessionId", "_day").distinct())


def _session_order():
    order = [*asc_nulls_last("ts"), *asc_nulls_last("itemInSession"), *asc_nulls_last("page")]
    for c in _TIE_BREAK:
        order += asc_nulls_last(c)
    return order


def skipped_plays(events: DataFrame) -> DataFrame:
    """Per listener: plays, plays cut short by the session's next event, and the rate."""
    e = _dealt_by_session(events, *EVENT_CONTENT_COLUMNS)
    seq = with_next(e, ["sessionId"], _session_order(), F.col("_day"), ["ts"])
    p = seq.where(is_play() & is_listener())
    skipped = (F.col("length").isNotNull() & F.col("next_exists")
               & (F.col("next_ts") < F.col("ts") + F.col("length") * F.lit(1000)))
    return (p.groupBy(F.col("userId").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count(F.when(skipped, 1)).alias("skipped"))
            .withColumn("skip_rate", F.col("skipped") / F.col("plays")))


def page_transitions(events: DataFrame) -> DataFrame:
    """Counts of consecutive (from_page, to_page) pairs within sessions."""
    # Events that tie on all of these have the same page, so their order does not matter.
    e = _dealt_by_session(events, "sessionId", "ts", "itemInSession", "page", *row_key(EVENT_CONTENT_COLUMNS))
    order = [F.col("ts"), *asc_nulls_last("itemInSession"), *asc_nulls_last("page")]
    seq = with_next(e, ["sessionId"], order, F.col("_day"), ["page"]).where(F.col("next_exists"))
    return (seq.groupBy(F.col("page").alias("from_page"), F.col("next_page").alias("to_page"))
            .agg(F.count(F.lit(1)).alias("count")))


def _level_sequence(events: DataFrame) -> DataFrame:
    e = events.where(is_listener() & F.col("level").isNotNull())
    order = [F.col("ts"), *asc_nulls_last("sessionId"), *asc_nulls_last("itemInSession"), F.col("level")]
    return with_next(e, ["userId"], order, _day(), ["ts", "level"])


def level_changes_monthly(events: DataFrame) -> DataFrame:
    """Upgrades (free to paid) and downgrades (paid to free) per UTC month of the change."""
    seq = _level_sequence(events).where(F.col("next_exists"))
    up = (F.col("level") == "free") & (F.col("next_level") == "paid")
    down = (F.col("level") == "paid") & (F.col("next_level") == "free")
    changes = seq.where(up | down).select(
        "userId", utc_year("next_ts").alias("year"), utc_month("next_ts").alias("month"),
        up.alias("_up"))
    return (changes.groupBy("year", "month")
            .agg(F.count(F.when(F.col("_up"), 1)).alias("upgrades"),
                 F.count(F.when(~F.col("_up"), 1)).alias("downgrades"),
                 F.count_distinct(F.when(F.col("_up"), F.col("userId"))).alias("users_upgraded")))


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Listeners first seen in a week (Monday, UTC) and how many return each later week."""
    weeks = (events.where(is_listener())
             .select("userId", monday_of(utc_date("ts")).alias("week")).distinct())
    cohorts = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (weeks.join(cohorts, "userId")
              .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    # One row per cohort week: bounded by the weeks of the time span.
    return (active.join(F.broadcast(sizes), "cohort_week")
            .select("cohort_week", "week_offset", "cohort_size", "active_users"))


def churned_users(events: DataFrame) -> DataFrame:
    """Listeners who cancelled, with their activity and last level before cancelling."""
    e = events.where(is_listener())
    churn = (e.where(F.col("page") == CANCEL_PAGE).groupBy("userId")
             .agg(F.min("ts").alias("_churn_ts")).withColumnRenamed("userId", "_cu"))
    stats = (e.groupBy("userId")
             .agg(F.min("ts").alias("_first"), F.count(F.when(is_play(), 1)).alias("plays"),
                  F.count_distinct(utc_date("ts")).alias("active_days")))
    before = (salted_left_join(e.select("userId", "ts", "level").where(F.col("level").isNotNull()),
                               churn, ["userId"], ["_cu"], "inner")
              .where(F.col("ts") <= F.col("_churn_ts"))
              .groupBy("userId").agg(F.max(F.struct("ts", "level")).alias("_last")))
    return (churn.withColumnRenamed("_cu", "userId").join(stats, "userId").join(before, "userId", "left")
            .select(F.col("userId").alias("user_id"), ms_to_timestamp("_churn_ts").alias("churn_time"),
                    ms_to_timestamp("_first").alias("first_seen"), "plays", "active_days",
                    F.col("_last.level").alias("last_level")))


def listening_sessions(events: DataFrame, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """Per listener, plays grouped into sessions separated by more than ``gap_ms``.

    The batch form of the streaming sessionizer: the next play of each play
    comes from the day-chunked ``with_next``, session numbers from day-chunked
    running totals, so a heavy listener's history is never sorted in one task.
    """
    from playmart.operators.prefix import running_total_before
    p = (events.where(is_play() & is_listener() & F.col("ts").isNotNull())
         .groupBy("userId", "ts").agg(F.count(F.lit(1)).alias("_n")))
    seq = with_next(p, ["userId"], [F.col("ts")], _day(), ["ts"])
    ends = seq.withColumn("_end", (~F.col("next_exists") | (F.col("next_ts") - F.col("ts") > F.lit(gap_ms)))
                          .cast("long"))
    numbered = running_total_before(ends, ["userId"], ["ts"], _day(), "_end", "_session")
    return (numbered.groupBy("userId", "_session")
            .agg(F.min("ts").alias("_start"), F.max("ts").alias("_last"), F.sum("_n").alias("plays"))
            .select(F.col("userId").alias("user_id"), ms_to_timestamp("_start").alias("session_start"),
                    ms_to_timestamp(F.col("_last") + F.lit(gap_ms)).alias("session_end"), "plays"))


def session_funnel_conversion(events: DataFrame) -> DataFrame:
    """Share of sessions that submit an upgrade after visiting the upgrade page, per month and level.

    A session counts in the month and level of its first 'Upgrade' event, and
    converts when a 'Submit Upgrade' event is later by time, then by place in
    the session. One grouped pass finds both ends of each session.
    """
    at = F.struct(F.col("ts"), F.col("itemInSession"))
    ends = (events.where(F.col("page").isin("Upgrade", "Submit Upgrade")).groupBy("sessionId")
            .agg(F.min(F.when(F.col("page") == "Upgrade", F.struct("ts", "itemInSession", "level"))).alias("entry"),
                 F.max(F.when(F.col("page") == "Submit Upgrade", at)).alias("submit"))
            .where(F.col("entry").isNotNull()))
    later = F.col("submit") > F.struct("entry.ts", "entry.itemInSession")
    return (ends.groupBy(utc_year("entry.ts").alias("year"), utc_month("entry.ts").alias("month"), F.col("entry.level").alias("level"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count(F.when(later, 1)).alias("converted"))
            .withColumn("conversion", F.col("converted") / F.col("sessions")))
