"""How many songs, and how many sessions of one listener, play at the same moment.

Every play adds one at its start and takes one off at its end. Changes at the
same instant are added up first; a running total over these sums is the number of
songs playing. Totals run within a minute and are carried on from minute to minute
and from day to day, so no task sorts more than one minute's instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.events import is_listener, is_play
from playmart.functions.time import MS_PER_DAY, ms_to_timestamp
from playmart.operators.prefix import running_total_before
from playmart.operators.sequence import with_next
from playmart.schemas import EVENT_CONTENT_COLUMNS
from playmart.session import stage_table

MS_PER_MINUTE = 60_000
#: No play counts as longer than this many seconds (over 30,000 years).
LONGEST = 1e12


def play_spans(events: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Start and end (epoch milliseconds, end excluded) of every play that lasts a second or more.

    A play lasts for its track's length in whole seconds, whatever the listener does next. Events equal
    in all but their file count once. ``keep`` names event columns to carry along.
    """
    length = F.col("length")
    lasting = length.isNotNull() & ~F.isnan("length") & (F.abs("length") != F.lit(float("inf"))) & (length >= 1)
    plays = events.where(is_play() & lasting).select(*EVENT_CONTENT_COLUMNS).distinct()
    return plays.select(F.col("ts").alias("start"),
                        (F.col("ts") + F.floor(F.least("length", F.lit(LONGEST))).cast("long") * 1000).alias("end"), *keep)


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Per UTC date on which a play starts: its plays, the most songs playing at one instant, and the first such instant.

    Songs that began on earlier days count. If the day never has more playing than at its first
    instant, that instant is the peak.
    """
    spans = play_spans(events)
    day = lambda ms: F.floor(F.col(ms) / F.lit(MS_PER_DAY))
    days = spans.groupBy(day("start").alias("day")).agg(F.count(F.lit(1)).alias("plays"))
    changes = (spans.select(F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")),
                                              F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))).alias("c")).select("c.*")
               .unionByName(days.select((F.col("day") * MS_PER_DAY).alias("at"), F.lit(0).alias("n")))
               .groupBy("at").agg(F.sum("n").alias("n")).withColumn("day", day("at")))
    running = running_total_before(changes, ["day"], ["at"], F.floor(F.col("at") / F.lit(MS_PER_MINUTE)), "n", "before")
    # One row per calendar day.
    earlier = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("day").agg(F.sum("n").alias("net")).select(
        "day", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))
    playing = running.join(carried, "day").select(
        "day", "at", (F.col("carried") + F.col("before") + F.col("n")).alias("playing"))
    peak = playing.groupBy("day").agg(F.max(F.struct("playing", (-F.col("at")).alias("first"))).alias("peak"))
    return days.join(peak, "day").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("date"), "plays", F.col("peak.playing").alias("peak_plays"),
        ms_to_timestamp(-F.col("peak.first")).alias("peak_time"))


def shared_accounts(events: DataFrame) -> DataFrame:
    """Listeners with plays of several sessions running at once, a sign that an account is shared.

    A session is playing while at least one of its plays runs. Per listener: ``sessions`` that play together
    with another at some instant, ``max_sessions`` playing at one instant, ``overlap_seconds`` during
    which two or more play, and ``first_overlap``. Plays that overlap within one session don't count.
    """
    spans = play_spans(events.where(is_listener()), ["userId", "sessionId"])
    day = F.floor(F.col("at") / F.lit(MS_PER_DAY))
    ends = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n"))))
    plays = (spans.select("userId", "sessionId", ends.alias("c")).select("userId", "sessionId", "c.*")
             .groupBy("userId", "sessionId", "at").agg(F.sum("n").alias("n")))
    running = running_total_before(plays, ["userId", "sessionId"], ["at"], day, "n", "before")
    after = F.col("before") + F.col("n")
    # Where a session begins to play (1) and falls silent (-1).
    turns = stage_table(running.select("userId", "sessionId", "at", F.when((F.col("before") == 0) & (after > 0), 1).when(
        (F.col("before") > 0) & (after == 0), -1).alias("turn")).where("turn is not null"), "session_turns")

    changes = turns.groupBy("userId", "at").agg(F.sum("turn").alias("n"))
    playing = running_total_before(changes, ["userId"], ["at"], day, "n", "before").select(
        "userId", "at", after.alias("playing"), (after >= 2).cast("int").alias("shared"))
    playing = stage_table(playing, "sessions_playing")
    timed = with_next(playing, ["userId"], [F.col("at")], day, ["at"]).where("shared = 1").groupBy("userId").agg(
        F.max("playing").alias("max_sessions"), (F.sum(F.col("next_at") - F.col("at")) / 1000).alias("overlap_seconds"),
        F.min("at").alias("first"))
    # A stretch of play is shared if some shared instant lies between its start and its end.
    passed = running_total_before(playing, ["userId"], ["at"], day, "shared", "passed").select("userId", "at", "passed")
    together = (turns.join(passed, ["userId", "at"]).groupBy("userId", "sessionId").agg(F.sum(-F.col("turn") * F.col("passed")).alias("n"))
                .where("n > 0").groupBy("userId").agg(F.count(F.lit(1)).alias("sessions")))
    return timed.join(together, "userId").select(
        F.col("userId").alias("user_id"), "sessions", "max_sessions", "overlap_seconds", ms_to_timestamp("first").alias("first_overlap"))
