"""Listeners over time: a review of each year, and daily snapshots of recent activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.events import is_listener, is_play
from playmart.functions.time import utc_date, utc_year
from playmart.operators.rank import rank_desc
from playmart.schemas import EVENT_CONTENT_COLUMNS
from playmart.session import stage_table


def _events_once(events: DataFrame) -> DataFrame:
    """Listeners' events; those equal in all but their file count once."""
    return events.where(is_listener()).select(*EVENT_CONTENT_COLUMNS).distinct()


def listener_year_review(events: DataFrame) -> DataFrame:
    """Each listener's year (UTC): listening time, favourite artist and song, rank among fans, longest run of days.

    ``fan_rank`` is 1 plus the number of listeners who played ``top_artist`` more often that year. Ties go to
    the smallest name, song before artist. Unknown and endless lengths add no time.
    """
    year = ["userId", "year"]
    # Everything below follows from plays per track and day.
    tracks = stage_table(_events_once(events.where(is_play())).groupBy(
        "userId", utc_year("ts").alias("year"), utc_date("ts").alias("date"), "song", "artist").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.abs("length") < float("inf"), F.col("length"))).alias("seconds")), "daily_tracks")
    totals = tracks.groupBy(*year).agg(F.sum("n").alias("plays"), (F.coalesce(F.sum("seconds"), F.lit(0.0)) / 60).alias("minutes"))

    artists = tracks.where("artist is not null").groupBy(*year, "artist").agg(F.sum("n").alias("n"))
    ranked = rank_desc(artists, "n", ["year", "artist"], "fan_rank")
    favourite = ranked.groupBy(*year).agg(F.count(F.lit(1)).alias("artists"), F.min(F.struct(-F.col("n"), "artist", "fan_rank")).alias("top"))
    songs = tracks.where("song is not null and artist is not null").groupBy(*year, "song", "artist").agg(F.sum("n").alias("n"))
    songs = songs.groupBy(*year).agg(F.min(F.struct(-F.col("n"), "song", "artist")).alias("best"))

    days = tracks.select(*year, "date").distinct()
    run = F.date_sub("date", F.row_number().over(Window.partitionBy(*year).orderBy("date")))  # the same for days in a row
    streaks = (days.select(*year, run.alias("run")).groupBy(*year, "run").agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*year).agg(F.max("n").alias("longest_streak")))
    return totals.join(favourite, year, "left").join(songs, year, "left").join(streaks, year).select(
        F.col("userId").alias("user_id"), "year", "plays", "minutes", F.coalesce("artists", F.lit(0).cast("long")).alias("artists"),
        F.col("top.artist").alias("top_artist"), F.col("top.fan_rank").cast("long").alias("fan_rank"),
        F.col("best.song").alias("top_song"), F.col("best.artist").alias("top_song_artist"), "longest_streak")


def listener_daily_snapshots(events: DataFrame) -> DataFrame:
    """Each listener's recent activity at the end of every UTC date, from the first event to the last date of the log.

    Later events add rows but change none, so a model may learn from a date's rows without looking ahead.
    """
    daily = stage_table(_events_once(events).groupBy("userId", utc_date("ts").alias("date")).agg(
        F.count(F.when(is_play(), 1)).alias("plays"), F.max(F.struct("ts", "level")).alias("latest")), "daily_activity")
    last = events.agg(F.max(utc_date("ts"))).first()[0]
    dates = daily.groupBy("userId").agg(F.min("date").alias("first")).select(
        "userId", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("date"))
    # A listener has one row for each date, so these windows stay short.
    number = F.unix_date("date")
    week, month, so_far = (Window.partitionBy("userId").orderBy("number").rangeBetween(since, 0)
                           for since in (-6, -27, Window.unboundedPreceding))
    active = F.when(F.col("latest").isNotNull(), F.col("number"))
    spread = dates.join(daily, ["userId", "date"], "left").withColumn("number", number)
    return spread.select(
        F.col("userId").alias("user_id"), "date", F.coalesce(F.sum("plays").over(week), F.lit(0)).alias("plays_7"),
        F.coalesce(F.sum("plays").over(month), F.lit(0)).alias("plays_28"), F.count("latest").over(month).alias("active_days_28"),
        (F.col("number") - F.max(active).over(so_far)).cast("long").alias("idle_days"),
        F.max("latest").over(so_far)["level"].alias("level"))
