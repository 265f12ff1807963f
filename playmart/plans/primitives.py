"""The relational steps the star builders are made of, each as a query over
the whole input tables: scans and sinks, projections and filters, the four
joins, distinct rows, counts, sorts and the calendar functions.

They let each step be run, checked and timed on its own; the builders in
``star`` and ``reports`` compose the same Spark calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.match import salted_left_join
from playmart.functions.time import calendar_parts, ms_to_timestamp, utc_date
from playmart.plans import star


def song_columns(catalog: DataFrame) -> DataFrame:
    """Projection: the songs columns of every catalog record, in table order."""
    return catalog.select(*star.SONG_COLUMNS)


def renamed_play_columns(events: DataFrame) -> DataFrame:
    """Renaming: play columns under the fact table's snake-case names."""
    return star.plays(events).select(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
                                     F.col("userAgent").alias("user_agent"), "level", "location")


def play_calendar_parts(events: DataFrame) -> DataFrame:
    """Derived columns: start_time and the UTC calendar parts of every play."""
    parts = calendar_parts("ts")
    return star.plays(events).select("ts", ms_to_timestamp("ts").alias("start_time"),
                                     *[c.cast("int").alias(n) for n, c in parts.items()])


def records_with_song_id(catalog: DataFrame) -> DataFrame:
    """Null filter: catalog records whose song id is not null (empty strings kept)."""
    return catalog.where(F.col("song_id").isNotNull())


def plays_in_year(songplays: DataFrame, year: int = 2018) -> DataFrame:
    """Partition filter: songplays rows of one play year."""
    return songplays.where(F.col("year") == F.lit(year))


def plays_with_songs(songplays: DataFrame, songs: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Left join of songplays to every songs row with the same song id.

    ``hot`` may give the song ids with very many plays; otherwise songplays are counted, and so computed twice.
    """
    s = songs.select(F.col("song_id").alias("_sid"), "title", "duration",
                     F.col("year").alias("song_year"), F.col("artist_id").alias("song_artist_id"))
    return salted_left_join(songplays, s, ["song_id"], ["_sid"], hot=hot).drop("_sid")


def plays_with_artist(songplays: DataFrame, artists_one: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Left join of songplays to the one representative row of the play's artist. ``hot``: artist ids with very many plays."""
    a = artists_one.select(F.col("artist_id").alias("_aid"), "artist_name", "artist_location",
                           "artist_latitude", "artist_longitude", F.col("year").alias("artist_year"),
                           "num_songs")
    return salted_left_join(songplays, a, ["artist_id"], ["_aid"], hot=hot).drop("_aid")


def user_counts_with_names(per_user: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join of per-user counts to the users rows of the same id."""
    return per_user.join(users, "user_id", "inner")


def play_count_by_user(events: DataFrame) -> DataFrame:
    """Grouped count: plays per user id, the null id a group of its own."""
    return star.plays(events).groupBy(F.col("userId").alias("user_id")).count()


def play_count_by_user_sorted(events: DataFrame) -> DataFrame:
    """Sort: plays per user id, largest count first, then user id (nulls last)."""
    return play_count_by_user(events).orderBy(F.col("count").desc(), F.col("user_id").asc_nulls_last())


def distinct_play_times(events: DataFrame) -> DataFrame:
    """Whole-row de-duplication: distinct (ts, start_time) of plays."""
    return star.plays(events).select("ts", ms_to_timestamp("ts").alias("start_time")).dropDuplicates()


FUNCTIONS = {
    "seconds": lambda ts: ts / F.lit(1000),
    "start_time": ms_to_timestamp,
    "date": utc_date,
    **{name: (lambda n: (lambda ts: calendar_parts(ts)[n].cast("int")))(name)
       for name in ["hour", "day", "week", "month", "year", "weekday"]},
}


def play_time_function(events: DataFrame, name: str) -> DataFrame:
    """One scalar function of the play time, for every play: (ts, <name>)."""
    return star.plays(events).select("ts", FUNCTIONS[name](F.col("ts")).alias(name))
