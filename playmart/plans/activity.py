"""Listening activity reports over the raw log and the songplays fact.

Counts of plays are exact; distinct listeners count non-null, non-empty user
ids. Distinct counts are planned by Spark as a two-level aggregate (first by
group and user, then by group), so a heavy listener is pre-aggregated in every
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_play, listener_id
from playmart.functions.time import ms_to_timestamp, utc_date, utc_hour, utc_month, utc_year
from playmart.operators.rank import rank_desc
from playmart.plans.star import plays


def _listeners(col: str = "userId"):
    return F.count_distinct(listener_id(col))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC date: distinct listeners on any page, plays, and all events."""
    return (events.groupBy(utc_date("ts").alias("date"))
            .agg(_listeners().alias("active_users"),
                 F.count(F.when(is_play(), 1)).alias("plays"),
                 F.count(F.lit(1)).alias("events")))


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Per UTC (year, month): active listeners, paying listeners and plays."""
    return (events.groupBy(utc_year("ts").alias("year"), utc_month("ts").alias("month"))
            .agg(_listeners().alias("active_users"),
                 F.count_distinct(F.when(F.col("level") == "paid", listener_id())).alias("paid_users"),
                 F.count(F.when(is_play(), 1)).alias("plays")))


def plays_by_hour(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per UTC hour of day."""
    return (plays(events).groupBy(utc_hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners")))


def plays_by_weekday(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per UTC weekday, Sunday=1 to Saturday=7."""
    return (plays(events).groupBy(F.dayofweek(utc_date("ts")).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners")))


def plays_by_level_month(events: DataFrame) -> DataFrame:
    """Plays and listeners per UTC (year, month) and subscription level."""
    return (plays(events).groupBy(utc_year("ts").alias("year"), utc_month("ts").alias("month"), "level")
            .agg(F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners")))


def listening_time_per_user(events: DataFrame) -> DataFrame:
    """Per user id among plays: plays, seconds listened, distinct tracks, first and last play."""
    p = plays(events)
    track = F.when(F.col("song").isNotNull() & F.col("artist").isNotNull(),
                   F.struct("song", "artist"))
    return (p.groupBy(F.col("userId").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.coalesce(F.sum("length"), F.lit(0.0)).alias("seconds"),
                 F.count_distinct(track).alias("distinct_songs"),
                 ms_to_timestamp(F.min("ts")).alias("first_play"),
                 ms_to_timestamp(F.max("ts")).alias("last_play")))


def plays_by_user_location(events: DataFrame) -> DataFrame:
    """Plays, listeners and seconds per user location string."""
    return (plays(events).groupBy("location")
            .agg(F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners"),
                 F.sum("length").alias("seconds")))


def plays_by_user_agent(events: DataFrame) -> DataFrame:
    """Plays, listeners and share of all plays per user-agent string."""
    p = plays(events)
    total = p.agg(F.count(F.lit(1))).scalar()
    return (p.groupBy(F.col("userAgent").alias("user_agent"))
            .agg(F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners"))
            .withColumn("share", F.col("plays") / total))


def error_rate_daily(events: DataFrame) -> DataFrame:
    """Per UTC date: events, errors (status 404 or page 'Error') and their share."""
    err = F.coalesce((F.col("status") == 404) | (F.col("page") == "Error"), F.lit(False))
    return (events.groupBy(utc_date("ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("events"), F.count(F.when(err, 1)).alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("events")))


def repeat_listens(events: DataFrame, min_plays: int = 5) -> DataFrame:
    """(listener, song, artist) played at least ``min_plays`` times."""
    p = plays(events).where(listener_id().isNotNull() & F.col("song").isNotNull())
    return (p.groupBy(F.col("userId").alias("user_id"), "song", "artist")
            .agg(F.count(F.lit(1)).alias("plays"),
                 ms_to_timestamp(F.min("ts")).alias("first_play"),
                 ms_to_timestamp(F.max("ts")).alias("last_play"),
                 F.count_distinct(utc_date("ts")).alias("days"))
            .where(F.col("plays") >= F.lit(min_plays)))


# Reports over the songplays fact ---------------------------------------------

def _listeners_sp():
    return F.count_distinct(listener_id("user_id"))


def top_songs(songplays: DataFrame) -> DataFrame:
    """Matched songs by plays and listeners, with competition rank by plays."""
    agg = (songplays.where(F.col("song_id").isNotNull()).groupBy("song_id")
           .agg(F.count(F.lit(1)).alias("plays"), _listeners_sp().alias("listeners")))
    return rank_desc(agg, "plays").select("song_id", "plays", "listeners", "rank")


def top_artists(songplays: DataFrame) -> DataFrame:
    """Matched artists by plays and listeners, with competition rank by plays."""
    agg = (songplays.where(F.col("artist_id").isNotNull()).groupBy("artist_id")
           .agg(F.count(F.lit(1)).alias("plays"), _listeners_sp().alias("listeners")))
    return rank_desc(agg, "plays").select("artist_id", "plays", "listeners", "rank")


def monthly_top_songs(songplays: DataFrame, k: int = 10) -> DataFrame:
    """Each month's songs ranked at most ``k`` by plays (ties may add rows)."""
    agg = (songplays.where(F.col("song_id").isNotNull()).groupBy("year", "month", "song_id")
           .agg(F.count(F.lit(1)).alias("plays")))
    return rank_desc(agg, "plays", ["year", "month"], max_rank=k).select(
        "year", "month", "song_id", "plays", "rank")


def artist_share_monthly(songplays: DataFrame) -> DataFrame:
    """Each artist's share of the month's matched songplays rows."""
    m = songplays.where(F.col("artist_id").isNotNull())
    per_artist = m.groupBy("year", "month", "artist_id").agg(F.count(F.lit(1)).alias("plays"))
    per_month = m.groupBy("year", "month").agg(F.count(F.lit(1)).alias("_month_plays"))
    # One row per month: its size is bounded by the time span, so it is broadcast.
    return (per_artist.join(F.broadcast(per_month), ["year", "month"])
            .select("year", "month", "artist_id", "plays",
                    (F.col("plays") / F.col("_month_plays")).alias("share")))


# The same reports straight from the log and the catalog ------------------------------
#
# A songplays row is a play paired with one matching record, so any count over
# songplays rows grouped by record columns equals the plays counted per match
# key (and per user, or month), joined to the records holding that key. The
# plays are aggregated first; only one row per key and user reaches the join.

def _key_counts(events: DataFrame, *extra) -> DataFrame:
    from playmart.plans.star import PLAY_MATCH_KEYS
    p = plays(events)
    for c in PLAY_MATCH_KEYS:
        p = p.where(F.col(c).isNotNull())
    return p.groupBy(*extra, *PLAY_MATCH_KEYS).agg(F.count(F.lit(1)).alias("_n"))


def _matched(counts: DataFrame, catalog: DataFrame, record_cols: list[str],
             rows_per_task: int | None = None) -> DataFrame:
    """Per-key counts joined to every catalog record holding the key."""
    from playmart.operators.match import DEFAULT_ROWS_PER_TASK, salted_left_join
    from playmart.plans.star import CATALOG_MATCH_KEYS, PLAY_MATCH_KEYS
    rec = catalog.select(*[F.col(c).alias(f"_k_{c}") for c in CATALOG_MATCH_KEYS],
                         *[F.col(c).alias(f"rec_{c}") for c in record_cols])
    return salted_left_join(counts, rec, PLAY_MATCH_KEYS, [f"_k_{c}" for c in CATALOG_MATCH_KEYS],
                            "inner", rows_per_task or DEFAULT_ROWS_PER_TASK)


def top_songs_from_log(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """``top_songs`` computed from per-(key, user) play counts."""
    m = _matched(_key_counts(events, "userId"), catalog, ["song_id"]).where(F.col("rec_song_id").isNotNull())
    agg = (m.groupBy(F.col("rec_song_id").alias("song_id"))
           .agg(F.sum("_n").alias("plays"), F.count_distinct(listener_id("userId")).alias("listeners")))
    return rank_desc(agg, "plays").select("song_id", "plays", "listeners", "rank")


def top_artists_from_log(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """``top_artists`` computed from per-(key, user) play counts."""
    m = _matched(_key_counts(events, "userId"), catalog, ["artist_id"]).where(F.col("rec_artist_id").isNotNull())
    agg = (m.groupBy(F.col("rec_artist_id").alias("artist_id"))
           .agg(F.sum("_n").alias("plays"), F.count_distinct(listener_id("userId")).alias("listeners")))
    return rank_desc(agg, "plays").select("artist_id", "plays", "listeners", "rank")


def _monthly(events: DataFrame, catalog: DataFrame, id_col: str) -> DataFrame:
    counts = _key_counts(events, utc_year("ts").alias("year"), utc_month("ts").alias("month"))
    m = _matched(counts, catalog, [id_col]).where(F.col(f"rec_{id_col}").isNotNull())
    return m.groupBy("year", "month", F.col(f"rec_{id_col}").alias(id_col)).agg(F.sum("_n").alias("plays"))


def monthly_top_songs_from_log(events: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """``monthly_top_songs`` computed from per-(month, key) play counts."""
    return rank_desc(_monthly(events, catalog, "song_id"), "plays", ["year", "month"], max_rank=k).select(
        "year", "month", "song_id", "plays", "rank")


def artist_share_monthly_from_log(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """``artist_share_monthly`` computed from per-(month, key) play counts."""
    per_artist = _monthly(events, catalog, "artist_id")
    per_month = per_artist.groupBy("year", "month").agg(F.sum("plays").alias("_month_plays"))
    # One row per month: its size is bounded by the time span, so it is broadcast.
    return (per_artist.join(F.broadcast(per_month), ["year", "month"])
            .select("year", "month", "artist_id", "plays",
                    (F.col("plays") / F.col("_month_plays")).alias("share")))


def plays_by_release_decade_from_log(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched songplays rows by the matched record's release decade, from per-(key, user) counts."""
    m = _matched(_key_counts(events, "userId"), catalog, ["year"])
    year = F.col("rec_year")
    decade = F.when(year.isNotNull() & (year != 0), F.floor(year / 10) * 10).cast("long")
    return (m.groupBy(decade.alias("decade"))
            .agg(F.sum("_n").alias("plays"), F.count_distinct(listener_id("userId")).alias("listeners")))
