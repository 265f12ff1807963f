"""Analyses over the star schema: the wide play table and who listens most.

The wide table joins every songplays row to every songs row with its song id
and to the one representative artists row of its artist id, so a play is
never multiplied by the artist's song count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.match import DEFAULT_ROWS_PER_TASK, hot_from_counts, salted_left_join
from playmart.plans import star

SONGPLAYS_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                     "location", "user_agent", "year", "month"]
WIDE_SONG_COLUMNS = {"title": "title", "duration": "duration", "year": "song_year",
                     "artist_id": "song_artist_id"}
WIDE_ARTIST_COLUMNS = {"artist_name": "artist_name", "artist_location": "artist_location",
                       "artist_latitude": "artist_latitude", "artist_longitude": "artist_longitude",
                       "year": "artist_year", "num_songs": "num_songs"}


def enriched_plays(songplays: DataFrame, songs: DataFrame, artists_one: DataFrame,
                   rows_per_task: int = DEFAULT_ROWS_PER_TASK, hot_songs: DataFrame | None = None,
                   hot_artists: DataFrame | None = None) -> DataFrame:
    """The wide table: songplays, plus song columns, plus one artist row.

    ``songs`` is the songs table (every row with a song id is joined, so a song
    id held by two records doubles the play); ``artists_one`` must hold one row
    per artist id (see ``star.one_row_per_artist``). ``hot_songs`` and
    ``hot_artists`` may give the hot ids (see ``hot_ids``) so the joins need
    not count the songplays rows again.
    """
    s = songs.select(F.col("song_id").alias("_s_song_id"),
                     *[F.col(c).alias(n) for c, n in WIDE_SONG_COLUMNS.items()])
    a = artists_one.select(F.col("artist_id").alias("_a_artist_id"),
                           *[F.col(c).alias(n) for c, n in WIDE_ARTIST_COLUMNS.items()])
    with_songs = salted_left_join(songplays, s, ["song_id"], ["_s_song_id"], "left", rows_per_task, hot_songs)
    wide = salted_left_join(with_songs, a, ["artist_id"], ["_a_artist_id"], "left", rows_per_task, hot_artists)
    return wide.select(*SONGPLAYS_COLUMNS, *WIDE_SONG_COLUMNS.values(), *WIDE_ARTIST_COLUMNS.values())


def hot_ids(events: DataFrame, catalog: DataFrame, id_col: str,
            rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Hot song or artist ids of songplays, from per-key play counts of the raw plays."""
    counts = star.matched_id_counts(star.play_key_counts(star.plays(events)), catalog, id_col)
    return hot_from_counts(counts, [id_col], rows_per_task)


def ts_in_year(ts: str, year: int):
    """Epoch-millisecond ``ts`` within the UTC calendar year ``year``."""
    import calendar
    start = calendar.timegm((year, 1, 1, 0, 0, 0)) * 1000
    end = calendar.timegm((year + 1, 1, 1, 0, 0, 0)) * 1000
    return (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end))


def artists_played_in_year(wide: DataFrame, year: int = 2018) -> DataFrame:
    """Artist name of every wide row whose play year is ``year``; repeats kept."""
    return wide.where(F.col("year") == F.lit(year)).select("artist_name")


def _rows_per_play(songplays: DataFrame, songs: DataFrame,
                   rows_per_task: int = DEFAULT_ROWS_PER_TASK, hot_songs: DataFrame | None = None) -> DataFrame:
    """songplays with ``_rows``: how many wide rows each play becomes.

    The artist join never changes the row count (one row per artist), and the
    songs join multiplies a play by the songs rows sharing its song id. Counting
    songs per id first turns the wide join into a many-to-one lookup.
    """
    per_song = (songs.groupBy("song_id").agg(F.count(F.lit(1)).alias("_n"))
                .withColumnRenamed("song_id", "_s_song_id"))
    joined = salted_left_join(songplays, per_song, ["song_id"], ["_s_song_id"], "left", rows_per_task, hot_songs)
    return joined.withColumn("_rows", F.coalesce(F.col("_n"), F.lit(1)).cast("long"))


def plays_per_user(songplays: DataFrame, songs: DataFrame,
                   rows_per_task: int = DEFAULT_ROWS_PER_TASK, hot_songs: DataFrame | None = None) -> DataFrame:
    """Wide-table rows per user id, null and '' included; most active first."""
    counts = (_rows_per_play(songplays, songs, rows_per_task, hot_songs)
              .groupBy("user_id").agg(F.sum("_rows").alias("count")))
    return counts.orderBy(F.col("count").desc(), F.col("user_id").asc_nulls_last())


def plays_per_user_literal(per_user: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per-user counts multiplied by max(1, rows of the artists table).

    This is what grouping a wide table built with a self-comparing join
    condition (every play paired with every artists row) reports, computed
    without building that product.
    """
    artist_rows = star.artists_table(catalog).agg(F.count(F.lit(1))).scalar()
    factor = F.greatest(F.lit(1).cast("long"), artist_rows)
    return (per_user.select("user_id", (F.col("count") * factor).alias("count"))
            .orderBy(F.col("count").desc(), F.col("user_id").asc_nulls_last()))


def top_listeners(per_user: DataFrame, users: DataFrame) -> DataFrame:
    """Users by play count with their names; a user's levels collapse into one row."""
    j = per_user.join(users, "user_id", "inner")
    return (j.select("user_id", "first_name", "last_name", F.col("count").alias("song_plays"))
            .distinct()
            .orderBy(F.col("song_plays").desc(), F.col("user_id").asc_nulls_last(),
                     F.col("first_name").asc_nulls_last(), F.col("last_name").asc_nulls_last()))


def top_listeners_k(per_user: DataFrame, users: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` rows of ``top_listeners`` (a top-k, not a full sort)."""
    return top_listeners(per_user, users).limit(k)


def top_listener_profiles(per_user: DataFrame, users: DataFrame) -> DataFrame:
    """Users by play count with every users column: one row per user and level."""
    j = per_user.join(users, "user_id", "inner")
    cols = ["user_id", "count", "first_name", "last_name", "gender", "level"]
    return (j.select(*cols).distinct()
            .orderBy(F.col("count").desc(), *[F.col(c).asc_nulls_last() for c in cols if c != "count"]))


def songs_preview(songs: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` songs rows ordered by every column, nulls last."""
    return songs.orderBy(*[F.col(c).asc_nulls_last() for c in star.SONG_COLUMNS]).limit(n)


def plays_per_user_from_log(events: DataFrame, catalog: DataFrame,
                            rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """``plays_per_user`` without building the wide table.

    A play becomes, in the wide table, one row per matching record with a null
    song id, plus one row per songs row sharing the song id of each matching
    record with a song id; an unmatched play stays one row. That weight depends
    only on the play's (song, artist, length) key, so plays are counted per key
    and user and multiplied by their key's weight.
    """
    counts = (star.plays(events).groupBy(*star.PLAY_MATCH_KEYS, "userId")
              .agg(F.count(F.lit(1)).alias("_n")))
    per_song = star.songs_table(catalog).groupBy("song_id").agg(F.count(F.lit(1)).alias("_songs"))
    rec = catalog.select(*[F.col(c).alias(f"_k_{c}") for c in star.CATALOG_MATCH_KEYS], "song_id")
    weights = (rec.join(per_song, "song_id", "left")
               .groupBy(*[f"_k_{c}" for c in star.CATALOG_MATCH_KEYS])
               .agg(F.sum(F.when(F.col("song_id").isNull(), F.lit(1)).otherwise(F.col("_songs")))
                    .alias("_weight")))
    j = salted_left_join(counts, weights, star.PLAY_MATCH_KEYS,
                         [f"_k_{c}" for c in star.CATALOG_MATCH_KEYS], "left", rows_per_task)
    per_user = (j.groupBy(F.col("userId").alias("user_id"))
                .agg(F.sum(F.col("_n") * F.coalesce(F.col("_weight"), F.lit(1))).cast("long").alias("count")))
    return per_user.orderBy(F.col("count").desc(), F.col("user_id").asc_nulls_last())
