"""Build the five star-schema tables from the catalog and the activity log.

* ``songs``: one row per catalog record with a song id (no deduplication).
* ``artists``: one row per catalog record with an artist id (no deduplication;
  it carries the song's year). ``one_row_per_artist`` picks a representative.
* ``users``: distinct (user, names, gender, level) among plays.
* ``time``: one row per distinct play timestamp with its UTC calendar parts.
* ``songplays``: every play once per exactly matching catalog record, or once
  with null ids when none matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_play
from playmart.functions.time import calendar_parts, ms_to_timestamp, utc_month, utc_year
from playmart.operators.match import DEFAULT_ROWS_PER_TASK, hot_from_counts, salted_left_join
from playmart.operators.pick import asc_nulls_last, desc_nulls_last_numeric, pick_first

# Play columns matched to catalog columns, exactly: no trimming, case folding
# or tolerance, and a null never matches.
PLAY_MATCH_KEYS = ("song", "artist", "length")
CATALOG_MATCH_KEYS = ("title", "artist_name", "duration")

SONG_COLUMNS = ["song_id", "duration", "artist_id", "year", "title"]
ARTIST_COLUMNS = ["artist_id", "artist_latitude", "artist_longitude", "artist_location",
                  "artist_name", "year", "num_songs"]


def plays(events: DataFrame) -> DataFrame:
    """Song-play events: page exactly 'NextSong', every column and repeat kept."""
    return events.where(is_play("page"))


def songs_table(catalog: DataFrame) -> DataFrame:
    """Songs dimension: one row per catalog record with a non-null song id."""
    return catalog.where(F.col("song_id").isNotNull()).select(*SONG_COLUMNS)


def artists_table(catalog: DataFrame) -> DataFrame:
    """Artists table: one row per catalog record with a non-null artist id."""
    return catalog.where(F.col("artist_id").isNotNull()).select(*ARTIST_COLUMNS)


def one_row_per_artist(catalog: DataFrame) -> DataFrame:
    """One representative catalog row per artist id.

    The row with the greatest year, then the smallest name, location, latitude,
    longitude and song count, nulls last at each step.
    """
    order = (desc_nulls_last_numeric("year") + asc_nulls_last("artist_name")
             + asc_nulls_last("artist_location") + asc_nulls_last("artist_latitude")
             + asc_nulls_last("artist_longitude") + asc_nulls_last("num_songs"))
    rest = [c for c in ARTIST_COLUMNS if c != "artist_id"]
    picked = pick_first(artists_table(catalog), ["artist_id"], order, rest)
    return picked.select(*ARTIST_COLUMNS)


def users_table(events: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) among plays with a user id.

    Nulls compare equal, '' is kept, and a user seen at two levels has two rows.
    """
    return (plays(events).where(F.col("userId").isNotNull())
            .select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level")
            .distinct())


def time_table(events: DataFrame, hour_from: str = "timestamp") -> DataFrame:
    """One row per distinct play timestamp with its UTC calendar parts.

    The timestamps are deduplicated before any part is derived, so the
    shuffle carries one long per row. ``hour_from="date"`` reproduces the
    variant whose hour is taken from the calendar date and is always 0.
    """
    ts = plays(events).select("ts").distinct()
    parts = calendar_parts("ts", hour_from)
    return ts.select("ts", ms_to_timestamp("ts").alias("start_time"),
                     *[c.cast("int").alias(n) for n, c in parts.items()])


def play_key_counts(play_rows: DataFrame) -> DataFrame:
    """Plays per (song, artist, length) key, all parts non-null: the one
    aggregate from which every hot key of the play-to-catalog joins follows."""
    cond = F.lit(True)
    for c in PLAY_MATCH_KEYS:
        cond = cond & F.col(c).isNotNull()
    return play_rows.where(cond).groupBy(*PLAY_MATCH_KEYS).agg(F.count(F.lit(1)).alias("_rows"))


def matched_id_counts(key_counts: DataFrame, catalog: DataFrame, id_col: str) -> DataFrame:
    """songplays rows per catalog id (``song_id`` or ``artist_id``), from per-key play counts.

    A play becomes one songplays row per matching record, so the rows holding
    id ``x`` are the plays of every key held by a record with id ``x``.
    """
    rec = catalog.where(F.col(id_col).isNotNull()).select(
        *[F.col(c).alias(p) for c, p in zip(CATALOG_MATCH_KEYS, PLAY_MATCH_KEYS)], id_col)
    return (key_counts.join(rec, list(PLAY_MATCH_KEYS))
            .groupBy(id_col).agg(F.sum("_rows").alias("_rows")))


def match_catalog(play_rows: DataFrame, catalog: DataFrame, carry: list[str],
                  rows_per_task: int = DEFAULT_ROWS_PER_TASK, hot: DataFrame | None = None) -> DataFrame:
    """Plays left-joined to every catalog record with the same (title, artist_name, duration).

    ``carry`` names catalog columns to bring along (renamed ``rec_<name>``);
    ``rec_matched`` is true on rows that found a record and null otherwise.
    Hot tracks are split across tasks (see ``operators.match``).
    """
    rec = catalog.select(*[F.col(c).alias(f"_m_{c}") for c in CATALOG_MATCH_KEYS],
                         *[F.col(c).alias(f"rec_{c}") for c in carry],
                         F.lit(True).alias("rec_matched"))
    if hot is None:
        hot = hot_from_counts(play_key_counts(play_rows), PLAY_MATCH_KEYS, rows_per_task)
    return salted_left_join(play_rows, rec, PLAY_MATCH_KEYS,
                            [f"_m_{c}" for c in CATALOG_MATCH_KEYS], "left", rows_per_task, hot
                            ).drop(*[f"_m_{c}" for c in CATALOG_MATCH_KEYS])


def songplays_table(events: DataFrame, catalog: DataFrame,
                    rows_per_task: int = DEFAULT_ROWS_PER_TASK, carry: list[str] = ()) -> DataFrame:
    """Every play once per exactly matching catalog record, or once with null ids.

    Columns: start_time (UTC instant of ts), user_id, level, song_id, artist_id,
    session_id, location, user_agent, and the UTC year and month of start_time;
    then any ``carry`` columns of the events.
    """
    p = plays(events).select("ts", "userId", "level", "sessionId", "location", "userAgent",
                             *PLAY_MATCH_KEYS, *carry)
    m = match_catalog(p, catalog, ["song_id", "artist_id"], rows_per_task)
    return m.select(ms_to_timestamp("ts").alias("start_time"), F.col("userId").alias("user_id"),
                    "level", F.col("rec_song_id").alias("song_id"),
                    F.col("rec_artist_id").alias("artist_id"),
                    F.col("sessionId").alias("session_id"), "location",
                    F.col("userAgent").alias("user_agent"),
                    utc_year("ts").alias("year"), utc_month("ts").alias("month"), *carry)
