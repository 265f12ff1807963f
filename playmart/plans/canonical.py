"""One canonical id for songs that the catalog holds under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import normal_form
from playmart.operators.components import connected_components
from playmart.operators.sequence import with_next
from playmart.session import stage_table

#: Seconds by which the lengths of one song may differ.
TOLERANCE = 0.01


def canonical_songs(catalog: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Every song id with the smallest id of its song, and the number of ids that the song has.

    Ids are linked where records agree in title and artist name, but for case, outer white space and
    Unicode form, and nearly in length; links carry over from one id to the next. In order of length,
    it is enough to link neighbours: if two records are close, so are all between them.
    """
    records = stage_table(catalog.where(F.col("song_id").isNotNull()).select(
        "song_id", normal_form("title").alias("title"), normal_form("artist_name").alias("artist"), "duration").distinct(), "song_forms")
    known = records.where(F.col("title").isNotNull() & F.col("artist").isNotNull() & F.col("duration").isNotNull() & ~F.isnan("duration"))
    ordered = with_next(known, ["title", "artist"], [F.col("duration")], F.floor("duration"), ["duration", "song_id"])
    links = ordered.where(F.col("next_duration") - F.col("duration") <= tolerance).select(
        F.col("song_id").alias("a"), F.col("next_song_id").alias("b"))
    ids = records.select("song_id").distinct()
    placed = stage_table(ids.join(connected_components(links), F.col("song_id") == F.col("node"), "left").select(
        "song_id", F.coalesce("root", "song_id").alias("root")), "song_groups")
    groups = placed.groupBy("root").agg(F.min("song_id").alias("canonical_id"), F.count(F.lit(1)).alias("song_ids"))
    return placed.join(groups, "root").select("song_id", "canonical_id", "song_ids")
