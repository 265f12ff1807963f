"""How well plays match the catalog: match rates, misses and near misses.

A play matches a catalog record when song = title, artist = artist_name and
length = duration exactly; a null never matches. Most of these reports only
need to know whether a (song, artist, length) key exists in the catalog, so the
plays are first aggregated per key (and per date or user where needed): the hot
track collapses into one row per group before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.match import salted_left_join
from playmart.functions.events import listener_id
from playmart.functions.text import normal_form
from playmart.functions.time import utc_date
from playmart.operators.match import DEFAULT_ROWS_PER_TASK
from playmart.plans.star import CATALOG_MATCH_KEYS, PLAY_MATCH_KEYS, match_catalog, plays


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Distinct non-null match keys of the catalog, named like the play columns."""
    cond = F.lit(True)
    for c in CATALOG_MATCH_KEYS:
        cond = cond & F.col(c).isNotNull()
    return (catalog.where(cond)
            .select(*[F.col(c).alias(p) for c, p in zip(CATALOG_MATCH_KEYS, PLAY_MATCH_KEYS)])
            .distinct())


def catalog_match_rate_daily(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC date: plays, plays matching at least one record, and their ratio."""
    per_key = (plays(events).groupBy(utc_date("ts").alias("date"), *PLAY_MATCH_KEYS)
               .agg(F.count(F.lit(1)).alias("_n")))
    keys = catalog_keys(catalog).withColumn("_hit", F.lit(True))
    j = per_key.join(keys, list(PLAY_MATCH_KEYS), "left")
    return (j.groupBy("date")
            .agg(F.sum("_n").alias("plays"),
                 F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0)).cast("long").alias("matched"))
            .withColumn("rate", F.col("matched") / F.col("plays")))


def unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played (song, artist) pairs with no catalog record, most played first."""
    p = plays(events).where(F.col("song").isNotNull())
    per_key = (p.groupBy(*PLAY_MATCH_KEYS, listener_id().alias("_listener"))
               .agg(F.count(F.lit(1)).alias("_n")))
    known = catalog_keys(catalog).select(*[F.col(c).alias(f"_k_{c}") for c in PLAY_MATCH_KEYS], F.lit(True).alias("_known"))
    missed = salted_left_join(per_key, known, PLAY_MATCH_KEYS, [f"_k_{c}" for c in PLAY_MATCH_KEYS]).where(
        F.col("_known").isNull())
    return (missed.groupBy("song", "artist")
            .agg(F.sum("_n").alias("plays"), F.count_distinct("_listener").alias("listeners"),
                 F.count_distinct("length").alias("lengths"))
            .orderBy(F.col("plays").desc(), F.col("song").asc_nulls_last(), F.col("artist").asc_nulls_last()))


def near_miss_matches(events: DataFrame, catalog: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Play keys that miss the catalog exactly but match it up to case, white
    space, Unicode form and ``tolerance`` seconds of length.

    Only distinct missed keys are normalized (a vectorized UDF), and they are
    joined to the catalog on the normalized title and artist name.
    """
    p = plays(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull()
                            & F.col("length").isNotNull())
    per_key = p.groupBy(*PLAY_MATCH_KEYS).agg(F.count(F.lit(1)).alias("plays"))
    missed = per_key.join(catalog_keys(catalog), list(PLAY_MATCH_KEYS), "left_anti")
    missed = missed.withColumns({"_nt": normal_form("song"), "_na": normal_form("artist")})
    rec = (catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()
                         & F.col("duration").isNotNull())
           .select("song_id", "duration", "title", "artist_name").distinct()
           .select("song_id", "duration", normal_form("title").alias("_rt"),
                   normal_form("artist_name").alias("_ra")))
    j = missed.join(rec, (F.col("_nt") == F.col("_rt")) & (F.col("_na") == F.col("_ra"))
                    & (F.abs(F.col("duration") - F.col("length")) <= F.lit(tolerance)), "inner")
    return (j.groupBy(*PLAY_MATCH_KEYS, "plays")
            .agg(F.array_sort(F.collect_set("song_id")).alias("song_ids"))
            .select(*PLAY_MATCH_KEYS, "plays", "song_ids"))


def plays_by_release_decade(events: DataFrame, catalog: DataFrame,
                            rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Matched songplays rows by the release decade of the matched record."""
    p = plays(events).select("userId", *PLAY_MATCH_KEYS)
    m = match_catalog(p, catalog, ["year"], rows_per_task).where(F.col("rec_matched"))
    year = F.col("rec_year")
    decade = F.when(year.isNotNull() & (year != 0), F.floor(year / 10) * 10).cast("long")
    return (m.groupBy(decade.alias("decade"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct(listener_id()).alias("listeners")))
