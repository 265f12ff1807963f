"""Skew-safe operators against their direct (single-task-per-group) forms."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.operators.match import hot_keys, salted_left_join
from playmart.operators.prefix import running_total_before
from playmart.operators.rank import rank_desc
from playmart.plans import star


def _hashable(v):
    return tuple(v) if isinstance(v, list) else v


def _bag(df):
    return Counter(tuple(_hashable(v) for v in r) for r in df.collect())


def test_salted_match_equals_plain_join(spark, data):
    root = str(data / "odd")
    events = spark.read.parquet(f"{root}/listen_events.parquet")
    catalog = spark.read.parquet(f"{root}/song_records.parquet")
    plays = star.plays(events)
    assert hot_keys(plays.where(F.col("song").isNotNull()), ["song", "artist", "length"], 50).count() > 0
    salted = star.songplays_table(events, catalog, rows_per_task=50)
    plain = star.songplays_table(events, catalog, rows_per_task=10 ** 12)
    assert _bag(salted) == _bag(plain)
    direct = (plays.join(catalog, (plays.song == catalog.title) & (plays.artist == catalog.artist_name)
                         & (plays.length == catalog.duration), "left"))
    assert salted.count() == direct.count()


def test_salted_inner_join(spark):
    left = spark.createDataFrame([(k, i) for k in ["hot"] * 40 + ["cold", None] for i in range(3)],
                                 "k string, i long")
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "rk string, v long")
    got = salted_left_join(left, right, ["k"], ["rk"], "inner", rows_per_task=10)
    want = left.join(right, left.k == right.rk, "inner")
    assert _bag(got.select("k", "i", "v")) == _bag(want.select("k", "i", "v"))


def test_running_total_equals_window(spark):
    rows = [("u", t, 1 + t % 3) for t in range(0, 10 * 86_400_000, 7_200_000)] + [("v", 5, 2)]
    df = spark.createDataFrame(rows, "g string, ts long, n long")
    got = running_total_before(df, ["g"], ["ts"], F.floor(F.col("ts") / 86_400_000), "n", "before")
    w = Window.partitionBy("g").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0)))
    assert _bag(got.select("g", "ts", "before")) == _bag(want.select("g", "ts", "before"))


def test_rank_desc_equals_window_rank(spark):
    df = spark.createDataFrame([(f"s{i}", p, i % 2) for i, p in enumerate([5, 3, 5, 1, 3, 3, 9, 1])],
                               "song string, plays long, g int")
    got = rank_desc(df, "plays", ["g"])
    want = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.col("plays").desc())))
    assert _bag(got.select("song", "rank")) == _bag(want.select("song", "rank"))
    top = rank_desc(df, "plays", max_rank=2)
    assert sorted(r["song"] for r in top.collect()) == ["s0", "s2", "s6"]


def test_salted_wide_table_equals_plain(spark, data):
    from playmart.plans import reports
    root = str(data / "odd")
    events = spark.read.parquet(f"{root}/listen_events.parquet")
    catalog = spark.read.parquet(f"{root}/song_records.parquet")
    hot_songs = reports.hot_ids(events, catalog, "song_id", 20)
    hot_artists = reports.hot_ids(events, catalog, "artist_id", 20)
    assert hot_songs.count() > 0 and hot_artists.count() > 0
    salted = reports.enriched_plays(star.songplays_table(events, catalog, 20), star.songs_table(catalog),
                                    star.one_row_per_artist(catalog), 20, hot_songs, hot_artists)
    big = 10 ** 12
    plain = reports.enriched_plays(star.songplays_table(events, catalog, big), star.songs_table(catalog),
                                   star.one_row_per_artist(catalog), big)
    assert _bag(salted) == _bag(plain)


def test_reports_from_log_equal_reports_over_songplays(spark, data):
    from playmart.plans import activity, matching
    root = str(data / "odd")
    events = spark.read.parquet(f"{root}/listen_events.parquet")
    catalog = spark.read.parquet(f"{root}/song_records.parquet")
    sp = star.songplays_table(events, catalog)
    pairs = [
        (activity.top_songs(sp), activity.top_songs_from_log(events, catalog)),
        (activity.top_artists(sp), activity.top_artists_from_log(events, catalog)),
        (activity.monthly_top_songs(sp, 3), activity.monthly_top_songs_from_log(events, catalog, 3)),
        (activity.artist_share_monthly(sp), activity.artist_share_monthly_from_log(events, catalog)),
        (matching.plays_by_release_decade(events, catalog), activity.plays_by_release_decade_from_log(events, catalog)),
    ]
    for over_fact, from_log in pairs:
        assert _bag(over_fact) == _bag(from_log)


def test_plays_per_user_from_log_equals_wide_count(spark, data):
    from playmart.plans import reports
    root = str(data / "odd")
    events = spark.read.parquet(f"{root}/listen_events.parquet")
    catalog = spark.read.parquet(f"{root}/song_records.parquet")
    wide = reports.enriched_plays(star.songplays_table(events, catalog), star.songs_table(catalog),
                                  star.one_row_per_artist(catalog))
    want = wide.groupBy("user_id").count()
    assert _bag(reports.plays_per_user_from_log(events, catalog, 20)) == _bag(want)
