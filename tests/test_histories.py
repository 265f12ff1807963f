"""Batch-merge laws of the user dimensions, and hand-made edge rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from playmart.functions.text import normal_form
from playmart.functions.time import file_date
from playmart.plans import star, users
from playmart.plans.reports import plays_per_user
from playmart import schemas
from playmart.sources.lake import read_star_table, write_star_table


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _events(spark, data, folder="odd"):
    return spark.read.schema(schemas.EVENT).parquet(str(data / folder / "listen_events.parquet"))


def test_current_users_independent_of_batches(spark, data):
    events = _events(spark, data)
    whole = users.current_users(events)
    d = file_date("source_file")
    cuts = ["2018-11-15", "2018-12-20"]
    parts = [events.where(d < F.lit(cuts[0])), events.where((d >= F.lit(cuts[0])) & (d < F.lit(cuts[1]))),
             events.where((d >= F.lit(cuts[1])) | d.isNull())]
    # Later batches are merged first, and one batch is merged twice: neither may matter.
    state = users.current_users_state(parts[2])
    for part in [parts[0], parts[1], parts[1]]:
        state = users.merge_current_users(state, part)
    merged = users.current_users_from_state(state)
    assert _bag(merged) == _bag(whole)


def test_current_users_with_unknown_level(spark, data):
    """Made up for the test: listeners whose latest event, or only event, has no level."""
    one = _events(spark, data).where("userId <> ''").limit(1)
    rows = [(5, "ann", None), (4, "ann", "paid"), (1, "bob", None)]
    events = spark.createDataFrame(rows, "t long, u string, l string").crossJoin(one).select(
        *[{"ts": F.col("t"), "userId": F.col("u"), "level": F.col("l")}.get(c, F.col(c)).alias(c) for c in schemas.EVENT_COLUMNS])
    merged = users.merge_current_users(users.current_users_state(events.where("ts < 5")), events)
    for found in (users.current_users(events), users.current_users_from_state(merged)):
        assert {r["user_id"]: r["level"] for r in found.collect()} == {"ann": None, "bob": None}


def test_level_history_merge_equals_whole(spark, data):
    events = _events(spark, data)
    whole = users.users_level_history(events)
    assert _bag(users.stored_level_history(events)) == _bag(whole)


def test_level_history_takes_late_events(spark):
    # Made-up events; each batch has some that are older than what is stored.
    batches = [[("1", 10, "free"), ("1", 30, "free"), ("2", 5, "paid"), ("1", 50, "paid"), ("1", 50, "free")],
               [("1", 20, "paid"), ("3", 1, "free")],
               [("1", 50, "paid"), ("2", 1, "free"), ("1", 60, "paid"), ("", 3, "free"), (None, 3, "free")],
               [("1", 5, "free"), ("2", 9, None)]]
    frame = lambda rows: spark.createDataFrame(rows, "userId string, ts long, level string")
    stored, seen = users.level_periods(frame(batches[0])), list(batches[0])
    for batch in batches[1:]:
        seen += batch
        stored = users.merge_level_periods(stored, frame(seen), frame(batch))
        assert _bag(stored) == _bag(users.level_periods(frame(seen)))


def test_empty_artist_id_survives_storage(spark, tmp_path):
    # Made-up songs: an empty and a missing artist id share a folder.
    rows = [("S1", 1.0, "", 2001, "a"), ("S2", 1.0, None, 2001, "b"), ("S3", 1.0, "A", None, "c")]
    write_star_table(spark.createDataFrame(rows, schemas.SONGS), str(tmp_path), "songs")
    assert _bag(read_star_table(spark, str(tmp_path), "songs")) == Counter(rows)
    assert _bag(read_star_table(spark, str(tmp_path), "songs", "year=2001/artist_id=*")) == Counter(rows[:2])


def test_normal_form_trims_all_white_space(spark):
    text = spark.createDataFrame([("\u00a0\u3000 Caf\u0065\u0301\u2003",)], "t string")
    assert text.select(normal_form("t")).first()[0] == "caf\u00e9"


def test_edge_rows(spark):
    # Made-up catalog and log rows, each exercising one rule of the star tables.
    catalog = spark.createDataFrame([
        ("S1", "Alpha", 200.5, 2001, "A1", "Ann", "", None, None, 1),
        ("S2", "Beta", 180.25, 0, "A1", "Ann", "", None, None, 1),
        ("S3", "Beta", 180.25, 2002, "A1", "Ann", "", None, None, 1),
        (None, "Gamma", 90.0, 2003, "A2", "Bo", "", None, None, 1),
        ("S5", "Delta", 60.0, 2003, None, "Cy", "", None, None, 1),
    ], schemas.CATALOG)
    base = dict.fromkeys(schemas.EVENT_COLUMNS)
    log_rows = [
        ("NextSong", 1541367000796, "1", "free", "Alpha", "Ann", 200.5),
        ("NextSong", 1546300799999, "1", "paid", "Beta", "Ann", 180.25),
        ("NextSong", 1541367000796, "2", "free", "alpha", "Ann", 200.5),
        ("NextSong", 1609477200000, "", "free", "Gamma", "Bo", 90.0),
        ("NextSong", 1609477200000, None, "free", "Delta", "Cy", 60.0),
        ("Home", 1541367060000, "3", "free", None, None, None),
    ]
    events = spark.createDataFrame(
        [tuple({**base, "page": p, "ts": ts, "userId": u, "level": lv, "song": s, "artist": a, "length": ln,
                "sessionId": 1, "itemInSession": i, "source_file": "log-data/2018/11/2018-11-05-events.json"}[c]
               for c in schemas.EVENT_COLUMNS)
         for i, (p, ts, u, lv, s, a, ln) in enumerate(log_rows)], schemas.EVENT)
    time_rows = {r["ts"]: tuple(r)[2:] for r in star.time_table(events).collect()}
    assert time_rows == {1541367000796: (21, 4, 44, 11, 2018, 1),
                         1546300799999: (23, 31, 1, 12, 2018, 2),
                         1609477200000: (5, 1, 53, 1, 2021, 6)}
    literal = star.time_table(events, hour_from="date").collect()
    assert {r["hour"] for r in literal} == {0}
    sp = star.songplays_table(events, catalog)
    assert sp.count() == 6
    assert sp.where(F.col("song_id").isNotNull()).count() == 4
    counts = {r["user_id"]: r["count"] for r in plays_per_user(sp, star.songs_table(catalog)).collect()}
    assert counts == {"1": 3, "2": 1, "": 1, None: 1}
    assert star.users_table(events).count() == 4
    assert star.one_row_per_artist(catalog).count() == 2
