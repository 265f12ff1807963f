"""Upkeep of stored tables: rows stay right, and only what has to change is rewritten."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.plans import star, upkeep
from playmart.session import join_path, work_dir
from playmart.sources.lake import data_files, read_star_table, write_star_table
from playmart.sources.tables import read_input


@pytest.fixture(scope="module")
def log(spark, data):
    return read_input(spark, str(data / "sf0.001"), "listen_events").cache()


@pytest.fixture(scope="module")
def catalog(spark, data):
    return read_input(spark, str(data / "sf0.001"), "song_records").cache()


def multiset(df):
    return Counter(map(tuple, df.collect()))


def files(spark, root, name):
    return {r["path"]: (r["year"], r["month"]) for r in data_files(spark, join_path(root, name)).collect()}


def test_compaction(spark, log, catalog):
    root = work_dir(spark, "compaction")
    rows = star.songplays_table(log, catalog)
    path = join_path(root, "songplays")
    for part in range(4):
        (rows.where(F.pmod(F.dayofmonth("start_time"), F.lit(4)) == part).coalesce(2)
         .write.mode("append").partitionBy("year", "month").parquet(path))
    before = files(spark, root, "songplays")
    sizes = {r["path"]: r["length"] for r in data_files(spark, path).collect()}
    target = 2 * max(sizes.values())
    report = {(r["year"], r["month"]): r for r in upkeep.compact_songplays(spark, root, target).collect()}
    after = files(spark, root, "songplays")
    assert multiset(read_star_table(spark, root, "songplays")) == multiset(rows)
    assert {m: r["files_before"] for m, r in report.items()} == Counter(before.values())
    assert {m: r["files_after"] for m, r in report.items()} == Counter(after.values())
    sizes = {r["path"]: r["length"] for r in data_files(spark, path).collect()}
    for month in report:
        two = sorted(sizes[p] for p, m in after.items() if m == month)[:2]
        assert len(two) < 2 or sum(two) >= target
    upkeep.compact_songplays(spark, root, target).collect()
    assert files(spark, root, "songplays") == after


def test_merging_gives_each_file_a_task_of_its_own(spark, catalog, log):
    root = work_dir(spark, "compaction_tasks")
    path = join_path(root, "songplays")
    rows = star.songplays_table(log, catalog).limit(480).withColumns(
        {"month": (F.monotonically_increasing_id() % 12 + 1).cast("int"), "year": F.lit(2018)}).cache()
    for _ in range(2):
        rows.coalesce(1).write.mode("append").partitionBy("year", "month").parquet(path)
    upkeep.compact_songplays(spark, root).collect()
    # A file's name begins with the number of the task that wrote it.
    tasks = [r["path"].rsplit("/", 1)[1].split("-")[1] for r in data_files(spark, path).collect()]
    assert len(tasks) == len(set(tasks)) == 12
    assert multiset(read_star_table(spark, root, "songplays")) == multiset(rows.union(rows))


def test_erasing_listeners(spark, log, catalog):
    root = work_dir(spark, "erasing")
    # Made up for the test: the only rows of one month belong to a listener who cancelled.
    alone = log.where("page = 'NextSong' and userId <> ''").limit(3).withColumns(
        {"ts": F.lit(1_400_000_000_000), "userId": F.lit("gone"), "page": F.lit("NextSong")})
    gone = alone.limit(1).withColumn("page", F.lit("Cancellation Confirmation"))
    events = log.unionByName(alone).unionByName(gone).cache()
    upkeep.store_events(events, root)
    write_star_table(star.users_table(events), root, "users")
    write_star_table(star.songplays_table(events, catalog), root, "songplays")
    before = files(spark, root, "listen_events")
    asked = upkeep.cancelled_listeners(events)
    ids = {r[0] for r in asked.collect()}
    assert "gone" in ids and len(ids) > 1
    left = events.where(F.col("userId").isNull() | ~F.col("userId").isin(*ids)).cache()
    report = {r["table_name"]: (r["rows_removed"], r["rows_left"]) for r in upkeep.erase_listeners(spark, root, asked).collect()}
    assert report["listen_events"] == (events.count() - left.count(), left.count())
    assert multiset(upkeep.read_events(spark, root).select(log.columns)) == multiset(left)
    assert multiset(read_star_table(spark, root, "users")) == multiset(star.users_table(left))
    assert multiset(read_star_table(spark, root, "songplays")) == multiset(star.songplays_table(left, catalog))
    assert not any("month=5" in p and "year=2014" in p and p in before for p in files(spark, root, "listen_events"))
    again = {r["table_name"]: r["rows_removed"] for r in upkeep.erase_listeners(spark, root, asked).collect()}
    assert again == {"listen_events": 0, "users": 0, "songplays": 0}


def test_erasing_spares_other_months(spark, log, catalog):
    root = work_dir(spark, "erasing")
    upkeep.store_events(log, root)
    write_star_table(star.users_table(log), root, "users")
    write_star_table(star.songplays_table(log, catalog), root, "songplays")
    months = upkeep.read_events(spark, root).where("userId <> ''").groupBy("userId").agg(F.collect_set("month").alias("m"))
    user = months.where(F.size("m") == 1).first()
    before = files(spark, root, "listen_events")
    upkeep.erase_listeners(spark, root, spark.createDataFrame([(user["userId"],), ("",), (None,)], "user_id string")).collect()
    after = files(spark, root, "listen_events")
    assert {p for p, (_, m) in before.items() if m not in user["m"]} == {p for p, (_, m) in after.items() if m not in user["m"]}
    assert not {p for p, (_, m) in before.items() if m in user["m"]} & after.keys()


@pytest.mark.parametrize("delivery", ["year = 2018", "crc32(coalesce(title, '')) % 3 = 0", "false"])
def test_backfill(spark, log, catalog, delivery):
    root = work_dir(spark, "backfill")
    new = F.coalesce(F.expr(delivery), F.lit(False))
    stored, delivered = catalog.where(~new), catalog.where(new)
    write_star_table(star.songs_table(stored), root, "songs")
    write_star_table(star.artists_table(stored), root, "artists")
    write_star_table(star.songplays_table(log, stored), root, "songplays")
    before = files(spark, root, "songplays")
    report = upkeep.backfill_catalog(spark, log, stored, delivered, root).collect()
    for name, built in (("songs", star.songs_table(catalog)), ("artists", star.artists_table(catalog)),
                        ("songplays", star.songplays_table(log, catalog))):
        assert multiset(read_star_table(spark, root, name)) == multiset(built), name
    held = Counter((r["title"], r["artist_name"], r["duration"]) for r in stored.collect())
    added = Counter((r["title"], r["artist_name"], r["duration"]) for r in delivered.collect())
    plays = [((r["song"], r["artist"], r["length"]), r["start_time"].year, r["start_time"].month) for r in
             star.plays(log).select("song", "artist", "length", F.timestamp_millis("ts").alias("start_time")).collect()]
    want = {}
    for key, *month in plays:
        old, new = (0 if None in key else c[key] for c in (held, added))
        row = want.setdefault(tuple(month), [0, 0, 0, 0])
        for i, n in enumerate((1, not old and new > 0, not old and not new, max(1, old + new))):
            row[i] += n
    assert {(r["year"], r["month"]): list(r)[2:] for r in report} == want
    if delivery == "false":
        assert files(spark, root, "songplays") == before
