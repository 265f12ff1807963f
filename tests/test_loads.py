"""Loads: the daily append ends equal to a bulk load, and reruns change nothing."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.plans import append, load
from playmart.sources.lake import read_star_table, write_table


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_daily_append_equals_bulk(spark, data, tmp_path):
    root = data / "sf0.001"
    songs = spark.read.parquet(str(root / "song_json.parquet"))
    logs = spark.read.parquet(str(root / "log_json.parquet"))
    bulk, daily = str(tmp_path / "bulk"), str(tmp_path / "daily")
    records, _ = load.stage_catalog_lines(spark, songs, bulk)
    load.log_load(spark, logs, records, bulk).collect()
    # One file of a date that has others comes only after everything else was loaded.
    late = logs.agg(F.max("file_path")).first()[0]
    append.daily_log_append(spark, logs.where(F.col("file_path") != late), records, daily).collect()
    append.daily_log_append(spark, logs, records, daily).collect()
    counts = {r["table_name"]: r["row_count"] for r in append.daily_log_append(spark, logs, records, daily).collect()}
    for name in ["users", "time", "songplays"]:
        assert _bag(read_star_table(spark, daily, name)) == _bag(read_star_table(spark, bulk, name)), name
        assert counts[name] == read_star_table(spark, bulk, name).count()
    assert _bag(append.loaded_files(spark, daily)) == _bag(logs.select("file_path").distinct())


def test_stored_rows_are_not_broadcast_for_every_date(spark):
    new = append._null_safe_anti(spark.range(9).toDF("ts"), spark.range(3).toDF("ts"), ["ts"])
    assert "BroadcastHashJoin" not in new._jdf.queryExecution().executedPlan().toString()
    assert new.count() == 6


def test_json_files_load_like_tables(spark, data, tmp_path):
    """The same lines, laid out as nested files next to files that the load must not read."""
    root = data / "sf0.001"
    songs = spark.read.parquet(str(root / "song_json.parquet"))
    logs = spark.read.parquet(str(root / "log_json.parquet"))
    lines = [(r["file_path"], r["line"]) for r in [*songs.collect(), *logs.orderBy("file_path", "line_no").collect()]]
    lines += [("song_data/A/stray.json", "{}"), ("log-data/2018/11/notes.txt", "{}")]
    for path, line in lines:
        file = tmp_path / "in" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        with file.open("a") as f:
            f.write((line or "") + "\n")
    report = load.load_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    blank = F.col("line").isNull() | F.col("line").rlike(r"^\s*$")
    expected = load.full_load(spark, songs.where(~blank), logs.where(~blank), str(tmp_path / "tables")).collect()
    assert sorted(map(tuple, report)) == sorted(map(tuple, expected))
    rejects = spark.read.parquet(str(tmp_path / "out" / "quarantine" / "log_lines"))
    assert {r["file_path"] for r in rejects.collect()} <= {p for p, _ in lines}


def test_large_partitions_are_written_by_many_tasks(spark, tmp_path):
    df = spark.range(10_000).select("id", F.when(F.col("id") < 9000, "large").otherwise(
        F.concat(F.lit("small"), F.col("id") % 50)).alias("part"))
    out = tmp_path / "t"
    write_table(df, str(out), ["part"], rows_per_file=1000)
    files = {d.name: len(list(d.glob("*.parquet"))) for d in out.glob("part=*")}
    assert files.pop("part=large") >= 5 and set(files.values()) == {1} and len(files) == 50
    assert spark.read.parquet(str(out)).count() == 10_000


def test_each_small_folder_gets_one_file_and_no_checksum_file(spark, tmp_path):
    write_table(spark.range(40).select("id", (F.col("id") % 20).alias("part")), str(tmp_path / "t"), ["part"])
    folders = [sorted(f.name for f in d.iterdir()) for d in (tmp_path / "t").glob("part=*")]
    assert len(folders) == 20 and all(len(names) == 1 and names[0].endswith(".parquet") for names in folders)
    assert spark.read.parquet(str(tmp_path / "t")).count() == 40


def test_folders_are_made_without_a_process_for_each(spark, tmp_path):
    def started():
        """Processes and threads that this machine has started so far."""
        with open("/proc/stat") as f:
            return next(int(line.split()[1]) for line in f if line.startswith("processes"))

    df = spark.range(3000).select("id", F.concat(F.lit("a"), "id").alias("part"))
    before = started()
    write_table(df, str(tmp_path / "t"), ["part"])
    assert started() - before < 3000
    assert len(list((tmp_path / "t").glob("part=*/*.parquet"))) == 3000


def test_folders_are_named_and_read_as_spark_does(spark, tmp_path):
    rows = [(i, text, year) for i, text in enumerate([None, "", "a/b", "x=1%", "\u00e9 [z]{}", "q?*:\\'\"#^", "\x01\x7f", " "]) for year in (None, 1999)]
    df = spark.createDataFrame(rows, "id int, name string, year int")
    ours, own = tmp_path / "ours", tmp_path / "own"
    write_table(df.limit(3), str(ours), ["year", "name"])
    write_table(df, str(ours), ["year", "name"])  # replaces the table
    df.write.partitionBy("year", "name").parquet(str(own))
    folders = lambda top: {str(f.parent.relative_to(top)) for f in top.rglob("*.parquet")}
    assert folders(ours) == folders(own)
    read = lambda top: _bag(spark.read.schema(df.schema).parquet(str(top)).select(df.columns))
    assert read(ours) == read(own)
    write_table(df, str(ours), ["year", "name"], mode="append")
    assert read(ours) == read(own) + read(own)
    assert (ours / "_SUCCESS").exists() and not (ours / "_temporary").exists()


def test_a_stopped_write_leaves_no_rows(spark, tmp_path):
    df = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")).alias("id"),
                                 (F.col("id") % 5).alias("part"))
    with pytest.raises(Exception, match="stopped"):
        write_table(df, str(tmp_path / "t"), ["part"])
    assert not list((tmp_path / "t").glob("part=*")) and not (tmp_path / "t" / "_SUCCESS").exists()


def test_full_load_twice_is_idempotent(spark, data, tmp_path):
    root = data / "sf0.001"
    songs = spark.read.parquet(str(root / "song_json.parquet"))
    logs = spark.read.parquet(str(root / "log_json.parquet"))
    out = str(tmp_path / "out")
    first = sorted(map(tuple, load.full_load(spark, songs, logs, out).collect()))
    second = sorted(map(tuple, load.full_load_rerun(spark, songs, logs, out).collect()))
    assert first == second
    assert load.unfinished_tables(spark, out) == []
