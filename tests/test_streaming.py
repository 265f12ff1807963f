"""Streaming jobs against plain Python over made-up deliveries, some of them late."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.streaming import jobs
from playmart.streaming.source import event_stream, log_line_stream

HOUR = 3_600_000
DELAY = 5 * HOUR
GAP = HOUR // 2


def _land(spark, folder, batches, schema):
    """Write each batch as one file; a stream takes them in this order."""
    for i, rows in enumerate(batches):
        target = f"{folder}/landing/{i:02}.parquet"
        spark.createDataFrame(rows, schema).toPandas().to_parquet(os.path.join(folder, f"{i:02}.parquet"), index=False)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        os.link(os.path.join(folder, f"{i:02}.parquet"), target)
        os.utime(target, (1_600_000_000 + i,) * 2)
    return f"{folder}/landing"


@pytest.fixture(scope="module")
def batches():
    # Made up: each delivery covers six hours, and one event in four comes up to twelve hours late.
    rng = random.Random(3)
    return [[(b * 6 * HOUR + rng.randrange(6 * HOUR) - (rng.random() < 0.25) * rng.randrange(12 * HOUR),
              rng.choice(["NextSong", "NextSong", "NextSong", "Home"]), rng.choice(["1", "2", "3", "", None])) for _ in range(80)]
            for b in range(2, 7)]


@pytest.fixture(scope="module")
def landing(spark, batches, tmp_path_factory):
    return _land(spark, str(tmp_path_factory.mktemp("events")), batches, "ts long, page string, userId string")


def test_windows_close_once_after_the_watermark(spark, batches, landing, tmp_path):
    out = str(tmp_path / "out")
    jobs.start_hourly_plays_watermark(event_stream(spark, landing), out, str(tmp_path / "c"), DELAY).awaitTermination()
    kept, dropped, closed, mark = Counter(), Counter(), {}, None
    for b, rows in enumerate(batches):
        for ts, page, _ in rows:
            if page == "NextSong":
                start = ts // HOUR * HOUR
                (dropped if mark is not None and start + HOUR <= mark else kept)[start] += 1
        mark = max([r[0] for r in rows] + ([] if mark is None else [mark + DELAY])) - DELAY
        closed |= {w: (b + 1, n) for w, n in kept.items() if w + HOUR <= mark and w not in closed}
    assert dropped and len(closed) < len(kept)
    got = {r["s"] * 1000: (r["plays"], r["dropped"]) for r in jobs.read_hourly_plays_watermark(spark.read.parquet(landing), out, DELAY).withColumn(
        "s", F.unix_timestamp("window_start")).collect()}
    assert got == {w: (kept[w], dropped[w]) for w in kept.keys() | dropped.keys()}
    final = spark.read.parquet(out).withColumn("s", F.unix_millis("window_start")).collect()
    assert len(final) == len(closed)
    assert {r["s"]: (r["batch_id"], r["plays"]) for r in final} == closed


def test_sessions_join_over_late_plays(spark, batches, landing, tmp_path):
    out = str(tmp_path / "out")
    jobs.start_listening_sessions(event_stream(spark, landing), out, str(tmp_path / "c"), GAP).awaitTermination()
    expected = []
    for user in "123":
        times = sorted(ts for rows in batches for ts, page, u in rows if page == "NextSong" and u == user)
        for i, t in enumerate(times):
            if i and t - times[i - 1] <= GAP:
                expected[-1][2:] = [t, expected[-1][3] + 1]
            else:
                expected.append([user, t, t, 1])
    ms = lambda c: F.unix_millis(c)
    got = jobs.read_listening_sessions(spark, out, GAP).select("user_id", ms("session_start"), ms("session_end") - GAP, "plays")
    assert sorted(map(list, got.collect())) == sorted(expected)
    # Sessions that a batch leaves as they were are not written again.
    written = spark.read.parquet(out).groupBy("user_id", "start_ms", "last_ms", "plays").count()
    assert written.where("count > 1 and plays > 0").count() == 0


def test_bad_lines_are_set_aside(spark, tmp_path):
    # Made up: valid, cut off, wrongly typed and trailing text.
    lines = [["{\"ts\": 1}", "{\"ts\": "], ["{\"ts\": \"1\"}", "{\"ts\": 2} x", "{\"page\": null}"]]
    landing = _land(spark, str(tmp_path), [[(f"f{i}", n, x) for n, x in enumerate(b)] for i, b in enumerate(lines)],
                    "file_path string, line_no long, line string")
    out, bad = str(tmp_path / "out"), str(tmp_path / "bad")
    for _ in range(2):  # the second run finds nothing new
        jobs.start_log_ingest(log_line_stream(spark, landing), out, bad, str(tmp_path / "c")).awaitTermination()
    assert sorted((r["file_path"], r["line_no"]) for r in jobs.read_log_ingest(spark, out).collect()) == [("f0", 0), ("f1", 2)]
    assert sorted((r["file_path"], r["line_no"]) for r in jobs.read_log_quarantine(spark, bad).collect()) == [
        ("f0", 1), ("f1", 0), ("f1", 1)]
