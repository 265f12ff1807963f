"""Approximate answers checked against exact counts."""

from __future__ import annotations

import math

import duckdb

from playmart.plans import sketches
from playmart.plans.sessions import session_summary


def _events(spark, root):
    return spark.read.parquet(f"{root}/listen_events.parquet")


def test_daily_active_users_within_two_percent(spark, data):
    root = data / "sf0.01"
    exact = dict(duckdb.sql(f"""SELECT CAST(make_timestamp(ts * 1000) AS DATE), count(DISTINCT userId)
        FROM read_parquet('{root}/listen_events.parquet') WHERE userId <> '' GROUP BY 1""").fetchall())
    for r in sketches.approx_daily_active_users(_events(spark, root)).collect():
        want = exact.get(r["date"], 0)
        assert abs(r["active_users"] - want) <= 0.02 * want


def test_listeners_per_track_error(spark, data):
    root = data / "odd"
    exact = {(s, a): n for s, a, n in duckdb.sql(f"""SELECT song, artist,
        count(DISTINCT CASE WHEN userId <> '' THEN userId END)
        FROM read_parquet('{root}/listen_events.parquet')
        WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2""").fetchall()}
    rows = sketches.approx_listeners_per_track(_events(spark, root)).collect()
    assert len(rows) == len(exact)
    within = 0
    for r in rows:
        want = exact[(r["song"], r["artist"])]
        assert (r["listeners"] == 0) == (want == 0)
        assert abs(r["listeners"] - want) <= 0.15 * want
        within += abs(r["listeners"] - want) <= 0.05 * want
    assert within >= 0.99 * len(rows)


def test_top_tracks_guarantee(spark, data):
    root = data / "odd"
    exact = {(s, a): n for s, a, n in duckdb.sql(f"""SELECT song, artist, count(*)
        FROM read_parquet('{root}/listen_events.parquet')
        WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2""").fetchall()}
    total = sum(exact.values())
    for support in (0.001, 0.01):
        got = {(r["song"], r["artist"]): r["plays_estimate"]
               for r in sketches.approx_top_tracks(_events(spark, root), support).collect()}
        for key, n in exact.items():
            if n >= support * total:
                assert key in got
        for key, est in got.items():
            assert exact[key] >= support * total / 2
            assert abs(est - exact[key]) <= support * total / 2


def test_session_quantiles_rank_error(spark, data):
    root = str(data / "sf0.01")
    minutes = sorted(r["minutes"] for r in session_summary(_events(spark, root)).collect())
    n = len(minutes)
    for r in sketches.approx_session_length_quantiles(_events(spark, root)).collect():
        target = math.ceil(r["p"] * n)
        positions = [i + 1 for i, m in enumerate(minutes) if m == r["minutes"]]
        assert any(abs(pos - target) <= 0.01 * n for pos in positions)


def test_sample_is_repeatable_subset(spark, data):
    events = _events(spark, str(data / "sf0.01"))
    a = sketches.sample_plays(events, 0.05, seed=3)
    b = sketches.sample_plays(events, 0.05, seed=3)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    n = events.where("page = 'NextSong'").count()
    assert abs(len(rows_a) - 0.05 * n) <= 4 * math.sqrt(n * 0.05 * 0.95)
    assert all(r[4] == "NextSong" for r in rows_a)


def test_active_listeners_by_period(spark, data):
    root = data / "sf0.01"
    exact = {}
    for period, trunc in [("day", "day"), ("week", "week"), ("month", "month")]:
        for start, n in duckdb.sql(f"""SELECT CAST(date_trunc('{trunc}', make_timestamp(ts * 1000)) AS DATE),
                count(DISTINCT userId) FROM read_parquet('{root}/listen_events.parquet')
                WHERE userId <> '' GROUP BY 1""").fetchall():
            exact[(period, start)] = n
    sk = sketches.daily_listener_sketches(_events(spark, root))
    rows = sketches.active_listeners_by_period(sk).collect()
    assert {r["period"] for r in rows} == {"day", "week", "month"}
    for r in rows:
        want = exact.get((r["period"], r["period_start"]), 0)
        assert abs(r["active_users"] - want) <= 0.02 * want
