"""Joins with null and with very frequent keys."""

import pytest
from pyspark.sql import functions as F

from playmart import jobs, schemas
from playmart.operators import match
from playmart.operators.match import salted_left_join


def test_null_keys_are_spread(spark):
    names = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    before = {n: spark.conf.get(n) for n in names}
    spark.conf.set(names[0], "false")
    spark.conf.set(names[1], "-1")
    try:
        left = spark.range(8000).select("id", F.when(F.col("id") % 2 == 0, F.col("id") % 7).alias("k"))
        right = spark.range(5).select(F.col("id").alias("rk"), (F.col("id") * 10).alias("v"))
        joined = salted_left_join(left, right, ["k"], ["rk"]).withColumn("task", F.spark_partition_id())
        nulls = [r["count"] for r in joined.where("k is null").groupBy("task").count().collect()]
        assert sum(nulls) == 4000 and max(nulls) < 2000
        assert joined.where("v is not null").count() == sum(1 for i in range(0, 8000, 2) if i % 7 < 5)
    finally:
        for n, v in before.items():
            spark.conf.set(n, v)


def test_songplays_are_not_computed_again_to_find_hot_songs(spark, tmp_path, monkeypatch):
    made_up = {"song": "s", "artist": "a", "length": 1.0, "page": "NextSong", "ts": 0}
    spark.createDataFrame([made_up] * 2, schemas.EVENT).write.parquet(str(tmp_path / "listen_events.parquet"))
    record = {"song_id": "S", "artist_id": "A", "title": "s", "artist_name": "a", "duration": 1.0, "year": 2000}
    spark.createDataFrame([record], schemas.CATALOG).write.parquet(str(tmp_path / "song_records.parquet"))
    monkeypatch.setattr(match, "hot_keys", lambda *_: pytest.fail("songplays were counted"))
    assert [r["title"] for r in jobs.songplays_with_songs(spark, str(tmp_path)).collect()] == ["s", "s"]
    assert [r["artist_name"] for r in jobs.songplays_with_artist(spark, str(tmp_path)).collect()] == ["a", "a"]
