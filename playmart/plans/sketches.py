"""Approximate answers with bounded memory: distinct counts, heavy hitters,
quantiles and samples.

* Distinct listeners use HyperLogLog sketches (``hll_sketch_agg``): a sketch
  per group is a few kilobytes whatever the group's size, and sketches merge,
  so daily sketches can be stored and unioned into weeks or months.
* Heavy tracks use Misra-Gries summaries: each task keeps at most ``k``
  counters over its rows (merged batch by batch), the summaries are summed per
  track across tasks, and every count is an underestimate by at most
  ``rows / (k + 1)``.
* Session-length percentiles use Spark's ``percentile_approx`` (a
  Greenwald-Khanna summary), whose answer is a value of the data within
  ``n / accuracy`` ranks of the exact one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.events import listener_id
from playmart.functions.time import utc_date
from playmart.plans.sessions import session_summary
from playmart.plans.star import plays


def approx_daily_active_users(events: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per UTC date: exact events and an HLL estimate of distinct listeners."""
    return (events.groupBy(utc_date("ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(listener_id(), lg_k)).alias("active_users")))


def _tracks(events: DataFrame) -> DataFrame:
    return plays(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull())


def approx_listeners_per_track(events: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per track: exact plays and an HLL estimate of distinct listeners."""
    return (_tracks(events).groupBy("song", "artist")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(listener_id(), lg_k)), F.lit(0))
                 .cast("long").alias("listeners")))


def approx_session_length_quantiles(events: DataFrame, probabilities=(0.5, 0.9, 0.99),
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of session length in minutes, one row per p."""
    s = session_summary(events)
    q = s.agg(F.percentile_approx("minutes", list(probabilities), accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "minutes")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"),
        "minutes")


_SUMMARY = T.StructType([T.StructField("song", T.StringType()), T.StructField("artist", T.StringType()),
                         T.StructField("count", T.LongType()), T.StructField("rows", T.LongType())])


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary over (song, artist) batches."""
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = None
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            if pdf.empty:
                continue
            counts = pdf.groupby(["song", "artist"], sort=False).size()
            counters = counts if counters is None else counters.add(counts, fill_value=0)
            counters = counters.astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        if counters is None:
            out = pd.DataFrame({"song": [], "artist": [], "count": []})
        else:
            out = counters.rename("count").reset_index()
            out.columns = ["song", "artist", "count"]
        out["rows"] = 0
        total = pd.DataFrame({"song": [None], "artist": [None], "count": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True)
    return summarize


def approx_top_tracks(events: DataFrame, support: float = 0.001) -> DataFrame:
    """Tracks with at least ``support`` of all plays, found in one pass.

    With ``k = ceil(4 / support)`` counters per task the summed estimates are
    at most P/(k+1) <= support x P / 4 below the exact counts (P = plays with a
    track). Reporting estimates >= 3/4 x support x P returns every track at
    the support and none under half of it.
    """
    import math
    from playmart.session import checkpoint_root
    k = math.ceil(4 / support)
    checkpoint_root(events.sparkSession)
    # The summaries (at most k + 1 rows per task) are checkpointed, so the
    # plays are read once although the total and the counts both use them.
    summaries = (_tracks(events).select("song", "artist").mapInPandas(_misra_gries(k), _SUMMARY)
                 .checkpoint(eager=True))
    total = summaries.agg(F.sum("rows")).scalar()
    merged = (summaries.where(F.col("song").isNotNull())
              .groupBy("song", "artist").agg(F.sum("count").alias("plays_estimate")))
    return merged.where(F.col("plays_estimate") >= F.lit(0.75 * support) * total)


def sample_plays(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of plays: each kept with probability ``fraction``."""
    return plays(events).sample(withReplacement=False, fraction=fraction, seed=seed)


def daily_listener_sketches(events: DataFrame, lg_k: int = 16) -> DataFrame:
    """One HLL sketch of listeners per UTC date, with the date's event count.

    Stored, these sketches answer distinct-listener questions for any set of
    days (weeks, months, campaigns) without reading the log again.
    """
    return (events.groupBy(utc_date("ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.hll_sketch_agg(listener_id(), lg_k).alias("sketch")))


def active_listeners_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct listeners per day, ISO week (from Monday) and month,
    by unioning stored daily sketches."""
    from playmart.functions.time import monday_of
    periods = {"day": F.col("date"), "week": monday_of(F.col("date")), "month": F.trunc("date", "month")}
    parts = [sketches.groupBy(start.alias("period_start"))
             .agg(F.sum("events").alias("events"),
                  F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("active_users"))
             .select(F.lit(name).alias("period"), "period_start", "events", "active_users")
             for name, start in periods.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
