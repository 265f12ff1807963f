"""Telling events apart by hashes, so that reports need not move whole rows."""

import re

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.events import row_key
from playmart.plans import sessions


def test_row_key_tells_rows_apart_as_a_grouping_does(spark):
    nan = float("nan")
    rows = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), (None, None, nan), (None, None, nan), (None, None, None),
            ("", None, None), (None, "", None), ("ab", "c", 1.0), ("a", "bc", 1.0)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    keyed = df.groupBy(*row_key(df.columns)).agg(F.count("*").alias("n"))
    assert keyed.count() == df.distinct().count() == 8
    assert sorted(r["n"] for r in keyed.collect()) == [1] * 6 + [2, 2]


@pytest.mark.parametrize("report", [sessions.page_transitions, sessions.sessions_per_user,
                                    sessions.session_summary, sessions.skipped_plays])
def test_reports_do_not_deal_events_out_by_whole_rows(spark, report):
    plan = report(spark.createDataFrame([], schemas.EVENT))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan and not re.search(r"hashpartitioning\([^)]*userAgent", plan)
