"""Each query with reference SQL returns the same columns and rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from playmart import jobs
from playmart.plans.sql import reference_sql
from tests.compare import assert_same, duckdb_rows, duckdb_types, spark_rows

SQL = reference_sql()
FOLDERS = ["sf0.01", "odd"]
#: Jobs whose rows come in a fixed order.
ORDERED = {"play_count_by_user_sorted", "plays_per_user", "plays_per_user_literal", "songs_preview", "top_listener_profiles",
           "top_listeners", "top_listeners_k", "unmatched_plays"}


DUCKDB_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
                "DATE": "date", "TIMESTAMP": "timestamp", "BOOLEAN": "boolean",
                "VARCHAR[]": "array<string>", "BIGINT[]": "array<bigint>", "DOUBLE[]": "array<double>"}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data, name, folder):
    root = data / folder
    df = getattr(jobs, name)(spark, str(root))
    expected = [(name, DUCKDB_TYPES.get(kind, kind)) for name, kind in duckdb_types(root, SQL[name])]
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == expected
    assert_same(spark_rows(df), duckdb_rows(root, SQL[name]), ordered=name in ORDERED)
