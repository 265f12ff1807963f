"""JSON-line parsing against a brute-force parser written with Python's json module."""

from __future__ import annotations

import json

import duckdb
import pytest

from playmart import schemas
from playmart.sources.json_lines import parse_catalog_lines, parse_log_lines


def classify(line, kinds):
    if line is None or line.strip() == "":
        return "blank", None
    try:
        obj = json.loads(line)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    for key, kind in kinds.items():
        v = obj.get(key)
        if v is None:
            continue
        ok = ((kind == "string" and isinstance(v, str))
              or (kind == "integer" and isinstance(v, int) and not isinstance(v, bool))
              or (kind == "number" and isinstance(v, (int, float)) and not isinstance(v, bool)))
        if not ok:
            return "wrong_type", None
    values = {k: (float(obj[k]) if kinds[k] == "number" and obj.get(k) is not None else obj.get(k))
              for k in kinds}
    return None, values


def _rows(root, table):
    return duckdb.sql(f"SELECT * FROM read_parquet('{root}/{table}.parquet')").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_lines_match_python_json(spark, data, folder):
    root = data / folder
    rows = _rows(root, "log_json")
    expected_bad, expected_good = {}, {}
    for file_path, line_no, line in rows:
        reason, values = classify(line, schemas.LOG_JSON_KINDS)
        if reason:
            expected_bad[(file_path, line_no)] = reason
        else:
            expected_good[(file_path, line_no)] = values
    lines = spark.read.parquet(str(root / "log_json.parquet"))
    good, bad = parse_log_lines(lines)
    got_bad = {(r["file_path"], r["line_no"]): r["reason"] for r in bad.collect()}
    assert got_bad == expected_bad
    got_good = {(r["file_path"], r["line_no"]): {k: r[k] for k in schemas.LOG_JSON_KINDS} for r in good.collect()}
    assert got_good == expected_good
    assert len(got_good) + len(got_bad) == len(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_lines_match_python_json(spark, data, folder):
    root = data / folder
    rows = _rows(root, "song_json")
    expected = {}
    for file_path, line in rows:
        reason, values = classify(line, schemas.CATALOG_JSON_KINDS)
        expected[file_path] = reason or values
    good, bad = parse_catalog_lines(spark.read.parquet(str(root / "song_json.parquet")))
    got = {r["file_path"]: r["reason"] for r in bad.collect()}
    got.update({r["file_path"]: {k: r[k] for k in schemas.CATALOG_JSON_KINDS} for r in good.collect()})
    assert got == expected


def test_made_up_lines(spark):
    # Lines made up for the test: each breaks one rule, or none.
    lines = [
        ("a", 0, '{"ts": 1, "userId": "7", "length": 3}'),
        ("a", 1, "   "),
        ("a", 2, '{"ts": 1'),
        ("a", 3, '[1, 2]'),
        ("a", 4, '{"ts": "1"}'),
        ("a", 5, '{"ts": 1.5}'),
        ("a", 6, '{"userId": 7}'),
        ("a", 7, '{"ts": null, "extra": {"nested": [1]}}'),
        ("a", 8, '{"song": "caf\\u00e9 "}'),
        ("a", 9, '{"ts": 1}{"ts": 2}'),
        ("a", 10, '{"ts": 1} trailing'),
        ("a", 11, '{"ts": 1}, {"ts": 2}'),
    ]
    df = spark.createDataFrame(lines, "file_path string, line_no long, line string")
    good, bad = parse_log_lines(df)
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {1: "blank", 2: "not_json", 3: "not_json", 4: "wrong_type", 5: "wrong_type", 6: "wrong_type",
                       9: "not_json", 10: "not_json", 11: "not_json"}
    rows = {r["line_no"]: r for r in good.collect()}
    assert rows[0]["length"] == 3.0 and rows[0]["ts"] == 1 and rows[0]["userId"] == "7"
    assert rows[7]["ts"] is None
    assert rows[8]["song"] == "café "


def test_text_that_closes_its_wrapping_is_rejected(spark):
    from playmart.sources.json_lines import json_field_profile, parse_log_lines
    # Deliberately broken lines, made up for the test.
    lines = ['{"ts": 1}]', '{"ts": 1}] trailing', '{"ts": 1}],[{"ts": 2}', '{"ts": 1}}', '{"ts": 1}', '{"big": 123456789012345678901, "f": 3.0}']
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_path string, line_no long, line string")
    good, bad = parse_log_lines(df)
    assert sorted(r["line_no"] for r in good.collect()) == [4, 5]
    assert {r["reason"] for r in bad.collect()} == {"not_json"}
    kinds = {r["key"]: r["kinds"] for r in json_field_profile(df).collect()}
    assert kinds["big"] == ["integer"] and kinds["f"] == ["number"]


def test_inferred_types(spark):
    """Made-up lines: every kind of value, mixes, other lines, and names that differ by case."""
    from playmart.sources.json_lines import infer_fields, parse_inferred_lines
    lines = ['{"n": 1, "f": 1, "e": 1e2, "z": 1.0, "big": 92233720368547758070, "b": true, "s": "x", "m": 1, "o": {"a": 1}, "l": [1], "u": null}',
             '{"n": -5, "f": 2.5, "e": 3, "m": "1", "o": null, "N": "upper", "bo": true}', '{"bo": 1, "l": [{"a": 2}]}',
             "", "[1]", '{"n": "cut', '{"n": "text"} {"n": 1}', "{}", None]
    df = spark.createDataFrame([(f"f{i}", line) for i, line in enumerate(lines)], "file_path string, line string").repartition(3)
    assert {r["field"]: r["inferred_type"] for r in infer_fields(df).collect()} == {
        "n": "bigint", "f": "double", "e": "double", "z": "double", "big": "double", "b": "boolean", "s": "string", "m": "string",
        "o": "struct", "l": "array", "u": None, "N": "string", "bo": "string"}
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        read = {r["file_path"]: r["record"].asDict() for r in parse_inferred_lines(df).collect()}
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
    assert read.keys() == {"f0", "f1", "f2", "f7"}
    assert (read["f0"]["n"], read["f0"]["f"], read["f0"]["m"], read["f1"]["N"], read["f2"]["bo"]) == (1, 1.0, "1", "upper", "1")
    assert read["f7"]["n"] is None and read["f0"]["o"].toPython() == {"a": 1}
