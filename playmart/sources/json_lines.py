"""Parse JSON-line deliveries with a declared schema, keeping bad lines apart.

Each line is parsed once into a Variant on the JVM side. A line is valid when
it is one JSON object whose known keys are absent, null or of their declared
kind (string, integer, number); other keys are ignored. Valid lines yield typed
columns; invalid ones get a reason: 'blank', 'not_json' or 'wrong_type'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart import schemas

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NULL_TYPES = ("NULL", "VOID")


def _kind_ok(kind: str, vtype: Column) -> Column:
    integer = vtype.isin(*_INTEGER_TYPES)
    if kind == "string":
        return vtype == F.lit("STRING")
    if kind == "integer":
        return integer
    if kind == "number":
        return integer | vtype.startswith("DECIMAL") | vtype.isin("DOUBLE", "FLOAT")
    raise ValueError(kind)


def _value_kind(vtype: Column) -> Column:
    """JSON kind of a non-null value from its Variant type name."""
    # Whole numbers beyond 64 bits come as decimals of 19 digits or more without a fraction.
    return (F.when(vtype.isin(*_INTEGER_TYPES) | vtype.rlike(r"^DECIMAL\((19|[2-9]\d),0\)$"), "integer")
            .when(vtype.startswith("DECIMAL") | vtype.isin("DOUBLE", "FLOAT"), "number")
            .when(vtype == "STRING", "string")
            .when(vtype == "BOOLEAN", "boolean")
            .when(vtype.startswith("OBJECT"), "object")
            .when(vtype.startswith("ARRAY"), "array"))


def _mismatch(kinds: dict[str, str], key: Column, vtype: Column) -> Column:
    """True when ``key`` is a known key and ``vtype`` is a non-null value of another kind."""
    cond = None
    for name, kind in kinds.items():
        cond = (F.when(key == F.lit(name), ~_kind_ok(kind, vtype)) if cond is None
                else cond.when(key == F.lit(name), ~_kind_ok(kind, vtype)))
    return cond.otherwise(F.lit(False)) & ~vtype.isin(*_NULL_TYPES)


def _parse(lines: DataFrame, kinds: dict[str, str], line_col: str) -> DataFrame:
    """Parse each line once into a map of top-level keys to Variant values.

    The whole validity test is one pass over the map's entries, so the JSON
    text is parsed a bounded number of times per line however many keys are
    checked, even after the optimizer pushes the validity filter down.
    """
    line = F.col(line_col)
    blank = line.isNull() | line.rlike(r"^\s*$")
    parsed = lines.withColumn("_m", _object_fields(line_col))
    is_object = F.col("_m").isNotNull()
    wrong = F.exists(F.map_entries("_m"),
                     lambda e: _mismatch(kinds, e["key"], F.schema_of_variant(e["value"])))
    reason = F.when(blank, "blank").when(~is_object, "not_json").when(wrong, "wrong_type")
    values = {f"_f_{k}": F.expr(f"try_variant_get(_m['{k}'], '$', '{schemas.KIND_TYPES[kind].simpleString()}')")
              for k, kind in kinds.items()}
    return parsed.withColumns({"_reason": reason, **values})


def _split(parsed: DataFrame, keep: list[str], kinds: dict[str, str],
           order: list[str], carry: list[str]) -> tuple[DataFrame, DataFrame]:
    good = (parsed.where(F.col("_reason").isNull())
            .select(*[F.col(f"_f_{c}").alias(c) if c in kinds else F.col(c) for c in order], *carry))
    bad = parsed.where(F.col("_reason").isNotNull()).select(*keep, F.col("_reason").alias("reason"), *carry)
    return good, bad


def checked_lines(lines: DataFrame, kinds: dict[str, str], order: list[str], carry: list[str] = (),
                  line_col: str = "line") -> DataFrame:
    """All lines in one table: typed columns, and for rejected lines their text and ``reason``.

    Write it once, and valid and rejected lines can be read apart without parsing again.
    """
    bad = F.col("_reason").isNotNull()
    typed = [F.when(~bad, F.col(f"_f_{c}")).alias(c) if c in kinds else F.col(c) for c in order]
    return _parse(lines, kinds, line_col).select(
        *typed, F.when(bad, F.col(line_col)).alias("line"), F.col("_reason").alias("reason"), *carry)


def parse_catalog_lines(lines: DataFrame, line_col: str = "line",
                        carry: list[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Song-file lines (file_path, line) to (catalog records with file_path, rejects).

    ``carry`` names extra input columns kept on both outputs.
    """
    kinds = schemas.CATALOG_JSON_KINDS
    parsed = _parse(lines, kinds, line_col)
    order = [f.name for f in schemas.SCANNED_CATALOG.fields]
    return _split(parsed, ["file_path", line_col], kinds, order, list(carry))


def parse_log_lines(lines: DataFrame, line_col: str = "line",
                    carry: list[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Log lines (file_path, line_no, line) to (typed events, rejects with reason).

    ``carry`` names extra input columns kept on both outputs.
    """
    kinds = schemas.LOG_JSON_KINDS
    parsed = _parse(lines, kinds, line_col)
    order = [f.name for f in schemas.SCANNED_LOG.fields]
    return _split(parsed, ["file_path", "line_no", line_col], kinds, order, list(carry))


def _object_fields(line_col: str) -> Column:
    """The line's top-level keys mapped to Variant values, or null when the
    line is not exactly one JSON object.

    Wrapping the line in brackets makes a second value an element of its own.
    Text that closes the bracket early ends the parse there; it cannot close a
    brace as well, so the line must also parse as the value of a key.
    """
    wrapped = f"try_parse_json(concat('[', {line_col}, ']'))"
    keyed = f"try_parse_json(concat('{{\"v\":', {line_col}, '}}'))"
    return F.expr(f"CASE WHEN variant_get({wrapped}, '$[1]') IS NULL AND {keyed} IS NOT NULL "
                  f"THEN try_cast(variant_get({wrapped}, '$[0]') AS map<string, variant>) END")


def json_field_profile(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Top-level keys of JSON-object lines: presence, nulls and value kinds.

    One row per key: lines containing it, lines where it is null, and the sorted
    distinct kinds of its non-null values.
    """
    objects = lines.select(_object_fields(line_col).alias("_m")).where(F.col("_m").isNotNull())
    fields = objects.select(F.explode("_m").alias("key", "value"))
    vtype = F.schema_of_variant("value")
    is_null = vtype.isin(*_NULL_TYPES)
    return (fields.groupBy("key")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(is_null, 1)).alias("null_lines"),
                 F.array_sort(F.collect_set(F.when(~is_null, _value_kind(vtype)))).alias("kinds")))


#: Column types by the name that ``infer_fields`` gives them. Nested values keep their JSON form.
_INFERRED_TYPES = {"bigint": "bigint", "double": "double", "boolean": "boolean", "string": "string",
                   "array": "variant", "struct": "variant"}


def infer_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Top-level fields of all lines that are one JSON object, with the narrowest type that holds their values.

    Columns: ``field`` and ``inferred_type``: 'bigint', 'double', 'boolean', 'array', 'struct' or
    'string', which also holds any other mix; null for a field without a value. Names differ by case.
    """
    objects = lines.select(_object_fields(line_col).alias("_m")).where(F.col("_m").isNotNull())
    vtype = F.schema_of_variant("value")
    kind = (F.when(vtype.isin(*_INTEGER_TYPES), "bigint")
            .when(vtype.startswith("DECIMAL") | vtype.isin("DOUBLE", "FLOAT"), "double")
            .when(vtype == "BOOLEAN", "boolean").when(vtype.startswith("OBJECT"), "struct")
            .when(vtype.startswith("ARRAY"), "array").when(~vtype.isin(*_NULL_TYPES), "string"))
    kinds = (objects.select(F.explode("_m").alias("field", "value")).groupBy("field")
             .agg(F.array_sort(F.collect_set(kind)).alias("kinds")))
    both = F.col("kinds") == F.array(F.lit("bigint"), F.lit("double"))
    return kinds.select("field", F.when(F.size("kinds") == 1, F.col("kinds")[0]).when(both, "double")
                        .when(F.size("kinds") > 1, "string").alias("inferred_type"))


def parse_inferred_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are one JSON object, typed by what ``infer_fields`` finds in all of them.

    The fields, in order of their names, make up the struct ``record``; the other columns of ``lines``
    stay. Reading infers first, so it takes two passes; the declared schema needs one.
    """
    fields = infer_fields(lines, line_col).orderBy("field").collect()  # one row per field
    values = [F.try_variant_get(F.col("_m")[r["field"]], "$", _INFERRED_TYPES[r["inferred_type"] or "string"]).alias(r["field"])
              for r in fields]
    parsed = lines.withColumn("_m", _object_fields(line_col)).where(F.col("_m").isNotNull())
    return parsed.withColumn("record", F.struct(*values) if values else F.lit(None)).drop("_m", line_col)


def schema_comparison(lines: DataFrame, kinds: dict[str, str], source: str) -> DataFrame:
    """Inferred and declared type of every field that occurs in ``lines`` or is declared in ``kinds``."""
    declared = lines.sparkSession.createDataFrame(
        [(name, schemas.KIND_TYPES[kind].simpleString()) for name, kind in kinds.items()], "field string, declared_type string")
    return infer_fields(lines).join(declared, "field", "full").select(
        F.lit(source).alias("source"), "field", "inferred_type", "declared_type")
