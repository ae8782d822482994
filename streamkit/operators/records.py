"""Record parsing, projection and filtering.

All operators here are stateless, so each works unchanged on a static table
and on a stream, and all of them are built-in expressions that Catalyst can
push down, prune and compile.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, VariantType

from streamkit.functions.fields import FieldSpec, parse_fields


_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _cols(names: Iterable[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


_JSON_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_NESTED = rf'[\[{{](?:[^"\[\]{{}}]|{_JSON_TEXT}|[\[{{](?:[^"\[\]{{}}]|{_JSON_TEXT})*+[\]}}])*+[\]}}]'
_JSON_MEMBER = rf'\s*+{_JSON_TEXT}\s*+:\s*+(?:{_JSON_TEXT}|{_JSON_NESTED}|[^",\[\]{{}}]++)\s*+'


def _json_text_field(value: Column, json: Column, name: str) -> Column:
    """A text field from its variant: text as it is, a number as it was written, null for all other types."""
    kind = F.schema_of_variant(value)
    key = "".join(f"\\{c}" if not c.isalnum() and c.isascii() else c for c in name)
    # the last member of that name counts; members before it may hold values nested two deep
    written = F.regexp_extract(json, rf'^\s*+\{{(?:{_JSON_MEMBER},)*\s*+"{key}"\s*+:\s*+(-?[0-9][0-9.eE+-]*+)', 1)
    text = F.variant_get(value, "$", "string")
    return F.when(kind == "STRING", text).when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.coalesce(F.nullif(written, F.lit("")), text))


def parse_json_column(
    df: DataFrame, column: str, schema: StructType, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Parse a JSON text column with a declared schema and flatten it.

    Keys match case-sensitively and other keys are ignored.  A missing, null
    or wrongly typed value makes only that field null; a number where text is
    expected keeps its JSON text; a line that is not one JSON object, with
    nothing after it, gives a row of nulls.  No line is dropped and none fails
    the job.
    """
    kept = _cols(keep)
    # text fields are read as variants, which know the type of their value
    loose = StructType([StructField(f.name, VariantType() if isinstance(f.dataType, StringType) else f.dataType) for f in schema.fields])
    # as the only entry of an array, an object with anything after it is no valid JSON
    entries = F.from_json(F.concat(F.lit("["), F.col(column), F.lit("]")), ArrayType(loose), _JSON_OPTIONS)
    parsed = df.select(*kept, F.col(column).alias("_json"), entries.alias("_e"))
    parsed = parsed.withColumn("_r", F.when(F.size("_e") == 1, F.get("_e", F.lit(0))))
    names = [c for c in parsed.columns if c not in ("_json", "_e", "_r")]
    fields = [F.col("_r").getField(f.name) for f in schema.fields]
    return parsed.select(*names, *[
        (_json_text_field(value, F.col("_json"), f.name) if isinstance(f.dataType, StringType) else value).alias(f.name)
        for f, value in zip(schema.fields, fields, strict=True)])


# Settings under which the last value of a repeated field counts instead of failing the job.
LAST_FIELD_COUNTS = {"spark__sql__mapKeyDedupPolicy": "LAST_WIN", "spark__sql__variant__allowDuplicateKeys": "true"}


def json_field_types(df: DataFrame, column: str, declared: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per top-level ``field`` of each JSON object, with the ``type`` of its value.

    Types are string, number, boolean, object, array and null, and ``missing``
    for each ``declared`` field that an object lacks.  A text that is not one
    JSON object gives one row with a null field and the type ``invalid``.  Run
    it under the settings in ``LAST_FIELD_COUNTS``.
    """
    # a second entry behind the object tells whether the object ended where its text does
    entries = F.from_json(F.concat(F.lit("["), F.col(column), F.lit(',{"end":0}]')), "array<map<string, variant>>", _JSON_OPTIONS)
    whole = df.select(*keep, entries.alias("_e")).withColumn("_o", F.when(F.size("_e") == 2, F.get("_e", F.lit(0))))
    kind = F.schema_of_variant("_value")
    named = F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind.startswith("OBJECT"), "object")
    named = named.when(kind.startswith("ARRAY"), "array").when(kind.isNull() | (kind == "VOID"), "null").otherwise("number")
    present = whole.select(*keep, F.explode(F.map_from_entries(F.map_entries("_o"))).alias("field", "_value")).select(*keep, "field", named.alias("type"))
    lacking = F.array_except(F.array(*[F.lit(name) for name in declared]), F.map_keys("_o"))
    missing = whole.select(*keep, F.explode(lacking).alias("field"), F.lit("missing").alias("type"))
    invalid = whole.where("_o is null").select(*keep, F.lit(None).cast("string").alias("field"), F.lit("invalid").alias("type"))
    return present.union(missing).union(invalid)


def parse_delimited(
    df: DataFrame,
    column: str,
    sep: str,
    specs: Sequence[FieldSpec],
    keep: Sequence[str] = (),
    min_fields: int | None = None,
    required: Sequence[str] = (),
    skip_empty: bool = False,
    valid_flag: str | None = None,
) -> DataFrame:
    """Split a text column on ``sep`` into typed fields.

    A line is kept when it has at least ``min_fields`` fields (when given) and
    every field named in ``required`` parsed to a non-null value; other lines
    are dropped and never stop the job.  ``skip_empty`` drops empty lines
    before parsing.  Fields beyond the specs are ignored and missing ones are
    null.  With ``valid_flag`` every line is kept and that boolean column
    tells the valid ones.
    """
    rows = df.where(F.length(column) > 0) if skip_empty else df
    parsed = rows.select(*keep, *parse_fields(F.col(column), sep, list(specs)))
    valid = F.lit(True)
    if min_fields is not None:
        valid = valid & (F.col("_fields") >= min_fields)
    for name in required:
        valid = valid & F.col(name).isNotNull()
    if valid_flag:
        return parsed.withColumn(valid_flag, valid).drop("_fields")
    return parsed.where(valid).drop("_fields")


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns by name to a record type, in its field order and types.

    Fails with a clear message when a field is missing; values are cast with
    ``try_cast``, so an incompatible value becomes null instead of failing a
    running stream.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the record type: {missing}")
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def filter_not_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose ``column`` is known and differs from ``value`` (nulls dropped)."""
    return df.where(F.col(column) != F.lit(value))


def filter_above(df: DataFrame, column: str, threshold: object, null_as: object | None = None) -> DataFrame:
    """Rows with ``column > threshold``; ``null_as`` stands in for a missing value."""
    value = F.col(column) if null_as is None else F.coalesce(F.col(column), F.lit(null_as))
    return df.where(value > F.lit(threshold))


def filter_max_length(df: DataFrame, column: str, max_chars: int) -> DataFrame:
    """Rows whose text is at most ``max_chars`` Unicode characters long."""
    return df.where(F.length(column) <= max_chars)


def explode_tokens(df: DataFrame, tokens: Column, name: str = "word", keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of an array expression (a ``flatMap``)."""
    return df.select(*keep, F.explode(tokens).alias(name))


def explode_columns(df: DataFrame, columns: Sequence[str], name: str = "name") -> DataFrame:
    """One row per listed column of every row, duplicates kept."""
    return df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias(name))
