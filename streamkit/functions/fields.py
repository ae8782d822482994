"""Schema-driven parsing of delimited text lines.

One function serves every ``a<sep>b<sep>c`` record layout: each field has a
name and a kind, bad values become null, and the caller decides which fields
make a line valid.  Everything is a built-in expression, so a parse stays in
generated code and works on static and streaming input alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamkit.functions.time import epoch_millis_to_timestamp

_SIGNED_DIGITS = r"^[+-]?\d+\z"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def strict_int(text: Column) -> Column:
    """A 32-bit integer written as an optional sign and digits, else null."""
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("int"))


def strict_long(text: Column) -> Column:
    """A 64-bit integer written as an optional sign and digits, else null."""
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("long"))


@dataclass(frozen=True)
class FieldSpec:
    """One positional field.

    ``kind`` is one of ``string``, ``int``, ``long``, ``double``, ``date`` and
    ``epoch_millis``.  ``pattern`` is the date pattern for ``date`` fields
    (``None`` means ISO ``yyyy-MM-dd`` written with four, two and two digits).
    """

    name: str
    kind: str = "string"
    pattern: str | None = None


def _typed(raw: Column, spec: FieldSpec) -> Column:
    if spec.kind == "string":
        return raw
    if spec.kind == "int":
        return strict_int(raw)
    if spec.kind == "long":
        return strict_long(raw)
    if spec.kind == "double":
        number = F.regexp_replace(raw, r"^\s+|\s+$", "")
        return F.when(number.rlike(_NUMBER), number.try_cast("double"))
    if spec.kind == "date":
        if spec.pattern is None:
            return F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(raw, "yyyy-MM-dd"))
        return F.try_to_date(raw, spec.pattern)
    if spec.kind == "epoch_millis":
        return epoch_millis_to_timestamp(strict_long(raw))
    raise ValueError(f"unknown field kind {spec.kind!r}")


def parse_fields(line: Column, sep: str, specs: list[FieldSpec]) -> list[Column]:
    """Split ``line`` on the literal ``sep`` and type each field by its spec.

    Missing fields are null and fields after the last spec are ignored.  The
    result is one aliased column per spec plus ``_fields``, the field count,
    for validity rules.
    """
    parts = F.split(line, _regex_literal(sep), -1)
    cols = [_typed(F.get(parts, i), spec).alias(spec.name) for i, spec in enumerate(specs)]
    return cols + [F.size(parts).alias("_fields")]


def _regex_literal(sep: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\/" else c for c in sep)
