"""Typed access to JSON text.

A text is read once, and only the fields that are asked for are kept, each as a VARIANT: that keeps its
JSON type, so a quoted number stays a string and an integer stays distinct from a decimal. The readers
give a field only when its JSON type is the one asked for, and null otherwise, all inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of text"


def with_json_fields(df: DataFrame, text: str, fields: Iterable[str], to: str = "_obj") -> DataFrame:
    """``df`` with column ``to``, a struct of ``fields`` of the JSON object in column ``text``.

    It is null unless the text is exactly one well-formed JSON object. Absent fields are null. Of a
    repeated key the last counts.

    The parser stops after the first value, so the text is read as the first of two elements of an array:
    more text is an error or another element, and text that closes the array hides the last one.
    """
    names = ", ".join(f"`{name}`: variant" for name in [*fields, _END])
    parsed = F.from_json(F.concat(F.lit("["), F.col(text), F.lit(f', {{"{_END}": 0}}]')), f"array<struct<{names}>>", _STRICT)
    df = materialize(df, _parsed=parsed)
    alone = (F.size("_parsed") == 2) & F.col("_parsed")[1][_END].isNotNull()
    return df.withColumn(to, F.when(alone, F.col("_parsed")[0])).drop("_parsed")


def materialize(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds expensive ``columns`` through a one-row generator, so the optimizer neither re-inlines
    them into later expressions nor pushes later filters below them (which would evaluate them
    again inside the filter)."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def json_string(field: Column) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def json_integer(field: Column) -> Column:
    """The field as BIGINT when it is a JSON integer literal, else null (quoted, decimal, null)."""
    return F.when(F.schema_of_variant(field).isin(*INTEGER_TYPES), field.cast("bigint"))


def json_whole(field: Column) -> Column:
    """The field as DOUBLE when it is a JSON integer literal, also one that is too large for BIGINT."""
    kind = F.schema_of_variant(field)
    return F.when(kind.isin(*INTEGER_TYPES) | kind.rlike(r"^DECIMAL\(\d+,0\)"), field.cast("double"))


def json_number(field: Column) -> Column:
    """The field as DOUBLE when it is any JSON number (integer, decimal or exponent form)."""
    kind = F.schema_of_variant(field)
    numeric = kind.isin("DOUBLE", "FLOAT", *INTEGER_TYPES) | kind.startswith("DECIMAL")
    return F.when(numeric, field.cast("double"))


def json_text(field: Column) -> Column:
    """Any scalar field rendered as text, the way ``->>`` reads JSON; null for JSON null."""
    return F.try_variant_get(field, "$", "string")


def json_double(field: Column) -> Column:
    """The field read as a double: numbers, and strings holding a number; else null."""
    return F.try_variant_get(field, "$", "double")
