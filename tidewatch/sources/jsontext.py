"""Tables from columns of JSON text, with a declared schema and a rejects side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.json import (json_double, json_integer, json_number, json_string, json_text, json_whole,
                                      with_json_fields)

# How each declared field is read from the JSON object.
READERS = {
    "string": json_string,      # JSON strings only
    "bigint": json_integer,     # JSON integer literals only
    "integer": json_whole,      # JSON integer literals of any size, as doubles
    "double": json_number,      # any JSON number
    "text": json_text,          # any scalar, as text
    "lenient_double": json_double,  # numbers and numeric strings
}


def json_table(df: DataFrame, json_col: str, schema: dict[str, str], keep: list[str]
               ) -> tuple[DataFrame, DataFrame]:
    """Parse ``json_col`` as one JSON object per row and read the fields of ``schema``
    (field name to a ``READERS`` kind). Returns ``(rows, rejects)``: rows that are not a JSON
    object go to the rejects with their text."""
    parsed = with_json_fields(df.select(*keep, F.col(json_col).alias("_json")), "_json", schema)
    is_object = F.col("_obj").isNotNull()
    rows = parsed.where(is_object).select(
        *keep, *[READERS[kind](F.col("_obj")[name]).alias(name) for name, kind in schema.items()])
    rejects = parsed.where(~is_object).select(
        *keep, F.col("_json").alias("json"), F.lit("not a JSON object").alias("reason"))
    return rows, rejects
