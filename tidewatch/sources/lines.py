"""Text lines and delimited records.

Delimited records are split with column expressions rather than a CSV reader: fields are
positional, unquoted and untrimmed, an empty field stays an empty string, and lines with too few
fields are set aside with a reason instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Ends lines that may themselves hold line breaks: a record separator and a line feed.
RECORD_END = "\x1e\n"


def read_lines(spark: SparkSession, path: str, end: str | None = None) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``).

    A line ends with ``end``, or else with a carriage return, a line feed, or both.
    """
    return spark.read.text(path, lineSep=end)


def write_lines(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists", end: str | None = None) -> None:
    """Write the columns of each row as one text line joined by ``sep``; nulls become empty."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    df.select(F.concat_ws(sep, *cols).alias("value")).write.mode(mode).text(path, lineSep=end)


def split_fields(df: DataFrame, line_col: str, sep: str, names: list[str], keep: list[str],
                 min_fields: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Cut ``line_col`` at every literal ``sep`` into positional fields.

    Lines with fewer than ``min_fields`` pieces (default: all names) are rejected; pieces past the
    named ones are ignored. Returns ``(rows, rejects)``; rows carry ``keep`` plus the named
    fields, rejects carry ``keep``, the line and a ``reason``.
    """
    need = min_fields or len(names)
    pieces = F.split(F.col(line_col), re.escape(sep), -1)
    count = F.size(pieces)
    rows = (df.where(count >= need)
            .select(*keep, *[F.get(pieces, i).alias(n) for i, n in enumerate(names)]))
    reason: Column = (F.when(F.col(line_col) == "", F.lit("blank line"))
                      .otherwise(F.format_string("%d of %d fields", count, F.lit(need))))
    rejects = df.where(count < need).select(*keep, F.col(line_col).alias("line"),
                                             reason.alias("reason"))
    return rows, rejects


PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def plain_decimal(text: Column) -> Column:
    """Text holding a plain decimal number (optional sign, digits, optional point) as a double;
    anything else (``N/A``, ``￥30``, exponents, padding) gives null."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.cast("double"))
