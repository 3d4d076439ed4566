"""Text-feed jobs: tokens, word counts, words per line and windowed counts of a line stream.

The stream jobs keep their counts and their checkpoint in a lasting folder: a call reads only lines that
earlier ones haven't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import char_length, space_tokens, word_pieces
from tidewatch.session import stage_table
from tidewatch.sources.lines import write_lines
from tidewatch.sources.tables import read_table, stream_table, table_files
from tidewatch.streaming.runner import read_new_files
from tidewatch.streaming.words import (close_windows, count_words, emit_windows, keep_word_counts, sliding_counts,
                                       window_counts, word_counts)

LINES_SCHEMA = "line_id bigint, arrived_at timestamp, line string"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def _line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "text_lines", LINES_SCHEMA)


def save_word_counts(lines: DataFrame, path: str) -> DataFrame:
    """Occurrences of every word of ``lines``, the most frequent first, then by word.

    They are written to ``path`` as well, as text with one word and count per line.
    """
    counts = stage_table(count_words(lines).select("word", "n"), "word_count")
    counts = counts.orderBy(F.col("n").desc(), F.col("word").asc())
    write_lines(counts, path)
    return counts


def token_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated token with its 0-based position."""
    lines = _lines(spark, tables_dir)
    return lines.select("line_id", F.posexplode(space_tokens(F.col("line"))).alias("pos", "token")
                        ).select("line_id", F.col("pos").cast("int"), "token")


def words_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).select("line_id", word_pieces(F.col("line")).alias("words"))


def most_words_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).agg(F.max(word_pieces(F.col("line"))).alias("max_words"))


def line_char_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).select("line_id", char_length(F.col("line")).alias("n_chars"))


def _follow(spark: SparkSession, tables_dir: str, job: str, start, live: bool = False) -> str:
    """The folder of a job on the line stream, up to date with all its files."""
    return read_new_files(spark, job, table_files(tables_dir, "text_lines"),
                          lambda folder: start(_line_stream(spark, tables_dir), folder), live)


def tumbling_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 5-second window of arrival time, each emitted when the window is complete."""
    folder = _follow(spark, tables_dir, "tumbling_word_count", lambda lines, folder: emit_windows(lines, folder, 5))
    close_windows(spark, folder, 5)
    return window_counts(spark, folder)


def sliding_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the last 6 seconds every 3 seconds, from counts per 3 seconds."""
    folder = _follow(spark, tables_dir, "sliding_word_count", lambda lines, folder: keep_word_counts(lines, folder, 3))
    return sliding_counts(word_counts(folder).read(spark), 2, 3)


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts since the start of the line stream, updated every 3 seconds."""
    folder = _follow(spark, tables_dir, "running_word_count",
                     lambda lines, folder: keep_word_counts(lines, folder, trigger="3 seconds"), live=True)
    return word_counts(folder).read(spark).select("word", "n")


_TOKENS_CTE = """
WITH tok AS (
  SELECT line_id, arrived_at, unnest(string_split(line, ' ')) AS word FROM text_lines)
"""

WORD_COUNT_SQL = _TOKENS_CTE + "SELECT word, CAST(count(*) AS BIGINT) AS n FROM tok GROUP BY word"

TOKEN_ROWS_SQL = """
SELECT line_id, CAST(generate_subscripts(string_split(line, ' '), 1) - 1 AS INTEGER) AS pos,
       unnest(string_split(line, ' ')) AS token
FROM text_lines"""

_PIECES = ("len(regexp_split_to_array(line, '[ \\t\\r\\n\\f\\x0B]*,[ \\t\\r\\n\\f\\x0B]*"
           "|[ \\t\\r\\n\\f\\x0B]+'))")

WORDS_PER_LINE_SQL = f"SELECT line_id, CAST({_PIECES} AS INTEGER) AS words FROM text_lines"

MOST_WORDS_PER_LINE_SQL = f"SELECT CAST(max({_PIECES}) AS INTEGER) AS max_words FROM text_lines"

LINE_CHAR_LENGTHS_SQL = "SELECT line_id, CAST(length(line) AS INTEGER) AS n_chars FROM text_lines"

TUMBLING_WORD_COUNT_SQL = _TOKENS_CTE + """
SELECT make_timestamp((epoch_us(arrived_at) // 5000000) * 5000000) AS window_start, word,
       CAST(count(*) AS BIGINT) AS n
FROM tok GROUP BY ALL"""

SLIDING_WORD_COUNT_SQL = _TOKENS_CTE + """
SELECT make_timestamp(ws * 1000000) AS window_start, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT word, unnest([s, s - 3]) AS ws
      FROM (SELECT word, (epoch_us(arrived_at) // 3000000) * 3 AS s FROM tok))
GROUP BY ALL"""

RUNNING_WORD_COUNT_SQL = WORD_COUNT_SQL
