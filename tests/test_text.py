"""Text-feed jobs against their DuckDB statements, plus invented tokenising edge cases."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from conftest import duck, same_rows, spark_rows
from tidewatch.functions.text import space_tokens, word_pieces
from tidewatch.plans import text as T
from tidewatch.streaming.runner import run_to_end
from tidewatch.streaming.words import close_windows, emit_windows, emitted_windows, window_counts

CASES = [
    (T.token_rows, T.TOKEN_ROWS_SQL),
    (T.words_per_line, T.WORDS_PER_LINE_SQL),
    (T.most_words_per_line, T.MOST_WORDS_PER_LINE_SQL),
    (T.line_char_lengths, T.LINE_CHAR_LENGTHS_SQL),
    (T.tumbling_word_count, T.TUMBLING_WORD_COUNT_SQL),
    (T.sliding_word_count, T.SLIDING_WORD_COUNT_SQL),
    (T.running_word_count, T.RUNNING_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    same_rows(spark_rows(job(spark, tables)), duck(tables, sql))


def test_saved_word_counts(spark, small_dir, tmp_path):
    got = T.save_word_counts(T._lines(spark, small_dir), str(tmp_path / "counts")).collect()
    same_rows([tuple(r) for r in got], duck(small_dir, T.WORD_COUNT_SQL))
    keys = [(-r.n, r.word.encode("utf-8")) for r in got]
    assert keys == sorted(keys)
    saved = "".join(p.read_text() for p in sorted((tmp_path / "counts").glob("part-*")))
    assert saved == "".join(f"{r.word}\t{r.n}\n" for r in got)


def _window_rows(spark, folder):
    return [(int(r.window_start.timestamp()), r.word, r.n, r.closing) for r in emitted_windows(spark, folder).collect()]


def test_windows_are_emitted_once_and_late_lines_correct_them(spark):
    # Invented lines, each file a batch; the last batch of the first run comes late.
    source, folder = tempfile.mkdtemp(prefix="lines-"), tempfile.mkdtemp(prefix="windows-")
    line = lambda second, text: (second, datetime.fromtimestamp(second, timezone.utc), text)

    def run(*files):
        for rows in files:
            spark.createDataFrame([line(*r) for r in rows], T.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(T.LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        run_to_end(emit_windows(stream, folder, 5))

    run([(1, "a b"), (4, "a")], [(4, "a"), (6, "c")], [(12, "d"), (7, "c")])
    assert sorted(_window_rows(spark, folder)) == [(0, "a", 3, 0), (0, "b", 1, 0), (5, "c", 2, 0)]  # 10 is open
    run([(2, "a")])
    assert sorted(_window_rows(spark, folder))[:2] == [(0, "a", 1, 0), (0, "a", 3, 0)]
    for _ in range(2):  # closing again changes nothing
        close_windows(spark, folder, 5)
        assert [r for r in _window_rows(spark, folder) if r[3]] == [(10, "d", 1, 1)]
    run([(13, "d"), (21, "e")])
    close_windows(spark, folder, 5)
    counts = sorted((int(r.window_start.timestamp()), r.word, r.n) for r in window_counts(spark, folder).collect())
    assert counts == [(0, "a", 4), (0, "b", 1), (5, "c", 2), (10, "d", 2), (20, "e", 1)]


@pytest.mark.parametrize("line,tokens,pieces", [
    ("", [""], 1),
    (" a  b ", ["", "a", "", "b", ""], 4),
    ("a\tb,c", ["a\tb,c"], 3),
    ("a , , b", ["a", ",", ",", "b"], 3),
    ("汉字 word", ["汉字", "word"], 2),
    ("x　y", ["x　y"], 1),
])
def test_tokenising(spark, line, tokens, pieces):
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(space_tokens(F.col("line")).alias("t"),
                    word_pieces(F.col("line")).alias("p")).head()
    assert row.t == tokens and row.p == pieces
