"""Word counts of a text stream: since its start, per window, and over sliding windows.

Lines are ``(arrived_at, line)`` rows. Each batch counts its own words, per *pane* of arrival time if asked,
and the counts of all batches are merged in a table, so lines may come in any order. Windows are aligned to
the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions.text import space_tokens
from tidewatch.functions.time import floor_timestamp
from tidewatch.sources.merged import MergedTable
from tidewatch.sources.parquet import read_if_written
from tidewatch.sources.sinks import write_batch
from tidewatch.streaming.runner import _trigger

COUNTS = "window_start timestamp, word string, n long"


def count_words(lines: DataFrame, seconds: int | None = None) -> DataFrame:
    """``(window_start, word, n)`` of space-separated words; without ``seconds`` of all lines together."""
    start = floor_timestamp(F.col("arrived_at"), seconds) if seconds else F.lit(None).cast("timestamp")
    words = lines.select(start.alias("window_start"), F.explode(space_tokens(F.col("line"))).alias("word"))
    return words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "word").agg(F.sum("n").alias("n"))


def word_counts(folder: str) -> MergedTable:
    """The counts that ``keep_word_counts`` keeps in ``folder``."""
    return MergedTable(f"{folder}/counts", COUNTS, _add_up)


def keep_word_counts(lines: DataFrame, folder: str, seconds: int | None = None,
                     trigger: str | None = None) -> StreamingQuery:
    """Count the words of a stream, with its checkpoint in ``folder`` as well."""
    counts = word_counts(folder)
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: counts.add(count_words(batch, seconds), batch_id))
    return _trigger(writer.option("checkpointLocation", f"{folder}/checkpoint"), trigger).start()


def sliding_counts(panes: DataFrame, panes_in_window: int, seconds: int) -> DataFrame:
    """Counts over windows of several panes, one starting with each pane of ``seconds``.

    Every pane's count of a word goes to all windows that hold the pane; lines and words are not repeated.
    """
    starts = F.array(*[F.col("window_start") - F.make_dt_interval(secs=F.lit(k * seconds)) for k in range(panes_in_window)])
    return _add_up(panes.select(F.explode(starts).alias("window_start"), "word", "n"))


def _open_windows(folder: str) -> MergedTable:
    """Counts of windows that aren't complete. A row without a word has the time up to which they are."""
    return MergedTable(f"{folder}/open", COUNTS, _add_up)


def _complete_until(counts: DataFrame) -> int | None:
    return counts.where("word IS NULL").agg(F.unix_micros(F.max("window_start"))).first()[0]


def _since(micros: int | None) -> Column:
    """Whether a window starts at a time or later."""
    return F.lit(True) if micros is None else F.unix_micros("window_start") >= micros


def _mark(spark: SparkSession, micros: int) -> DataFrame:
    return spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("window_start"),
                                 F.lit(None).cast("string").alias("word"), F.lit(0).cast("long").alias("n"))


def emit_windows(lines: DataFrame, folder: str, seconds: int, trigger: str | None = None) -> StreamingQuery:
    """Emit the word counts of each window once, when a line has arrived after its end.

    Lines that come later still aren't dropped: what they add is emitted as a correction. Emitted rows are
    read with ``emitted_windows``. The last windows stay open until ``close_windows``.
    """
    waiting = _open_windows(folder)

    def each(batch: DataFrame, batch_id: int) -> None:
        counts = count_words(batch, seconds).persist()
        earlier = waiting.read(batch.sparkSession, batch_id)
        before, newest = _complete_until(earlier), counts.agg(F.unix_micros(F.max("window_start"))).first()[0]
        if newest is not None:
            now = max(newest, before or newest)
            due = earlier.where(F.col("word").isNotNull() & _since(before)).union(counts).where(~_since(now))
            write_batch(_add_up(due).withColumn("closing", F.lit(0)), f"{folder}/emitted", batch_id, by=("closing",))
            waiting.add(counts.where(_since(now)).union(_mark(batch.sparkSession, now)), batch_id, keep=_since(now))
        counts.unpersist()

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoint")
    return _trigger(writer, trigger).start()


def close_windows(spark: SparkSession, folder: str, seconds: int) -> None:
    """Emit the windows that are still open, as the input has ended.

    Call it when no stream runs on ``folder``. If more lines come after all, a stream can go on there, and
    corrects the closed windows.
    """
    waiting = _open_windows(folder)
    last = waiting.last_batch(spark)
    counts = waiting.read(spark)
    left = counts.where(F.col("word").isNotNull() & _since(_complete_until(counts))).persist()
    newest = left.agg(F.unix_micros(F.max("window_start"))).first()[0]
    if newest is not None:
        write_batch(left.withColumn("closing", F.lit(1)), f"{folder}/emitted", last, by=("closing",))
        end = newest + seconds * 1_000_000
        waiting.add(_mark(spark, end), last, keep=_since(end))
    left.unpersist()


def emitted_windows(spark: SparkSession, folder: str) -> DataFrame:
    """``(window_start, word, n, batch_id, closing)``: a row when a window is emitted, and one for each correction."""
    return read_if_written(spark, f"{folder}/emitted", f"{COUNTS}, batch_id long, closing int")


def window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of all emitted windows, with their corrections."""
    return _add_up(emitted_windows(spark, folder))
