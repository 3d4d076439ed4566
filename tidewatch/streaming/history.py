"""The scored history kept up to date from a stream of writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewatch.sources.history import HistoryStore
from tidewatch.streaming.runner import _trigger


def follow_log(log: DataFrame, store: HistoryStore, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Apply a stream of writes ``(write_seq, member, score)`` to ``store``, batch by batch.

    A batch that runs again changes nothing, as the store knows its writes.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch.sparkSession, batch)

    writer = log.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
