"""Running figures of a message feed: messages per device and sums of values.

One stream keeps all of them, and audits the offsets that it consumes. Each batch counts only its own
messages, and nothing of a message but its offset and what was counted is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.operators.readings import message_fields
from tidewatch.sources.merged import MergedTable
from tidewatch.streaming.feed import MessageLog, follow


def _exact_sum(column: str) -> Column:
    """Whole parts and remainders are summed apart, so the sum of many values keeps its last digits."""
    return F.sum(F.rint(column)) + F.sum(F.col(column) - F.rint(column))


def device_counts(folder: str) -> MergedTable:
    """Messages per device."""
    return MergedTable(f"{folder}/devices", "oid string, n long",
                       lambda rows: rows.groupBy("oid").agg(F.sum("n").alias("n")))


def value_sums(folder: str) -> MergedTable:
    """Sum and number of all values, in one row."""
    return MergedTable(f"{folder}/values", "total double, n long", lambda rows: rows.agg(
        _exact_sum("total").alias("total"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")))


def keep_totals(feed: DataFrame, folder: str, trigger: str | None = None) -> StreamingQuery:
    """Keep the figures of a feed stream in ``folder``. A batch that runs again replaces its own results."""
    log, devices, values = MessageLog(folder), device_counts(folder), value_sums(folder)

    def each(batch: DataFrame, batch_id: int) -> None:
        new = message_fields(log.new(batch, batch_id)).select("oid", "value").persist()
        devices.add(new.where("oid IS NOT NULL").groupBy("oid").agg(F.count("*").alias("n")), batch_id)
        values.add(new.where("value IS NOT NULL").agg(_exact_sum("value").alias("total"), F.count("*").alias("n")), batch_id)
        new.unpersist()

    return follow(feed, folder, each, trigger)
