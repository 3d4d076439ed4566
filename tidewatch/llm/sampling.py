"""Bounded samples of labelled rows, to fit a classifier on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import stage_table


def sample_by_label(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each ``label``, or all if there are fewer.

    A row is chosen by a hash of its ``doc_id``, so the sample doesn't depend on partitions. Labels
    are few; their counts pass the driver.
    """
    counts = rows.groupBy(label).count().where(F.col(label).isNotNull()).collect()
    steps = 1 << 20
    chance = F.lit(0)
    for row in counts:
        chance = F.when(F.col(label) == row[label], int(steps * min(1.0, most / row["count"]))).otherwise(chance)
    return rows.where(F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(steps)) < chance)


def collect_texts(rows: DataFrame, most_chars: int) -> pd.DataFrame:
    """A sample's rows on the driver: as many as have ``most_chars`` characters of ``text`` in all.

    Texts of any length can be among them. Which ones are left out, if it comes to that, and the order of
    the rest depend on a hash of ``doc_id`` and text only.
    """
    order = F.xxhash64("doc_id", "text")
    rows = stage_table(rows.where("text IS NOT NULL").withColumn("nth", order), "sample")
    sizes = rows.select("nth", F.length("text").alias("n")).toPandas().sort_values("nth")
    fitting = sizes[sizes["n"].cumsum() <= most_chars]
    last = int(fitting["nth"].max()) if len(fitting) else -2**63
    return rows.where(F.col("nth") <= last).toPandas().sort_values("nth", ignore_index=True)
