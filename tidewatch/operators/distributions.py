"""Counts, labelled distributions and shares of a total.

All of these aggregate first (partial aggregation runs before the shuffle, so a hot label costs one
row per task) and only then touch the small per-label result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.shares import pct_half_up


def count_by(df: DataFrame, *keys: str | Column, name: str = "n") -> DataFrame:
    """Rows per key; null is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def total_rows(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar subquery, usable in another DataFrame's expressions."""
    return df.select(F.count(F.lit(1))).scalar()


def keep_or_other(col: Column, keep: list[str], other: str = "other") -> Column:
    """Listed values stay; every other value, null included, becomes ``other``."""
    return F.when(col.isin(*keep), col).otherwise(F.lit(other))


def label_frame(spark: SparkSession, labels: list[str], name: str) -> DataFrame:
    """The fixed list of report labels with their display order."""
    return spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)],
                                 f"{name} string, _ord int")


def labelled_counts(df: DataFrame, label: Column, labels: list[str], name: str) -> DataFrame:
    """One row per listed label with ``n`` its rows, zero for labels that do not occur.

    Rows whose label is not listed are not counted.
    """
    spark = df.sparkSession
    counts = df.select(label.alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("n"))
    wanted = label_frame(spark, labels, name)
    return (wanted.join(counts, name, "left")
            .select(name, F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def with_share(counts: DataFrame, denominator: Column, n: str = "n", name: str = "pct"
               ) -> DataFrame:
    """Adds ``pct = 100 n / denominator``, rounded half up to two decimals."""
    return counts.withColumn(name, pct_half_up(F.col(n), denominator))


def bucket_label(value: Column, edges: list[tuple[int, int, str]], rest: str) -> Column:
    """The label of the closed range ``[lo, hi]`` holding ``value``; ``rest`` otherwise."""
    expr = None
    for lo, hi, lab in edges:
        cond = value.between(lo, hi)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr.otherwise(F.lit(rest))


def top_n_with_other(counts: DataFrame, key: str, n: int, total: Column,
                     other: str = "other") -> DataFrame:
    """The ``n`` largest groups by count (ties by key ascending) ranked 1..n, then one ``other``
    row ranked n+1 holding every remaining row (``total`` minus the top counts).

    The top ``n`` is a distributed top-k (``TakeOrderedAndProject``), so no task sees more than
    ``n`` rows per partition.
    """
    order = [F.col("n").desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    rest = ranked.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("top_sum")).select(
        F.lit(n + 1).cast("int").alias("rank"), F.lit(other).alias(key),
        (total - F.col("top_sum")).cast("long").alias("n"))
    return ranked.select("rank", key, F.col("n").cast("long").alias("n")).unionByName(rest)
