"""Sets of whole numbers, such as applied writes or consumed offsets, kept as blocks of bits.

A block tells for 32,768 successive numbers which are in the set, in 4 kB at most, whatever the order in
which they came. Looking numbers up and joining sets are plain joins and groupings by block, so one very
long series is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.time import floor_div

BLOCK = 32_768


def _bit(number: str) -> Column:
    return F.pmod(F.col(number), F.lit(BLOCK))


def number_blocks(rows: DataFrame, number: str, keys: list[str] | None = None) -> DataFrame:
    """The set of ``number`` for each of ``keys``: ``(*keys, block, bits)``."""
    return rows.groupBy(*(keys or []), floor_div(F.col(number), BLOCK).alias("block")).agg(
        F.bitmap_construct_agg(_bit(number)).alias("bits"))


def merge_blocks(blocks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The union of several sets."""
    return blocks.groupBy(*(keys or []), "block").agg(F.bitmap_or_agg("bits").alias("bits"))


def _look_up(rows: DataFrame, number: str, blocks: DataFrame, keys: list[str] | None, found: bool) -> DataFrame:
    byte = F.substring("bits", floor_div(_bit(number), 8).cast("int") + 1, F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.pmod(F.col(number), F.lit(8)).cast("int"))
    return (rows.withColumn("block", floor_div(F.col(number), BLOCK))
            .join(blocks, [*(keys or []), "block"], "inner" if found else "left")
            .where(bit == 1 if found else F.col("bits").isNull() | (bit == 0)).select(*rows.columns))


def in_blocks(rows: DataFrame, number: str, blocks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``rows`` whose ``number`` is in the set of their ``keys``; ``blocks`` has a row for each block."""
    return _look_up(rows, number, blocks, keys, True)


def not_in_blocks(rows: DataFrame, number: str, blocks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``rows`` whose ``number`` isn't in the set of their ``keys``; ``blocks`` has a row for each block."""
    return _look_up(rows, number, blocks, keys, False)
