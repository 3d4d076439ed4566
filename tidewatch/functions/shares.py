"""Exact percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_half_up(n: Column, denominator: Column, decimals: int = 2) -> Column:
    """``100 * n / denominator`` rounded half up to ``decimals`` places, computed in integers.

    Rounding the exact fraction avoids binary floating-point ties (0.125 rounds to 0.13). Null
    when the denominator is 0 or null.
    """
    scale = 10 ** decimals
    num = n.cast("decimal(38,0)") * F.lit(100 * scale * 2) + denominator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)") * F.lit(2)
    units = F.call_function("div", num, den)  # "/" would round the quotient first
    return F.when(denominator > 0, units.cast("double") / F.lit(float(scale)))
