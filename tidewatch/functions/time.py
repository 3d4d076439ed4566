"""Event-time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400

# A device clock reading: hours 00-23, minutes and seconds 00-59, then a six-digit fraction.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]:[0-9]{6}\z"


def floor_div(col: Column, n: int) -> Column:
    """Exact floor division of an integer column by a positive constant."""
    return ((col - F.pmod(col, F.lit(n))) / F.lit(n)).cast("long")


def is_clock_text(text: Column) -> Column:
    return F.coalesce(text.rlike(CLOCK_PATTERN), F.lit(False))


def clock_micros(text: Column) -> Column:
    """Microseconds since midnight of ``HH:MM:SS:ffffff`` text (assumed valid)."""
    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).cast("long")

    return ((part(1, 2) * 3600 + part(4, 2) * 60 + part(7, 2)) * MICROS_PER_SECOND
            + part(10, 6))


def nearest_day_micros(clock: Column, anchor_ts: Column) -> Column:
    """Epoch microseconds of a time of day placed on the UTC date nearest to ``anchor_ts``.

    The candidates are the anchor's own date and the days before and after; a tie between two
    dates takes the earlier one. A reading stamped before midnight and landed after it keeps the
    earlier date.
    """
    anchor = F.unix_micros(anchor_ts)
    into_day = F.pmod(anchor, F.lit(MICROS_PER_DAY))
    diff = clock - into_day
    half = MICROS_PER_DAY // 2
    shift = (F.when(diff >= half, F.lit(-MICROS_PER_DAY))
             .when(diff < -half, F.lit(MICROS_PER_DAY))
             .otherwise(F.lit(0)))
    return anchor - into_day + clock + shift


def epoch_seconds(micros: Column) -> Column:
    """Whole epoch seconds, rounded down."""
    return floor_div(micros, MICROS_PER_SECOND)


def utc_date_text(seconds: Column) -> Column:
    """``YYYY-MM-DD`` of epoch seconds in UTC."""
    return F.date_from_unix_date(floor_div(seconds.cast("long"), SECONDS_PER_DAY)).cast("string")


def utc_datetime_text(seconds: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` of whole epoch seconds in UTC."""
    secs = seconds.cast("long")
    of_day = F.pmod(secs, F.lit(SECONDS_PER_DAY))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(utc_date_text(secs), F.lit(" "), two((of_day / 3600).cast("long")), F.lit(":"),
                    two(((of_day % 3600) / 60).cast("long")), F.lit(":"), two(of_day % 60))


def floor_timestamp(ts: Column, seconds: int) -> Column:
    """``ts`` floored to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(ts)
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
