"""Field expressions for account records: mail provider and id-number fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_LENGTH = 18


def email_provider(email: Column) -> Column:
    """The text after the first ``@`` up to the next ``.`` (all of it without a dot); case kept.
    Null when there is no ``@``: ``a@vip.qq.com`` gives ``vip``."""
    at = F.instr(email, "@")
    after = F.substring(email, at + 1, F.lit(2_147_483_647))
    return F.when(at > 0, F.substring_index(after, ".", 1))


def is_valid_id(idcard: Column) -> Column:
    """Valid ids have exactly 18 characters; no checksum test."""
    return F.char_length(idcard) == ID_LENGTH


def birth_year(idcard: Column) -> Column:
    """Characters 7-10 as an integer, null unless all four are ASCII digits."""
    digits = F.substring(idcard, 7, 4)
    return F.when(digits.rlike("^[0-9]{4}$"), digits.cast("int"))


def age_in(idcard: Column, as_of_year: int) -> Column:
    """Age as the as-of year minus the birth year; month and day are ignored."""
    return (F.lit(as_of_year) - birth_year(idcard)).cast("int")


def gender_of(idcard: Column) -> Column:
    """``male`` for an odd 17th digit, ``female`` for an even one, null when it is not a digit."""
    digit = F.substring(idcard, 17, 1)
    is_digit = digit.rlike("^[0-9]$")
    return (F.when(is_digit & (digit.cast("int") % 2 == 1), F.lit("male"))
            .when(is_digit, F.lit("female")))


def prefix(text: Column, n: int) -> Column:
    """The first ``n`` characters (fewer when the text is shorter)."""
    return F.substring(text, 1, n)
