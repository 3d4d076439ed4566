"""Tokenising expressions for text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, CR, LF, form feed and vertical tab (written as \x0B, because Java's
# \v also matches Unicode line separators).
ASCII_SPACE = r"[ \t\r\n\f\x0B]"

# Word separators for counting words on a line: a comma with any ASCII whitespace around it, or
# else a run of ASCII whitespace.
WORD_SEPARATOR = f"{ASCII_SPACE}*,{ASCII_SPACE}*|{ASCII_SPACE}+"


def space_tokens(line: Column) -> Column:
    """The line cut at every single space (U+0020). Adjacent, leading and trailing spaces give
    empty tokens, and an empty line gives one empty token."""
    return F.split(line, " ", -1)


def word_pieces(line: Column) -> Column:
    """Number of pieces the line is cut into by ``WORD_SEPARATOR``; empty pieces count."""
    return F.size(F.split(line, WORD_SEPARATOR, -1))


def char_length(text: Column) -> Column:
    """Length in Unicode code points, with no trimming."""
    return F.char_length(text)
