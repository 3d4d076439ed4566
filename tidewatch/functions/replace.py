"""Replace several literal substrings in one left-to-right pass."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quote normalisation applied to message text before it was stored: a Python-2 unicode prefix
# u' and a bare apostrophe both become a double quote.
QUOTE_FIXES = {"u'": '"', "'": '"'}


def _java_literal(text: str) -> str:
    return "".join(ch if (ch.isalnum() or not ch.isascii()) else "\\" + ch for ch in text)


def replace_many(text: Column, mapping: dict[str, str]) -> Column:
    """Each key found scanning left to right is replaced; at one position the longest key wins and
    replaced text is never rescanned.

    The text is split on an alternation of the keys (longest first) and the matches are extracted
    with the same pattern, so pieces and matches interleave; each match is looked up in the map.
    """
    if not mapping:
        return text
    keys = sorted(mapping, key=lambda k: (-len(k), k))
    pattern = "|".join(_java_literal(k) for k in keys)
    pieces = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), 1)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    swapped = F.transform(found, lambda m: F.element_at(lookup, m))
    joined = F.zip_with(pieces, swapped, lambda p, r: F.concat(p, F.coalesce(r, F.lit(""))))
    return F.when(text.isNotNull(), F.array_join(joined, ""))
