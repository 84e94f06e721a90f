"""Text helpers: Unicode white-space stripping and name matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property), plus the four ASCII separators
# 0x1C-0x1F that Python's str.strip() also removes.
WHITE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, ideographic spaces, ...)."""
    return F.btrim(col, F.lit(WHITE_CHARS))


def is_blank(col: Column) -> Column:
    """True when a string holds only white space (or nothing)."""
    return F.length(strip_unicode(col)) == 0


def is_json_object(text: str) -> Column:
    """True when a text column holds one whole JSON object and nothing after it."""
    whole = F.from_json(F.concat(F.lit("["), F.col(text), F.lit("]")), "array<string>")
    return F.coalesce((F.size(whole) == 1) & F.json_object_keys(text).isNotNull(), F.lit(False))


#: All that stands before the next number of a JSON text, with whole strings in it, and the number.
_TO_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?+[0-9][0-9.eE+-]*+)'


def quoted_numbers(text: Column) -> Column:
    """JSON text with every number turned into a string, which keeps it as it was written."""
    return F.regexp_replace(text, _TO_NUMBER, '$1"$2"')


def remove_spaces(col: Column) -> Column:
    """Remove every ASCII space (only U+0020; tabs and other spaces stay)."""
    return F.replace(col, F.lit(" "), F.lit(""))


def like_contains(name: Column, text: Column) -> Column:
    """Case-insensitive ``name LIKE '%text%'`` where % and _ in text stay wildcards.

    The text is not escaped, as the service never escaped it; a backslash is an
    ordinary character, so it is doubled before reaching LIKE.
    """
    pattern = F.concat(F.lit("%"), F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    return F.like(F.lower(name), F.lower(pattern))
