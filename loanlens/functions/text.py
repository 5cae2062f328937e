"""Tokenisers for policy text, as JVM-side Column expressions.

- Terms (keyword search): maximal runs of Unicode letters and digits,
  lower-cased by simple (one-to-one) Unicode case mapping; everything else
  separates.
- Words (passages): maximal runs of characters that are not white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode letters and numbers.
TERM_PATTERN = r"[\p{L}\p{N}]+"

# White space as Unicode defines it for str.split: ASCII controls \t \n \v \f
# \r, the separators \x1c-\x1f, space, NEL, no-break space, ogham space, the
# en/em spaces U+2000-U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and the ideographic space.
WHITESPACE_CLASS = (r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}"
                    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
WORD_PATTERN = "[^" + WHITESPACE_CLASS + "]+"

# Characters whose full lower-case mapping differs from the simple one:
# capital sigma (final form) and capital I with dot above (two characters).
_SIMPLE_CASE_FROM = "Σİ"
_SIMPLE_CASE_TO = "σi"


def simple_lower(c: Column) -> Column:
    """Lower-case with simple case mapping (one character to one character)."""
    return F.lower(F.translate(c, _SIMPLE_CASE_FROM, _SIMPLE_CASE_TO))


def terms(c: Column) -> Column:
    """Array of search terms of a text column, in order, repeats kept."""
    return F.regexp_extract_all(simple_lower(F.coalesce(c, F.lit(""))),
                                F.lit(TERM_PATTERN), 0)


def words(c: Column) -> Column:
    """Array of white-space separated words of a text column, in order."""
    return F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(WORD_PATTERN), 0)
