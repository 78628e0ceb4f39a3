"""Text normalisation used by the cleaning rules.

Two comparison styles occur in the rules:

* *folded* equality ignores case and trailing spaces, the way a
  case-insensitive database collation compares ``'Delayed '`` and
  ``'DELAYED'``.  It is ``upper(rtrim(x))``.
* *upper-trimmed* values ``upper(trim(x))`` drop spaces at both ends before a
  label lookup.

Spark's ``trim``/``rtrim`` remove the space character only, which is what
both styles need.  ``strip_whitespace`` removes any Unicode whitespace,
carriage returns, tabs and no-break spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters within ASCII.
ASCII_WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "
# Every whitespace character: tab, LF, VT, FF, CR, the four information
# separators, space, NEL, no-break space, and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Control and other non-printable code points (Unicode category C).
_NON_PRINTABLE = r"\p{C}"
# Letters without accents, and spaces.
_PLAIN = r"^[A-Za-z ]*\z"
# Split point after every character that is neither a letter nor a mark on one, such as an accent of its own.
_AFTER_NON_LETTER = r"(?<=[^\p{L}\p{M}])"


def strip_whitespace(c: Column) -> Column:
    """Remove surrounding whitespace of any kind (spaces, tabs, CR, LF, NBSP).

    A character-set trim, so no regular expression runs per value.  ASCII
    whitespace is trimmed first; only a value that still holds non-ASCII
    characters takes the (slower) full Unicode trim."""
    ascii_trimmed = F.btrim(c, F.lit(ASCII_WHITESPACE))
    return F.when(F.octet_length(ascii_trimmed) == F.length(ascii_trimmed), ascii_trimmed).otherwise(
        F.btrim(ascii_trimmed, F.lit(WHITESPACE))
    )


def trim_spaces(c: Column) -> Column:
    """Remove surrounding space characters only."""
    return F.trim(c)


def upper_trim(c: Column) -> Column:
    """``upper(trim(x))``: the key a label lookup compares against."""
    return F.upper(F.trim(c))


def fold(c: Column) -> Column:
    """``upper(rtrim(x))``: equal values ignore case and trailing spaces."""
    return F.upper(F.rtrim(c))


def folded_equals(c: Column, value: str) -> Column:
    """True when ``c`` equals ``value`` ignoring case and trailing spaces."""
    return fold(c) == F.lit(value.rstrip(" ").upper())


def is_blank(c: Column) -> Column:
    """NULL or only spaces."""
    return c.isNull() | (F.trim(c) == "")


def null_if_empty(c: Column) -> Column:
    """A zero-length value becomes NULL."""
    return F.when(c != "", c)


def _capital(letter: Column) -> Column:
    """Upper case of one letter; a letter without a single capital, such as ß, stays."""
    return F.when(F.char_length(F.upper(letter)) > 1, letter).otherwise(F.upper(letter))


def proper_case(c: Column) -> Column:
    """Drop non-printable characters, strip whitespace, and capitalise each letter
    that starts the value or follows a non-letter; lower-case the rest.

    ``off-peak`` gives ``Off-Peak`` and ``FIRST CLASS`` gives ``First Class``.
    Letters include non-ASCII ones, and a combining mark belongs to its letter
    (the lower case of ``İ`` has one).  The value is split after every non-letter,
    and each piece (letters followed by at most one non-letter) is capitalised.
    Values of plain letters and spaces, which are most, need only ``initcap``.
    """
    cleaned = strip_whitespace(F.regexp_replace(c, _NON_PRINTABLE, ""))
    pieces = F.split(cleaned, _AFTER_NON_LETTER)
    capitalised = F.transform(
        pieces, lambda p: F.concat(_capital(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(c.rlike(_PLAIN), F.trim(F.initcap(c))).when(c.isNotNull(), F.array_join(capitalised, ""))
