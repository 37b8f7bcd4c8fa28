"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of cleaned fields: every Unicode white
# space character plus the separators U+001C to U+001F, the same set that
# Python's str.strip() removes.
EDGE_SPACES = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing white space; inner text is untouched.

    Lines have many such fields, and the JVM never compiles a method that grows
    too long, so this is one short expression.
    """
    return F.trim(_col(c), F.lit(EDGE_SPACES))


def blank_to_null(c: Column | str) -> Column:
    """Strip the edges, then turn empty text into NULL."""
    return F.nullif(strip_edges(c), F.lit(""))


def empty_to_null(c: Column | str) -> Column:
    """Turn empty text into NULL, keeping any other text exactly as written."""
    return F.nullif(_col(c), F.lit(""))


def normalize_sku(c: Column | str) -> Column:
    """Canonical product code: hyphens removed, then spaces trimmed, then upper case.

    Only ASCII spaces are trimmed and inner spaces stay, so ``AB 1`` and
    ``AB1`` remain different products.
    """
    return F.upper(F.trim(F.replace(_col(c), F.lit("-"), F.lit(""))))


def keyword_flag(c: Column | str, word: str) -> Column:
    """True when the lower-cased text contains ``word`` anywhere; NULL in, NULL out."""
    return F.lower(_col(c)).contains(word.lower())
