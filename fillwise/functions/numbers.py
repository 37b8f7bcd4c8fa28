"""Integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillwise.functions.text import _col, strip_edges

# A plain integer: optional sign and ASCII digits, nothing else.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def strict_long(c: Column | str, strip: bool = True) -> Column:
    """Parse text as a signed 64-bit integer, or NULL.

    Accepts an optional ``+``/``-`` and ASCII digits (leading zeros allowed),
    after removing surrounding white space when ``strip`` is set. Decimals,
    exponents, digit separators, hexadecimal, non-ASCII digits and values
    outside the 64-bit range all give NULL.
    """
    text = strip_edges(c) if strip else _col(c)
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("long"))
