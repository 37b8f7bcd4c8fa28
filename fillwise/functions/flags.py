"""Three-valued boolean parsing of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillwise.functions.text import strip_edges

# Spellings read as true and as false, compared after stripping and lower-casing.
TRUE_WORDS = ("true", "1", "yes")
FALSE_WORDS = ("false", "0", "no")


def parse_flag(c: Column | str) -> Column:
    """True for true/1/yes, false for false/0/no (any case, padded or not), else NULL."""
    v = F.lower(strip_edges(c))
    return F.when(v.isin(*TRUE_WORDS), F.lit(True)).when(v.isin(*FALSE_WORDS), F.lit(False))
