"""Column expressions used across the package.

Every function takes and returns a ``pyspark.sql.Column`` and compiles to
built-in Spark expressions, so it runs inside whole-stage code generation.
"""

from fillwise.functions.text import (
    blank_to_null,
    empty_to_null,
    keyword_flag,
    normalize_sku,
    strip_edges,
)
from fillwise.functions.numbers import strict_long
from fillwise.functions.dates import (
    date_format_label,
    is_iso_date,
    is_us_date,
    normalize_date,
    parse_iso_date,
    parse_us_date,
    strict_iso_date,
)
from fillwise.functions.flags import parse_flag
from fillwise.functions.metrics import cap_ratio, default_value, safe_ratio, surrogate_key

__all__ = [
    "blank_to_null",
    "empty_to_null",
    "keyword_flag",
    "normalize_sku",
    "strip_edges",
    "strict_long",
    "date_format_label",
    "is_iso_date",
    "is_us_date",
    "normalize_date",
    "parse_iso_date",
    "parse_us_date",
    "strict_iso_date",
    "parse_flag",
    "cap_ratio",
    "default_value",
    "safe_ratio",
    "surrogate_key",
]
