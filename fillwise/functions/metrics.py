"""Ratios and hashed keys for the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillwise.functions.text import _col

# Text that stands in for NULL inside a hashed row id, so that NULL and the
# empty string hash differently; the value matches the widely used dbt_utils
# surrogate-key convention, keeping ids comparable with existing marts.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def safe_ratio(num: Column | str, den: Column | str, on_zero: Column | float | None = None) -> Column:
    """``num / den`` as double; ``on_zero`` when the divisor is 0, NULL when either is NULL."""
    num, den = _col(num), _col(den)
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    zero = on_zero if isinstance(on_zero, Column) else F.lit(on_zero).cast("double")
    return F.when(den == 0, zero).otherwise(ratio)


def default_value(c: Column | str, value) -> Column:
    """``c``, or ``value`` where it is NULL (region UNKNOWN, quantity 0)."""
    return F.coalesce(_col(c), F.lit(value))


def cap_ratio(c: Column | str, limit: float = 1.0) -> Column:
    """Cap a ratio at ``limit``; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.least(c, F.lit(limit)))


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the values as text, joined by ``-``, NULLs spelled out."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
