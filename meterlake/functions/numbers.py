"""Numeric text checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading value: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = "^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?\\z"
# An integer field: optional sign and digits only (no blanks, no fraction).
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"


def decimal_or_null(s: Column) -> Column:
    """The value of a decimal text as a double, or null when the text is not
    a plain decimal number (``1,5``, ``n/a``, ``NaN`` and `` 7`` are not)."""
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def int_or_sentinel(s: Column, sentinel: int | None = -1) -> Column:
    """An integer field: the value when the text is an optional sign and
    digits within int range (``+7`` and ``007`` give 7), else ``sentinel``
    (empty, ``7.0``, `` 7`` and ``2147483648`` all fall back)."""
    parsed = F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))
    if sentinel is None:
        return parsed
    return F.coalesce(parsed, F.lit(sentinel))
