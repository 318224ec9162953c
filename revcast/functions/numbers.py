"""Landed measure text to nullable 32-bit floats.

Empty or missing text is NULL.  Anything else, stripped of surrounding white
space, must be a plain decimal number (optional sign, digits with an optional
point, optional exponent) or nan / inf / infinity in any case.  Spark's own
cast is more lenient (it takes ``1.5f``, ``1d`` and turns ``1e50`` into
infinity), so a pattern guards it and finite text that overflows is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
SPECIAL_TEXT = r"(?i)^[+-]?(nan|inf|infinity)$"


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def measure_value(text: Column) -> Column:
    """The float value of measure text, NULL when empty or not a number."""
    s = _stripped(text)
    ok_shape = s.rlike(DECIMAL_TEXT) | s.rlike(SPECIAL_TEXT)
    value = F.when(ok_shape, s.try_cast("float"))
    finite_or_special = s.rlike(SPECIAL_TEXT) | ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(text.isNotNull() & (text != "") & ok_shape & finite_or_special, value)


def measure_ok(text: Column) -> Column:
    """True when the text may be loaded: empty, NULL or a valid number."""
    return text.isNull() | (text == "") | measure_value(text).isNotNull()
