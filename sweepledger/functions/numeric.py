"""Reading numeric setting text as a 64-bit integer.

A setting is read the way ``int(float(text))`` reads it: surrounding
whitespace and underscores between digits are allowed, fractions and
exponents are allowed, and the value is truncated toward zero.  Spark's own
casts differ (a cast to double accepts ``1d`` and hex floats, a cast to long
rejects ``2.5e4`` and clamps ``2^63``), so the text is first checked against
a pattern and the double is range-checked before it becomes a long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as Python's float() strips it (Java regex syntax).
ASCII_SPACE = r"[ \t\n\x0B\f\r]"
_DIGITS = r"[0-9]+(?:_[0-9]+)*"
# Optional sign, digits with optional fraction (or a fraction alone), optional exponent.
NUMERIC_TEXT_PATTERN = (
    rf"^{ASCII_SPACE}*[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})"
    rf"(?:[eE][+-]?{_DIGITS})?{ASCII_SPACE}*$"
)
TWO_POW_63 = 9223372036854775808.0


def numeric_text_double(text: Column) -> Column:
    """The nearest double of well-formed numeric text, else null."""
    cleaned = F.translate(text, " \t\n\x0b\f\r_", "")
    return F.when(text.rlike(NUMERIC_TEXT_PATTERN), cleaned.try_cast("double"))

