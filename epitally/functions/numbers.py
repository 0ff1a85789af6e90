"""Reading integers from text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed only by ASCII digits: no spaces, no decimal point.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# The form of a count cell in the wide CSV files: an optional minus and ASCII digits.
COUNT_DIGITS = r"^-?[0-9]+\z"


def signed_digits(c: Column) -> Column:
    """The 64-bit integer written by ``c``, or null when the text is anything else."""
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("long"))


def lenient_long(c: Column | str) -> tuple[Column, Column]:
    """(value, ok): unreadable text, including null, counts as 0 and ok is false."""
    c = F.col(c) if isinstance(c, str) else c
    v = signed_digits(c)
    return F.coalesce(v, F.lit(0).cast("long")), v.isNotNull()


def java_double_text(x: float | None) -> str | None:
    """Shortest text that reads back to ``x``, laid out as Java prints doubles.

    Plain decimals with at least one fractional digit for 10^-3 <= |x| < 10^7,
    otherwise ``d.dddE<n>`` (1.0E7, 1.0E-4).  The JVM's own conversion is
    not always the shortest on every Java release, so the digits come from
    Python's round-trip representation.
    """
    import math
    from decimal import Decimal

    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None if x is None else "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digits, exponent = Decimal(repr(float(x))).as_tuple()
    while len(digits) > 1 and digits[-1] == 0:
        digits, exponent = digits[:-1], exponent + 1
    text = "".join(map(str, digits))
    sci = len(digits) + exponent - 1
    prefix = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if exponent >= 0:
            return f"{prefix}{text}{'0' * exponent}.0"
        point = len(text) + exponent
        if point > 0:
            return f"{prefix}{text[:point]}.{text[point:]}"
        return f"{prefix}0.{'0' * (-point)}{text}"
    return f"{prefix}{text[0]}.{text[1:] or '0'}E{sci}"


def _java_double_texts(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else java_double_text(float(v)))


def java_double_column(c: Column) -> Column:
    """Column form of ``java_double_text``, vectorised with Arrow batches."""
    return F.pandas_udf(_java_double_texts, "string")(c)
