"""Text functions behind catalog matching.

A play names its song only by title, artist name and length, so plays are matched to the
catalog on one text key built from those three values. Everything here is a built-in Spark
expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(value: Column | str) -> Column:
    """Decimal text of a double: the shortest digits that read back as the same value,
    with at least one digit after the point (``200.0``, ``511.16363``, ``10000000.0``).

    Spark's own cast already gives the shortest digits, but switches to scientific notation
    below 1e-3 and from 1e7 on (``1.0E7``); those are rewritten here as plain decimals.
    NULL stays NULL.
    """
    text = _col(value).cast("string")
    sign = F.when(F.startswith(text, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    unsigned = F.regexp_replace(text, "^-", "")
    mantissa = F.split_part(unsigned, F.lit("E"), F.lit(1))
    exponent = F.split_part(unsigned, F.lit("E"), F.lit(2)).cast("int")
    # The mantissa is d.ddd (1.0 for a power of ten); its significant digits, without the
    # point and without trailing zeros, are placed so that `point` digits come before it.
    digits = F.regexp_replace(F.regexp_replace(mantissa, "\\.", ""), "(?<=.)0+$", "")
    n_digits = F.length(digits)
    point = exponent + F.lit(1)
    large = F.when(
        n_digits <= point,
        F.concat(digits, F.repeat(F.lit("0"), point - n_digits), F.lit(".0")),
    ).otherwise(F.concat(F.left(digits, point), F.lit("."), F.right(digits, n_digits - point)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - F.lit(1)), digits)
    plain = F.concat(sign, F.when(exponent >= 0, large).otherwise(small))
    return F.when(F.contains(text, F.lit("E")), plain).otherwise(text)


def match_key(*parts: Column | str) -> Column:
    """Join the parts as text with no separator; NULL when any part is NULL.

    Double parts must already be text (see :func:`double_text`). With no separator,
    ('ab', 'c') and ('a', 'bc') give the same key, exactly as the catalog match defines it.
    """
    return F.concat(*[_col(p) for p in parts])


def is_blank(value: Column | str) -> Column:
    """True for NULL and for text that is empty or only white space."""
    c = _col(value)
    return c.isNull() | ~c.rlike("\\S")
