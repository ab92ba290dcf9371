"""Scalar column expressions.

Everything here returns a ``Column`` made of built-in Spark expressions, so a plan that uses
them keeps a single whole-stage-codegen span and never ships rows to Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent, with
# nothing around it (``\z`` is the very end; ``$`` would also match before a final newline).
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column, tokens: Sequence[str] = ("N/A", "")) -> Column:
    """The cell, or null when it is one of ``tokens`` (by default ``N/A`` and the empty string)."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def is_decimal_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number (see ``DECIMAL_PATTERN``)."""
    return _col(c).rlike(DECIMAL_PATTERN)


def strict_number(
    c: str | Column,
    data_type: str = "double",
    tokens: Sequence[str] = ("N/A", ""),
    what: str = "value",
) -> Column:
    """Cast text to a number the way a strict parser does.

    Null and the ``tokens`` give null; any other text that is no plain decimal number of the
    type raises an error when the column is evaluated, whatever the session's ANSI setting.
    That includes text that a cast alone would take, such as ``12d``, ``Infinity`` or `` 12 ``.
    """
    c = _col(c)
    parsed = c.try_cast(data_type)
    message = F.concat(F.lit(f"not a number in {what}: '"), c, F.lit("'"))
    return (
        F.when(c.isNull() | c.isin(list(tokens)), F.lit(None).cast(data_type))
        .when(is_decimal_text(c) & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(message).cast(data_type))
    )


def rescale(c: str | Column, divisor: float) -> Column:
    """Divide by a constant (percent to fraction: 100, count to millions: 1,000,000).

    Dividing keeps the exact double a reader expects; multiplying by the reciprocal would not.
    """
    return _col(c).cast("double") / F.lit(float(divisor))


def sum_columns(columns: Iterable[str | Column]) -> Column:
    """Left-to-right sum of several columns; any null makes the sum null."""
    cols = [_col(c) for c in columns]
    return reduce(lambda a, b: a + b, cols)


def string_prefix(c: str | Column, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substring(_col(c), 1, n)


def map_codes(c: str | Column, mapping: Mapping[object, object], default: object) -> Column:
    """Map listed values to codes; everything else, null included, gets ``default``."""
    c = _col(c)
    items = list(mapping.items())
    if not items:
        return F.lit(default)
    expr = F.when(c == F.lit(items[0][0]), F.lit(items[0][1]))
    for key, value in items[1:]:
        expr = expr.when(c == F.lit(key), F.lit(value))
    return expr.otherwise(F.lit(default))


def split_part(c: str | Column, sep: str, index: int) -> Column:
    """Field ``index`` (0-based) of the text split on a literal separator; null when absent."""
    return F.get(F.split(_col(c), re.escape(sep)), index)


def period_year(c: str | Column, aliases: Mapping[str, str] | None = None) -> Column:
    """Year of a ``<Month> <Year>`` label as an int, after re-dating the labels in ``aliases``.

    ``December 2009`` is published as the start of 2010, so the default alias maps it to
    ``January 2010`` before the month is discarded.
    """
    c = _col(c)
    aliases = {"December 2009": "January 2010"} if aliases is None else aliases
    label = c
    for old, new in aliases.items():
        label = F.when(c == F.lit(old), F.lit(new)).otherwise(label)
    return strict_number(split_part(label, " ", 1), "int", tokens=(), what="period label")


def bind_by_name(header: str | Column, cells: str | Column, name: str) -> Column:
    """Cell of a record whose header (an array of names) holds ``name``; null if the name is
    absent or the record is shorter. Names compare exactly."""
    header, cells = _col(header), _col(cells)
    return F.get(cells, F.array_position(header, F.lit(name)).cast("int") - F.lit(1))


def plain_decimal(c: str | Column) -> Column:
    """A double as text in plain decimal notation (never ``1.0E-4``) that parses back to the
    same double: the shortest round-trip digits with the decimal point moved by the exponent."""
    c = _col(c)
    s = c.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    negative = mantissa.startswith("-")
    digits = F.regexp_replace(mantissa, r"[-.]", "")
    point = exponent + F.lit(1)
    n = F.length(digits)
    body = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n)))
    )
    plain = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body)
    # Drop the zeros the exponent shift leaves after the last significant fraction digit.
    plain = F.regexp_replace(plain, r"(\.[0-9]*[1-9])0+$", "$1")
    return F.when(s.contains("E"), plain).otherwise(s)
