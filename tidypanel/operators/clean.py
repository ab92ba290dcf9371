"""Cleaning: strict numeric casts, sentinel rows and missing values.

The sentinel operators test the marker with null-safe equality and rewrite every column in
one ``select``, so each column sees the original marker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidypanel.functions.expressions import strict_number


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def cast_numeric(
    df: DataFrame, types: Mapping[str, str], tokens: Sequence[str] = ("N/A", "")
) -> DataFrame:
    """Cast text columns to numbers; nulls and ``tokens`` give null, other bad text raises."""
    return df.select(
        *[
            strict_number(F.col(_q(c)), types[c], tokens, what=c).alias(c)
            if c in types
            else F.col(_q(c))
            for c in df.columns
        ]
    )


def null_sentinel_rows(df: DataFrame, column: str, token: str, scope: str = "row") -> DataFrame:
    """Where ``column`` is exactly ``token``: with ``scope='row'`` every column of the row
    becomes null (names and codes included); with ``scope='cell'`` only that cell does."""
    hit = F.col(_q(column)).eqNullSafe(F.lit(token))
    dtypes = dict(df.dtypes)
    out = []
    for c in df.columns:
        if scope == "row" or c == column:
            out.append(F.when(hit, F.lit(None).cast(dtypes[c])).otherwise(F.col(_q(c))).alias(c))
        else:
            out.append(F.col(_q(c)))
    return df.select(*out)


def zero_sentinel_rows(df: DataFrame, column: str, token: str, scope: str = "row") -> DataFrame:
    """Where ``column`` is exactly ``token``: with ``scope='row'`` every column of the row
    becomes 0 (text columns ``'0'``), which makes the row match no key later; with
    ``scope='cell'`` only that cell becomes 0."""
    hit = F.col(_q(column)).eqNullSafe(F.lit(token))
    dtypes = dict(df.dtypes)
    out = []
    for c in df.columns:
        if scope == "row" or c == column:
            out.append(F.when(hit, F.lit(0).cast(dtypes[c])).otherwise(F.col(_q(c))).alias(c))
        else:
            out.append(F.col(_q(c)))
    return df.select(*out)


def fill_missing(df: DataFrame, value: object = 0, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls with ``value`` in every listed column, text columns included (as text)."""
    dtypes = dict(df.dtypes)
    targets = set(df.columns if columns is None else columns)
    return df.select(
        *[
            F.coalesce(F.col(_q(c)), F.lit(value).cast(dtypes[c])).alias(c)
            if c in targets
            else F.col(_q(c))
            for c in df.columns
        ]
    )
