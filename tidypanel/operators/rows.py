"""Row filters, the total/detail split and union by name.

Comparisons that exclude a value use null-safe equality, so a null key is kept by an
exclusion (as a label comparison in a spreadsheet tool would) instead of being silently
dropped by SQL's three-valued logic.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose column equals ``value``."""
    return df.where(F.col(column) == F.lit(value))


def filter_not_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose column is not ``value``; nulls are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def filter_any_of(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Rows whose column equals one of ``values``."""
    return df.where(F.col(column).isin(list(values)))


def filter_detail_since(
    df: DataFrame, key: str, total_label: str, period: str, start: int
) -> DataFrame:
    """Detail rows (key is not the total label; nulls count as detail) from ``start`` on."""
    return df.where(~F.col(key).eqNullSafe(F.lit(total_label)) & (F.col(period) >= F.lit(start)))


def is_total(column: str, total_label: str = "United States"):
    """True for the total row; false (never null) otherwise."""
    return F.col(column).eqNullSafe(F.lit(total_label))


def split_total_rows(
    df: DataFrame, key: str, total_label: str = "United States"
) -> tuple[DataFrame, DataFrame]:
    """``(total, detail)``: every row lands on exactly one side; null keys are detail."""
    return df.where(is_total(key, total_label)), df.where(~is_total(key, total_label))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping duplicates; absent columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
