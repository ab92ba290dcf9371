"""Projections: keep, drop, rename and add columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidypanel.functions.expressions import split_part


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*[F.col(_quoted(c)) for c in columns])


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove columns; naming a column the table does not have is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping, all at once (so a swap works); unknown names are ignored."""
    return df.select(*[F.col(_quoted(c)).alias(mapping.get(c, c)) for c in df.columns])


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace every column name by position; a wrong count is an error."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def add_constant(df: DataFrame, name: str, value: object) -> DataFrame:
    """Add a literal column."""
    return df.withColumn(name, F.lit(value))


def split_to_columns(
    df: DataFrame, column: str, sep: str, names: Sequence[str]
) -> DataFrame:
    """Split a text column on a literal separator into named columns (null where a value has
    fewer parts)."""
    return df.withColumns({n: split_part(F.col(_quoted(column)), sep, i) for i, n in enumerate(names)})
