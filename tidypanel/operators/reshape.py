"""Wide-to-long reshapes. Each is a single ``Expand``/``Generate`` step: no shuffle.

The three reshapes keep different nulls: ``melt_columns`` keeps null values,
``stack_columns`` drops them, and ``stack_compound_headers`` drops a row only when all of its
measures are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidypanel.functions.expressions import strict_number


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def melt_columns(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str],
    name_col: str = "variable",
    value_col: str = "value",
) -> DataFrame:
    """One row per input row and listed column; null values are kept, unlisted columns drop."""
    return df.unpivot(
        [F.col(_q(i)) for i in ids], [F.col(_q(v)) for v in values], name_col, value_col
    )


def stack_columns(
    df: DataFrame, ids: Sequence[str], name_col: str = "variable", value_col: str = "value"
) -> DataFrame:
    """One row per input row and non-key column whose value is not null."""
    values = [c for c in df.columns if c not in set(ids)]
    long = melt_columns(df, ids, values, name_col, value_col)
    return long.where(F.col(value_col).isNotNull())


def split_compound_names(
    names: Sequence[str], sep: str = "__"
) -> list[tuple[str, str, str]]:
    """``(column, period, measure)`` for ``<period><sep><measure>`` names; a name without the
    separator is an error."""
    out = []
    for n in names:
        if sep not in n:
            raise ValueError(f"column {n!r} has no {sep!r} separator")
        period, measure = n.split(sep, 1)
        out.append((n, period, measure))
    return out


def stack_compound_headers(
    df: DataFrame,
    ids: Sequence[str],
    sep: str = "__",
    period_col: str = "Year",
    measures: Sequence[str] | None = None,
    measure_aliases: Sequence[str] | None = None,
    value_type: str = "double",
) -> DataFrame:
    """Split ``<period><sep><measure>`` columns: periods become rows, measures stay columns.

    ``measures`` fixes the output measure columns (default: as found, in first-seen order); an
    absent (period, measure) pair is a typed null. A row whose measures are all null drops.
    """
    parts = split_compound_names([c for c in df.columns if c not in set(ids)], sep)
    periods: list[str] = []
    found: dict[tuple[str, str], str] = {}
    for col, period, measure in parts:
        if period not in periods:
            periods.append(period)
        found[(period, measure)] = col
    if measures is None:
        measures = list(dict.fromkeys(m for _, _, m in parts))
    aliases = list(measures) if measure_aliases is None else list(measure_aliases)
    structs = [
        F.struct(
            F.lit(p).alias(period_col),
            *[
                (F.col(_q(found[(p, m)])) if (p, m) in found else F.lit(None))
                .cast(value_type)
                .alias(a)
                for m, a in zip(measures, aliases)
            ],
        )
        for p in periods
    ]
    if not structs:
        empty = [F.lit(None).cast("string").alias(period_col)] + [
            F.lit(None).cast(value_type).alias(a) for a in aliases
        ]
        return df.select(*[F.col(_q(i)) for i in ids], *empty).where(F.lit(False))
    out = df.select(*[F.col(_q(i)) for i in ids], F.inline(F.array(*structs)))
    any_value = F.lit(False)
    for a in aliases:
        any_value = any_value | F.col(_q(a)).isNotNull()
    return out.where(any_value)


def stack_compound_records(
    records: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    aliases: Sequence[str] | None = None,
    key_column: str = "Location",
    sep: str = "__",
    period_col: str = "Year",
    value_type: str = "double",
) -> DataFrame:
    """``stack_compound_headers`` for parsed report records whose layout is data: each row
    carries its file's ``header`` and its ``cells``.

    Periods are read from each row's own header, so files with different period sets or column
    orders reshape correctly in the same pass; the work stays inside the row (no shuffle). Every
    header name except ``key_column`` must contain ``sep``; a measure absent from a file gives
    null, and a (row, period) whose measures are all null is dropped.
    """
    aliases = list(measures) if aliases is None else list(aliases)
    header = F.col("header")
    names = F.filter(header, lambda h: ~h.eqNullSafe(F.lit(key_column)))
    bad = F.exists(names, lambda h: h.isNull() | ~h.contains(sep))
    checked = F.when(
        ~bad, F.array_distinct(F.transform(names, lambda h: F.substring_index(h, sep, 1)))
    ).otherwise(
        F.raise_error(F.lit(f"report column without '{sep}' separator")).cast("array<string>")
    )

    def value(period, measure: str):
        pos = F.array_position(header, F.concat(period, F.lit(sep + measure))).cast("int")
        return strict_number(F.get(F.col("cells"), pos - 1), value_type, what="report cell")

    structs = F.transform(
        checked,
        lambda p: F.struct(
            p.alias(period_col), *[value(p, m).alias(a) for m, a in zip(measures, aliases)]
        ),
    )
    kept = F.filter(structs, lambda s: _any_not_null([s[a] for a in aliases]))
    return records.select(*[F.col(_q(i)) for i in ids], F.inline(kept))


def _any_not_null(cols):
    out = F.lit(False)
    for c in cols:
        out = out | c.isNotNull()
    return out


def stack_period_records(
    records: DataFrame,
    ids: Sequence[str],
    skip: Sequence[str] = ("Location", "Footnotes"),
    name_col: str = "variable",
    value_col: str = "value",
) -> DataFrame:
    """``stack_columns`` for parsed report records: one row per record and header column not
    in ``skip`` whose cell is not null, as ``(name_col, value_col)`` text."""
    skipped = list(skip)
    pairs = F.transform(
        F.col("header"),
        lambda h, i: F.struct(h.alias(name_col), F.get(F.col("cells"), i).alias(value_col)),
    )
    kept = F.filter(
        pairs, lambda s: ~F.coalesce(s[name_col].isin(skipped), F.lit(False)) & s[value_col].isNotNull()
    )
    return records.select(*[F.col(_q(i)) for i in ids], F.inline(kept))
