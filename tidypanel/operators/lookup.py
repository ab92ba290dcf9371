"""Lookups: distinct key pairs and inner joins onto small tables.

Lookups here come from one report edition (at most one row per body record) or from a
distinct set of (name, code) pairs. The join leaves the strategy to the planner: adaptive query
execution broadcasts a side whose measured size is under ``autoBroadcastJoinThreshold`` and
falls back to a sort-merge join otherwise, so nothing is broadcast on an unchecked size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_lookup(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns`` (null combinations included once); a partial and a
    final hash aggregate."""
    return df.select(*columns).distinct()


def join_on_key(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner equi-join on a shared key; one key column remains, unmatched rows vanish."""
    return df.join(lookup, key, "inner")


def join_on_named_keys(
    df: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str,
    keep_right_key: bool = True,
) -> DataFrame:
    """Inner equi-join on differently named keys, keeping or dropping the right key."""
    joined = df.join(lookup, df[left_on] == lookup[right_on], "inner")
    return joined if keep_right_key else joined.drop(lookup[right_on])
