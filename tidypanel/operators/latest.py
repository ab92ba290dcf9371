"""Latest-record selection and per-group top-k, written to survive skewed keys.

``latest_by_key`` is one aggregate of ``max(struct(order..., payload...))``: partial
aggregation keeps one candidate per key and task before the shuffle, so a key that is fetched
many times (or a state that holds a tenth of all records) never gathers its raw rows in one
place. Duplicated rows collapse for free. Spark sorts the rows of a task for that. Where nearly
every row has a key of its own, this sorts whole files for nothing, so such rows can be dealt to
their tasks first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] | None = None,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (later columns break ties).

    ``deal_by`` names columns of the key for tables with few rows per key: rows that are equal in
    them go to the same task before anything is sorted, so a task sorts its share of the shuffle,
    not all it has read.

    Output columns: the keys, then ``order`` and ``payload`` columns.
    """
    if payload is None:
        payload = [c for c in df.columns if c not in set(keys) | set(order)]
    best = F.max(F.struct(*[F.col(c) for c in list(order) + list(payload)])).alias("_best")
    dealt = df.repartition(*deal_by) if deal_by else df
    out = dealt.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in out.columns if k != "_best"], "_best.*")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_on: str | None = None,
    salts: int = 16,
) -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``, numbered 1..k.

    With ``salt_on``, each group is first cut into ``salts`` slices by a hash of that column and
    the top ``k`` of every slice is kept; the final ranking then sorts at most ``k * salts``
    rows per group. A group holding a third of all rows is thus ranked by many tasks instead
    of one, and the result is exact because the overall top ``k`` is within the slices' top
    ``k``.
    """
    candidates = df
    if salt_on is not None and salts > 1:
        salt = F.pmod(F.xxhash64(F.col(salt_on)), F.lit(salts))
        candidates = (
            df.withColumn("_salt", salt)
            .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
            .where(F.col("_r") <= k)
            .drop("_salt", "_r")
        )
    w = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
