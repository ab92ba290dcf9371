"""The previous row of each row in a time order, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_time(
    df: DataFrame,
    group: Sequence[str],
    ts: str,
    tie: str,
    out: str,
    bucket: str = "hour",
) -> DataFrame:
    """Add ``out``: the ``tie`` value of the previous row of the same group in
    ``(ts, tie)`` order (null for the first row).

    A plain ``lag`` over ``partitionBy(group)`` sorts each group in one task, so a group
    holding a third of all rows becomes one task. Here rows are ordered within (group, time
    bucket) slices, and each slice's first row takes the last row of the nearest earlier
    slice, found from one summary row per slice (their number is bounded by the calendar,
    not by the data).
    """
    b = F.date_trunc(bucket, F.col(ts)).alias("_bucket")
    rows = df.withColumn("_bucket", b)
    within = Window.partitionBy(*group, "_bucket").orderBy(ts, tie)
    rows = rows.withColumn("_prev", F.lag(tie).over(within))
    slices = rows.groupBy(*group, "_bucket").agg(F.max(F.struct(ts, tie)).alias("_last"))
    across = Window.partitionBy(*group).orderBy("_bucket")
    slices = slices.select(
        *group, "_bucket", F.lag(F.col(f"_last.{tie}")).over(across).alias("_slice_prev")
    )
    joined = rows.join(slices, [*group, "_bucket"], "left")
    return joined.withColumn(out, F.coalesce("_prev", "_slice_prev")).drop(
        "_bucket", "_prev", "_slice_prev"
    )
