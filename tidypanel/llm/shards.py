"""Byte-balanced sharding by histogram sort.

Rows are ordered by a key; shard boundaries are keys that split the total size evenly. The
boundaries are found by counting: every round sums the exact bytes of the rows in each of a
few hundred key ranges, keeps only the ranges in which a boundary still has to lie, and
divides those again, until the bytes below every boundary meet the tolerance. Then each row
knows its shard, and the rows move once.

The key is (hash of the content, hash of the row's id). Equal contents are neighbours in that
order and share a shard unless a boundary has to fall among them, so a group of copies that
holds a third of the corpus is still divided evenly.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges into which one round divides each range that holds a boundary.
PROBES = 512
#: Groups in which the rows of one shard are numbered.
NUMBERING_GROUPS = 64
_TOP = (1 << 62) - 1


def order_hash(*columns: Column) -> Column:
    """A hash of the columns between 0 and 2^62 - 1; null counts as a value of its own."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 2)


def _histogram(rows: DataFrame, key: str, ranges: list[tuple[int, int]]) -> list[list]:
    """Exact sizes of the rows in ``PROBES`` parts of each (low, high) range, in key order.

    A part is (weight, least key, greatest key, whether all its rows are alike).
    """
    number = F.lit(None).cast("int")
    part = F.lit(None).cast("long")
    for i, (low, high) in enumerate(ranges):
        inside = F.col(key).between(low, high)
        width = (high - low) // PROBES + 1
        number = F.when(inside, i).otherwise(number)
        part = F.when(inside, F.expr(f"({key} - {low}L) div {width}L")).otherwise(part)
    counted = (
        rows.select(number.alias("number"), part.alias("part"), "content", "row", "weight")
        .where(F.col("number").isNotNull())
        .groupBy("number", "part")
        .agg(
            F.sum("weight").alias("weight"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            ((F.min("content") == F.max("content")) & (F.min("row") == F.max("row"))).alias("alike"),
        )
        .collect()  # at most PROBES rows for each boundary
    )
    found: list[list] = [[] for _ in ranges]
    for row in sorted(counted, key=lambda r: (r.number, r.part)):
        found[row.number].append((row.weight, row.low, row.high, row.alike))
    return found


def _search(
    rows: DataFrame, key: str, targets: dict[int, int], slack: float
) -> tuple[dict[int, int], dict[int, tuple[int, int]]]:
    """For each target weight, the first key above a boundary with that weight below it.

    The first result has the boundaries within ``slack``, or next to the one row that lies
    across the target. The second has, for the others, the key that many different rows share
    there and the weight below it.
    """
    open_ranges = {i: (0, _TOP, 0) for i in targets}
    settled: dict[int, int] = {}
    shared: dict[int, tuple[int, int]] = {}
    while open_ranges:
        ranges = sorted({(low, high) for low, high, _ in open_ranges.values()})
        parts = _histogram(rows, key, ranges)
        for i, (low, high, below) in list(open_ranges.items()):
            found = parts[ranges.index((low, high))]
            ends = list(accumulate((part[0] for part in found), initial=below))[1:]
            at = min(bisect_left(ends, targets[i]), len(found) - 1)
            weight, first, last, alike = found[at]
            start = ends[at] - weight
            under, over = targets[i] - start, ends[at] - targets[i]
            del open_ranges[i]
            if alike or min(under, over) <= slack:
                settled[i] = first if under <= over else last + 1
            elif first == last:
                shared[i] = (first, start)
            else:
                open_ranges[i] = (first, last, start)
    return settled, shared


def boundaries(rows: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The ``shards`` - 1 smallest (content, row) keys of the shards after the first.

    ``rows`` has the columns ``content``, ``row`` (both from ``order_hash``) and ``weight``.
    """
    total = rows.agg(F.sum("weight")).first()[0] or 0
    if not total:
        return [(_TOP, _TOP)] * (shards - 1)
    targets = {i: total * i // shards for i in range(1, shards)}
    slack = tolerance * total / shards
    settled, shared = _search(rows, "content", targets, slack)
    found = {i: (key, 0) for i, key in settled.items()}
    for content in sorted({key for key, _ in shared.values()}):  # copies across a boundary
        inner = {i: targets[i] - start for i, (key, start) in shared.items() if key == content}
        settled, _ = _search(rows.where(F.col("content") == content), "row", inner, slack)
        found |= {i: (content, key) for i, key in settled.items()}
    return sorted(found.values())


def shard_by_bytes(
    rows: DataFrame,
    weight: str,
    content: str,
    row_id: str,
    shards: int = 24,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's number in its shard, from 0).

    The summed ``weight`` of every shard is within ``tolerance`` of the mean (or one row, if
    rows are larger than that). Nulls in ``content`` or ``row_id`` are values like any other;
    a null weight counts as 0. Rows with equal content and equal id stay together. An empty
    table gives an empty result. Columns of ``rows`` named ``shard`` or ``slot`` are replaced.
    """
    keyed = rows.select(
        F.struct(*[rows[c] for c in rows.columns if c not in ("shard", "slot")]).alias("kept"),
        F.coalesce(rows[weight].cast("long"), F.lit(0)).alias("weight"),
        order_hash(rows[content]).alias("content"),
        order_hash(rows[row_id]).alias("row"),
    )
    above = [
        (F.col("content") > c) | ((F.col("content") == c) & (F.col("row") >= r))
        for c, r in boundaries(keyed.select("content", "row", "weight"), shards, tolerance)
    ]
    placed = keyed.select(
        "kept",
        "content",
        "row",
        sum((x.cast("int") for x in above), F.lit(0)).alias("shard"),
        F.pmod(F.xxhash64("row", "content"), F.lit(NUMBERING_GROUPS)).cast("int").alias("part"),
    )
    # shards x NUMBERING_GROUPS rows at most: where each group's numbers begin.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        placed.groupBy("shard", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    )
    within = Window.partitionBy("shard", "part").orderBy("content", "row")
    return (
        placed.join(F.broadcast(begins), ["shard", "part"])
        .withColumn("slot", F.col("begin") + F.row_number().over(within) - 1)
        .select("kept.*", "shard", "slot")
    )
