"""Near-duplicate documents by an exact Jaccard join of word shingles.

Put the shingles of two similar sets in any common order, and the sets share one among their
first few. That holds for every order, so a pair is worth comparing only if it shares a prefix
shingle under each of several orders. The first order puts the most frequent shingles last, which keeps
most documents from meeting at all; the others are checked for the pairs that do meet.

Only components of linked documents are asked for, so a group of near copies need not be
expanded into pairs. For each shingle a few leaders are drawn among its holders, and each document
is first compared with the leaders that it shares most prefix shingles with. After that, only
pairs whose documents are still in different components are compared, all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidypanel.llm.graph import components
from tidypanel.llm.repeats import pair_names
from tidypanel.llm.shingles import shingle_sets
from tidypanel.llm.tables import stored

#: Shingles that the first order puts last at most, the most frequent ones, by powers of two.
FREQUENT = 200_000
#: A shingle is counted where this many documents of one batch hold it.
NOTABLE = 3
#: Leaders with which each document is compared first.
LEADERS = 6
#: Further orders under which a pair must share a prefix shingle.
ORDERS = 2


def prefix_length(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's ``n`` shingles must include one that a similar set shares."""
    return n - -(-percent * n // 100) + 1


def _counted(size: int):
    """Set size of each document and the first equal document of its part (``same_as``);
    and how many documents of the batch hold each notable shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            notable = []
            for first, last, row, name in shingle_sets(batch.column(1), size):
                n = np.bincount(row, minlength=last - first)
                same = _first_equal(row, name, ids[first:last], n)
                yield _rows(id=ids[first:last], n=n, same_as=same)
                notable.append(name)
            name, count = np.unique(np.concatenate(notable), return_counts=True) if notable else (np.empty(0, np.uint64), np.empty(0, int))
            often = count >= NOTABLE
            yield _rows(shingle=name[often].view(np.int64), n=count[often])

    return run


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    names = ["id", "n", "same_as", "shingle"]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[c].astype(np.int64)) if c in columns else pa.nulls(n, pa.int64()) for c in names], names
    )


def _first_equal(row: np.ndarray, name: np.ndarray, ids: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The smallest id among the rows with the same set (its own for empty sets)."""
    sums = np.zeros((2, len(ids)), np.uint64)
    begins = np.flatnonzero(np.append(True, row[1:] != row[:-1])[: len(row)])
    if len(begins):
        for i in (0, 1):
            sums[i, row[begins]] = np.add.reduceat(pair_names(name, np.full(len(name), i + 1, np.uint64)), begins)
    order = np.lexsort((ids, n, sums[1], sums[0]))
    key = np.stack([sums[0][order], sums[1][order], n[order].astype(np.uint64)])
    new = np.append(True, (key[:, 1:] != key[:, :-1]).any(0))[: len(order)]
    same = np.empty(len(ids), np.int64)
    same[order] = ids[order][new][np.cumsum(new) - 1]
    return np.where(n > 0, same, ids)


def _prefixes(size: int, percent: int, frequent: np.ndarray, level: np.ndarray):
    """Prefix shingles of the first order, by the ``level`` of frequent ones: ``key``, ``id``, set
    size ``n``, ``place`` in the order, and ``shared`` if
    another document of the part has it too. Then only one of them keeps the shingle as key, so
    that no key gathers many rows; ``shingle`` has it always."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids = np.asarray(batch.column(0))
            for first, last, row, name in shingle_sets(batch.column(1), size):
                ids = all_ids[first:last]
                n = np.bincount(row, minlength=last - first)
                single = _first_equal(row, name, ids, n) == ids
                late = np.zeros(len(name), np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, name), len(frequent) - 1)
                    late = np.where(frequent[at] == name, level[at], 0)
                order = np.argsort(64 * row + late, kind="stable")  # names are sorted already
                row, name = row[order], name[order]
                place = np.arange(len(row)) - (np.cumsum(n) - n)[row]
                taken = (place < prefix_length(n, percent)[row]) & single[row]
                row, name, place = row[taken], name[taken], place[taken]
                order = np.argsort(name, kind="stable")
                row, name, place = row[order], name[order], place[order]
                new = np.append(True, name[1:] != name[:-1])[: len(name)]
                shared = np.bincount(np.cumsum(new) - 1)[np.cumsum(new) - 1] > 1 if len(name) else new
                key = np.where(new, name, pair_names(name, ids[row].astype(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(name.view(np.int64)), pa.array(ids[row]), pa.array(n[row].astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(shared)],
                    ["key", "shingle", "id", "n", "place", "shared"],
                )

    return run


def _other_orders(size: int, percent: int):
    """Prefix shingles of each text under the further orders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list] = [[] for _ in range(ORDERS)]
            for first, last, row, name in shingle_sets(batch.column(1), size):
                n = np.bincount(row, minlength=last - first)
                for i in range(ORDERS):
                    mixed = pair_names(name, np.full(len(name), 101 + i, np.uint64))
                    order = np.lexsort((mixed, row))
                    place = np.arange(len(row)) - (np.cumsum(n) - n)[row]
                    taken = order[place < prefix_length(n, percent)[row]]
                    count = np.bincount(row[taken], minlength=last - first)
                    found[i].extend(np.split(name[taken].view(np.int64), np.cumsum(count)[:-1]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(f, pa.list_(pa.int64())) for f in found)],
                ["id", "text", *(f"order_{i}" for i in range(ORDERS))],
            )

    return run


def _compared(size: int, percent: int):
    """The pairs whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 512):
                part = batch.slice(begin, 512)
                sets = []
                for column in (part.column(2), part.column(3)):
                    found = [(row + first, name) for first, _, row, name in shingle_sets(column, size)]
                    sets.append([np.concatenate(x) for x in zip(*found)])
                row = np.concatenate([sets[0][0], sets[1][0]])
                name = np.concatenate([sets[0][1], sets[1][1]])
                order = np.lexsort((name, row))
                row, name = row[order], name[order]
                common = row[1:][(row[1:] == row[:-1]) & (name[1:] == name[:-1])]
                both = np.bincount(common, minlength=len(part))
                union = np.bincount(row, minlength=len(part)) - both
                similar = pa.array((100 * both >= percent * union) & (union > 0))
                yield pa.RecordBatch.from_arrays([part.column(0).filter(similar), part.column(1).filter(similar)], ["a", "b"])

    return run


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per id: ``doc_id``, ``n_shingles`` (distinct shingles of ``size`` words) and
    ``component_id`` (the smallest id that links lead to, itself included).

    Two documents link if they have at least ``percent`` of their joint shingles in common. A
    text with fewer words than ``size`` counts as one shingle; null texts and texts without
    words have none and link with nothing. Rows without an id are left out. Ids should be
    unique; of rows that repeat one, any stands for it. Other columns are not read, and an empty
    table gives an empty result.
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).where("id is not null")
    counted = stored(
        texts.mapInArrow(_counted(size), "id long, n long, same_as long, shingle long"), "shingle-counts"
    )
    often = (
        counted.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle").limit(FREQUENT)
        .select("shingle", F.ceil(F.log2("n")).cast("long").alias("level")).toArrow()
    )
    frequent = np.asarray(often["shingle"].combine_chunks()).view(np.uint64)
    order = np.argsort(frequent)
    frequent, level = frequent[order], np.asarray(often["level"].combine_chunks())[order]

    shingles = texts.mapInArrow(
        _prefixes(size, percent, frequent, level), "key long, shingle long, id long, n int, place int, shared boolean"
    )
    same = Window.partitionBy("key")
    meeting = stored(
        shingles.select("shingle", "id", "n", "place", ((F.count("*").over(same) > 1) | F.col("shared")).alias("meets"))
        .where("meets").drop("meets"),
        "shared-shingles",
    )
    order_columns = [f"order_{i}" for i in range(ORDERS)]

    def similar(pairs: DataFrame) -> DataFrame:
        """The pairs that pass the further orders and then the exact comparison."""
        pairs = stored(pairs, "candidate-pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        candidates = stored(
            texts.join(wanted.hint("shuffle_hash"), "id")
            .select("id", "text")
            .mapInArrow(_other_orders(size, percent), "id long, text string, " + ", ".join(f"{c} array<long>" for c in order_columns)),
            "candidate-texts",
        )
        left = candidates.select(F.col("id").alias("a"), *[F.col(c).alias(f"a_{c}") for c in order_columns])
        right = candidates.select(F.col("id").alias("b"), *[F.col(c).alias(f"b_{c}") for c in order_columns])
        joined = pairs.join(left, "a").join(right, "b")
        for c in order_columns:
            joined = joined.where(F.arrays_overlap(f"a_{c}", f"b_{c}"))
        return (
            joined.select("a", "b")
            .join(candidates.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(candidates.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(_compared(size, percent), "a long, b long")
        )

    # Shingles beyond the prefix of the set whose prefix ends first are at most as many as the
    # greater of the two minimum overlaps less one; the rest of the overlap is in both prefixes.
    lengths_fit = f"100 * least(n, other_n) >= {percent} * greatest(n, other_n)"
    enough = (
        f"common > ceil({percent} * (n + other_n) / {100 + percent}) - ceil({percent} * greatest(n, other_n) / 100)"
    )
    # Nothing before the first common shingle is shared, so it leaves room for the least overlap
    # in both sets. Every similar pair has such a shingle, and it is in both prefixes.
    overlap = f"ceil({percent} * (n + other_n) / {100 + percent})"
    first_common = f"place <= n - {overlap} and other_place <= other_n - {overlap}"
    # One leader is the first holder, often the text that others were copied from. The other
    # draws are the same for all shingles too, so near copies find the same leaders.
    draws = [F.min(F.struct((F.xxhash64("id", F.lit(i)) if i else F.col("id")).alias("draw"), "id", "n")) for i in range(LEADERS)]
    holders = meeting.groupBy("shingle").agg(F.array(*draws).alias("leaders"), F.count("*").alias("held"))
    firsts = (
        meeting.join(holders, "shingle")
        .select("id", "n", F.posexplode(F.when(F.col("held") > 2, F.col("leaders")).otherwise(F.slice("leaders", 1, 1))).alias("draw", "leader"))
        .select("id", "n", "draw", F.col("leader.id").alias("other"), F.col("leader.n").alias("other_n"))
        .where(f"other <> id and {lengths_fit}")
        .groupBy("id", "draw", "other", "n", "other_n").agg(F.count("*").alias("common"))
        .where(enough)
        .groupBy("id", "draw").agg(F.max_by("other", F.struct("common", -F.col("other"))).alias("other"))
        .select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b"))
        .distinct()
    )
    equal = counted.where("same_as <> id").select(F.col("id").alias("a"), F.col("same_as").alias("b"))
    links = stored(similar(firsts).union(equal), "first-links")

    component = components(links)
    placed = stored(
        meeting.join(component, "id", "left").withColumn("component", F.coalesce("component_id", "id")).drop("component_id"),
        "placed-shingles",
    )
    split = placed.groupBy("shingle").agg((F.min("component") < F.max("component")).alias("split")).where("split")
    apart = placed.join(split, "shingle").select("shingle", "id", "n", "place", "component")
    others = apart.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "place", "component")])
    rest = (
        apart.join(others, "shingle")
        .where(f"id > other_id and component <> other_component and {lengths_fit} and {first_common}")
        .select(F.col("id").alias("a"), F.col("other_id").alias("b"))
        .distinct()
    )
    joined = components(links.union(similar(rest)))
    return (
        counted.where("id is not null").groupBy("id").agg(F.max("n").alias("n_shingles"))
        .join(joined, "id", "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    )
