"""Exact search for the greatest inner products by a Voronoi join.

Maximum inner product becomes nearest neighbour when every data vector gets one more
component that brings all of them to the same length. Queries and data are then assigned to
the nearest of a few pivots. From summaries of these cells (radii, and the distances of the
data nearest to each pivot) follows a distance within which every query of a group must find
its neighbours, and from that the range of pivot distances that data must lie in to matter to
the group. Only such data are sent to the group, where the products are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidypanel.llm.repeats import pair_names
from tidypanel.llm.tables import stored
from tidypanel.llm.vectors import matrix, one_per_id

PIVOTS = 64
#: Queries of one group and data vectors of one task, about.
GROUP_QUERIES = 2048
TASK_VECTORS = 20_000


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (rows**2).sum(1)[:, None] - 2 * rows @ pivots.T + (pivots**2).sum(1)
    return np.sqrt(np.maximum(square, 0))


def _best(vectors: DataFrame, of: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group; Spark limits the groups before it moves rows."""
    number = F.row_number().over(Window.partitionBy(of).orderBy(*order))
    return vectors.withColumn("rank", number).where(F.col("rank") <= k)


def scattered(ids: np.ndarray) -> np.ndarray:
    """A hash of each id, by which rows are dealt evenly even if all ids have a common factor."""
    return pair_names(ids.astype(np.uint64), np.zeros(len(ids), np.uint64))


def top_inner_products(
    vectors: DataFrame,
    is_query: str,
    k: int = 10,
    scale: float = 1024.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each vector for whose ``id`` the SQL condition ``is_query`` holds, the ``k`` others
    with the greatest inner product: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Components are turned into floor(``scale`` * x) first, and scores are exact as long as they
    are below 2^53. Equal scores go to the smaller id. Rows without an id and vectors that are
    null, empty or hold null or non-finite components take no part; repeated ids count once,
    with the least vector; shorter vectors count as filled up with zeros. With fewer than ``k``
    others a query has fewer rows; an empty table gives none. Other columns are not read.
    """
    spark = vectors.sparkSession
    whole = one_per_id(vectors, id_col, vector_col).select(
        "id",
        F.transform("vector", lambda x: F.floor(x * scale).cast("long")).alias("vector"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"),
    )
    whole = stored(whole, "integer-vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    count, width, longest = whole.agg(
        F.count("*"), F.max(F.size("vector")), F.max(squares)
    ).first()
    result = "query_id long, rank int, vec_id long, score long"
    if not count:
        return spark.createDataFrame([], result)
    chosen = whole.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").toArrow()
    pivots = np.c_[matrix(chosen["vector"], width), np.zeros(chosen.num_rows)]
    pivots[:, -1] = np.sqrt(np.maximum(longest - (pivots**2).sum(1), 0))

    def extended(column, as_query: bool) -> np.ndarray:
        rows = matrix(column, width)
        extra = np.zeros(len(rows)) if as_query else np.sqrt(np.maximum(longest - (rows**2).sum(1), 0))
        return np.c_[rows, extra]

    def assign(as_query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                away = _distances(extended(batch.column(1), as_query), pivots)
                cell = away.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cell.astype(np.int32)), pa.array(away[np.arange(len(cell)), cell])],
                    ["id", "cell", "away"],
                )

        return run

    schema = "id long, cell int, away double"
    data = whole.select("id", "vector").mapInArrow(assign(False), schema)
    asking = whole.where("asks").select("id", "vector").mapInArrow(assign(True), schema)

    # Summaries: at most PIVOTS x (k + 1) distances and PIVOTS query cells.
    near = _best(data, "cell", ["away", "id"], k + 1).select("cell", "away").collect()
    cells = asking.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).orderBy("cell").collect()
    if not cells:
        return spark.createDataFrame([], result)
    between = _distances(pivots, pivots)
    ends = np.array([(r.cell, r.away) for r in near])
    groups: list[list] = [[]]  # (cell, radius); neighbouring cells share a group until it is full
    held, parts = 0, {}
    for row in cells:
        if held and held + row.n > GROUP_QUERIES:
            groups.append([])
            held = 0
        split = -(-row.n // GROUP_QUERIES)
        parts[row.cell] = (len(groups) - 1, split)
        groups[-1].append((row.cell, row.radius))
        held += row.n
        groups.extend([groups[-1]] * (split - 1))
    reach = np.empty((len(groups), len(pivots), 2))
    slack = 1e-6 * (1 + np.sqrt(longest))
    for g, members in enumerate(groups):
        low, high = np.full(len(pivots), np.inf), np.zeros(len(pivots))
        for cell, radius in members:
            # k + 1 data vectors, so k others than the query, lie within this distance.
            upper = np.sort(radius + between[cell, ends[:, 0].astype(int)] + ends[:, 1])
            within = upper[k] if len(upper) > k else np.inf
            low = np.minimum(low, between[cell] - radius - within - slack)
            high = np.maximum(high, between[cell] + radius + within + slack)
        reach[g, :, 0], reach[g, :, 1] = low, high
    slices = -(-count // TASK_VECTORS)

    def send(as_query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = np.asarray(batch.column(0))
                away = _distances(extended(batch.column(1), as_query), pivots)
                cell = away.argmin(1)
                if as_query:  # to its group's every slice
                    first = np.array([parts[c][0] + i % parts[c][1] for c, i in zip(cell, scattered(ids).tolist())])
                    row = np.repeat(np.arange(len(ids)), slices)
                    group, part = np.repeat(first, slices), np.tile(np.arange(slices), len(ids))
                else:  # to the groups that it may matter to
                    away = away[np.arange(len(cell)), cell]
                    matters = (away[:, None] >= reach[:, cell, 0].T) & (away[:, None] <= reach[:, cell, 1].T)
                    row, group = np.nonzero(matters)
                    part = (scattered(ids) % np.uint64(slices))[row]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(group.astype(np.int32)),
                        pa.array(part.astype(np.int32)),
                        pa.array(np.full(len(row), as_query)),
                        batch.column(0).take(pa.array(row)),
                        batch.column(1).take(pa.array(row)),
                    ],
                    ["group", "part", "asks", "id", "vector"],
                )

        return run

    def solve(table: pa.Table) -> pa.Table:
        asks = np.asarray(table["asks"])
        ids = np.asarray(table["id"])
        rows = matrix(table["vector"], width, np.int64)
        order = np.argsort(ids[~asks])
        data_ids, found = ids[~asks][order], []
        exact = float(np.abs(rows).max(initial=0)) ** 2 * width < 2**53
        rows = rows.astype(np.float64) if exact else rows
        data = rows[~asks][order]
        for query, vector in zip(ids[asks], rows[asks]):
            scores = (data @ vector).astype(np.int64)
            own = np.flatnonzero(data_ids != query)
            if len(own) > k:  # all that reach the k-th score, so that ties can go by id
                least = np.partition(scores[own], len(own) - k)[len(own) - k]
                own = own[scores[own] >= least]
            own = own[np.argsort(-scores[own], kind="stable")][:k]
            found.append((np.full(len(own), query), data_ids[own], scores[own]))
        columns = [np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in range(3)]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    sent = "group int, part int, asks boolean, id long, vector array<long>"
    both = (
        whole.select("id", "vector").mapInArrow(send(False), sent)
        .union(whole.where("asks").select("id", "vector").mapInArrow(send(True), sent))
    )
    local = both.groupBy("group", "part").applyInArrow(solve, "query_id long, vec_id long, score long")
    return _best(local, "query_id", [F.desc("score"), "vec_id"], k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
