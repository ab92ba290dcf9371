"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; it holds the vectors whose cosine with it exceeds a threshold, a cap
of the sphere. Vectors at a small angle fall into common caps far more often than others. The
directions are a product code: every pair of one direction for each half of the space, so
that the filters of a vector can be listed from two short tables. Vectors are joined on common
filters, and only pairs whose exact cosine reaches the bound are linked.

The filters of one code stand or fall together: a vector that lies badly to its directions is in
few of them or none, and one code misses a quarter of the pairs at a cosine of 0.9. So there are
several codes, each in a rotation of its own. Together they miss less than one such pair in a
hundred; closer pairs are missed more seldom.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidypanel.llm.graph import components
from tidypanel.llm.tables import stored
from tidypanel.llm.vectors import matrix, one_per_id

#: Directions of each half; the filters of a code are all pairs of them.
HALF_CODES = 256
#: Codes at least, and codes times dimensions at least: caps hold fewer vectors in narrow spaces.
CODES = 4
CODE_DIMENSIONS = 256
#: A filter holds a vector if their cosine is this many standard deviations above that of
#: random directions.
DEVIATIONS = 3.4
#: Vectors of one filter that are compared in one task with as many others.
BLOCK = 512
#: Earlier filters that are looked at together for pairs that were counted there.
MEMBER_FILTERS = 2048


def _code(width: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A rotation into an even number of at least 32 dimensions, and unit directions."""
    full = max(32, width + width % 2)
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.standard_normal((full, full)))[0][:width]
    halves = random.standard_normal((2, HALF_CODES, full // 2))
    return rotation, halves / np.linalg.norm(halves, axis=2, keepdims=True)


def codes_for(width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Independent codes for vectors of ``width`` dimensions."""
    count = max(CODES, -(-CODE_DIMENSIONS // max(32, width)))
    return [_code(width, seed) for seed in range(7, 7 + count)]


def filters_of(units: np.ndarray, codes: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """For each unit vector the sorted numbers of all filters that hold it."""
    found: list[list[np.ndarray]] = [[] for _ in units]
    for number, (rotation, halves) in enumerate(codes):
        turned = units @ rotation
        half = turned.shape[1] // 2
        first = turned[:, :half] @ halves[0].T / np.sqrt(2)
        second = turned[:, half:] @ halves[1].T / np.sqrt(2)
        least = DEVIATIONS / np.sqrt(turned.shape[1])
        for held, a, b in zip(found, first, second):
            rows = np.flatnonzero(a + b.max() >= least)  # only these can reach the threshold
            i, j = np.nonzero(a[rows, None] + b >= least)
            held.append((number * HALF_CODES + rows[i]) * HALF_CODES + j)
    return [np.concatenate(held) for held in found]


def _solve(width: int, least: float):
    def solve(table: pa.Table) -> pa.Table:
        """Links within one filter's block or between two of its blocks."""
        code = table["filter"][0].as_py()
        left, right = table["left"][0].as_py(), table["right"][0].as_py()
        ids, weights = np.asarray(table["id"]), np.asarray(table["weight"])
        block = np.asarray(table["block"])
        units = matrix(table["vector"], width)
        units = units / np.linalg.norm(units, axis=1, keepdims=True)
        linked = units @ units.T >= least
        np.fill_diagonal(linked, False)
        if left != right:
            linked &= block[:, None] != block[None, :]
        # A pair counts in the first filter that both are in.
        held = table["filters"].combine_chunks()
        owner = np.repeat(np.arange(len(ids)), np.asarray(held.value_lengths()))
        values = np.asarray(held.flatten())
        earlier = (values < code) & linked.any(1)[owner]
        _, at, holders = np.unique(values[earlier], return_inverse=True, return_counts=True)
        common = np.cumsum(holders > 1) - 1
        owner, at = owner[earlier][holders[at] > 1], common[at[holders[at] > 1]]
        for start in range(0, int((holders > 1).sum()), MEMBER_FILTERS):
            part = (at >= start) & (at < start + MEMBER_FILTERS)
            member = np.zeros((len(ids), MEMBER_FILTERS), np.float32)
            member[owner[part], at[part] - start] = 1
            linked &= (member @ member.T) == 0
        counts = linked @ weights
        # The least linked vector stands for all links of a vector; others follow in stars.
        root = np.arange(len(ids))
        order = np.argsort(ids)
        ranked = linked[:, order]
        has = ranked.any(1)
        root[has] = order[ranked[has].argmax(1)]
        edges = [(ids[has], ids[root[has]])]
        done = np.zeros(len(ids), bool)
        for start in np.flatnonzero(has):  # spanning links of each local component
            if done[start]:
                continue
            seen = np.zeros(len(ids), bool)
            seen[start] = True
            front = seen.copy()
            while front.any():
                front = linked[front].any(0) & ~seen
                seen |= front
            done |= seen
            members = ids[seen]
            edges.append((members, np.full(len(members), members.min())))
        a, b = (np.concatenate([e[i] for e in edges[1:]]) if len(edges) > 1 else np.empty(0, np.int64) for i in (0, 1))
        n = np.concatenate([counts[has], np.zeros(len(a), np.int64)]).astype(np.int64)
        return pa.table(
            [pa.array(np.concatenate([ids[has], a])), pa.array(np.concatenate([ids[has], b])), pa.array(n)],
            ["a", "b", "n"],
        )

    return solve


def link_vectors(
    vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per id: ``vec_id``, ``n_links`` (other vectors linked to it), ``component_id``
    (the smallest id that links lead to) and ``kept`` (whether that is the vector itself).

    Vectors link if their cosine is at least ``least``. Null, empty and zero vectors and those
    with null or non-finite components link with nothing; rows without an id are left out;
    repeated ids count once, with the least vector; shorter vectors count as filled up with
    zeros. Equal vectors are compared once and linked with each other. Other columns are not
    read, and an empty table gives an empty result.
    """
    every = vectors.select(vectors[id_col].cast("long").alias("id")).where("id is not null").distinct()
    usable = one_per_id(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    usable = stored(usable, "vectors")
    classes = usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    codes = codes_for(width)

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = matrix(batch.column(1), width)
            found = filters_of(units / np.linalg.norm(units, axis=1, keepdims=True), codes)
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])])
            values = np.concatenate(found) if found else np.empty(0)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "vector", "weight", "filters"])

    held = classes.select("id", "vector", "weight").mapInArrow(
        hold, "id long, vector array<double>, weight long, filters array<int>"
    )
    held = stored(held, "filtered-vectors")
    # As many rows as there are filters at most.
    sizes = held.select(F.explode("filters").alias("filter")).groupBy("filter").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("size")
    ).where("size > 1")
    placed = (
        held.select("*", F.explode("filters").alias("filter"))
        .join(F.broadcast(sizes.select("filter", "blocks")), "filter")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("*", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    )
    solved = placed.select("filter", "left", "right", "block", "id", "weight", "vector", "filters").groupBy(
        "filter", "left", "right"
    ).applyInArrow(_solve(width, least), "a long, b long, n long")
    solved = stored(solved, "vector-links")
    counts = solved.where("n > 0").groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("n"))
    members = usable.join(classes.select("vector", F.col("id").alias("class"), "weight"), "vector")
    joined = components(solved.select("a", "b")).select(F.col("id").alias("class"), "component_id")
    linked = (
        members.select("id", "class", "weight")
        .join(counts, "class", "left")
        .join(joined, "class", "left")
        .select(
            "id",
            (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component_id", "class").alias("component_id"),
        )
    )
    return every.join(linked, "id", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )
