"""Compression of vectors to a few bytes: one byte for each part of a vector.

Each part of the vectors has a codebook of typical parts, learned by alternately assigning parts
to their nearest entry and moving entries to the mean of their parts. All of it is integer
arithmetic, so results are the same however the rows are spread.

Distances come from dictionaries of values. In each dimension, the distinct integers of a block
of vectors are few next to its rows. Their squared differences to all entries are tabulated
once, and a row's distances are rows of these tables, gathered by dictionary code and added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidypanel.llm.tables import stored
from tidypanel.llm.vectors import matrix, usable

#: Rows whose distances are held at once.
BLOCK = 4096
#: Components of this size or more can't be squared and added safely and count as unusable.
LARGEST = float(2**17)
#: Totals per label are sent to all tasks up to this number of labels.
BROADCAST_LABELS = 100_000


def _nearest(values: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each row, the lower of equals, and its squared distance."""
    index = np.zeros(len(values), np.int64)
    distance = np.zeros(len(values), np.int64)
    for start in range(0, len(values), BLOCK):
        block = values[start : start + BLOCK]
        total = np.zeros((len(block), len(codebook)), np.int64)
        for column, entries in zip(block.T, codebook.T):
            known, codes = np.unique(column, return_inverse=True)
            total += ((known[:, None] - entries) ** 2)[codes]
        best = total.argmin(1)
        index[start : start + BLOCK] = best
        distance[start : start + BLOCK] = total[np.arange(len(block)), best]
    return index, distance


class Codebooks:
    """One codebook per part: an array of parts by entries by positions within the part."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries

    def parts(self, column: pa.Array) -> np.ndarray:
        """The vectors of a column cut into parts: parts by rows by positions."""
        count, _, width = self.entries.shape
        return matrix(column, count * width, np.int64).reshape(-1, count, width).transpose(1, 0, 2)

    def digest(self) -> str:
        """SHA-256 of all numbers in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _first_entries(whole: DataFrame, parts: int, entries: int) -> Codebooks:
    """The vectors with the smallest ids as first codebooks; this many rows reach the driver."""
    first = whole.orderBy("id", "vector").limit(entries).select("vector").toArrow().column(0)
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-width // parts)
    values = matrix(first, parts * width, np.int64)
    return Codebooks(values.reshape(-1, parts, width).transpose(1, 0, 2))


def _moved(whole: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry moved to the mean of the parts nearest to it, rounded down. Tasks add up their
    parts first, so what is shuffled and collected depends on the codebooks' size alone."""
    parts, entries, width = books.entries.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for part, values in enumerate(books.parts(batch.column(0))):
                index, _ = _nearest(values, books.entries[part])
                np.add.at(sums[part], index, np.pad(values, ((0, 0), (0, 1)), constant_values=1))
        used = np.flatnonzero(sums[:, :, -1].ravel())
        rows = sums.reshape(-1, width + 1)[used]
        columns = [
            pa.array(np.repeat(used, width + 1)),
            pa.array(np.tile(np.arange(width + 1), len(used))),
            pa.array(rows.ravel()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["entry", "position", "total"])

    partial = whole.select("vector").mapInArrow(totals, "entry long, position long, total long")
    found = partial.groupBy("entry", "position").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros((parts * entries, width + 1), np.int64)
    sums[found["entry"].to_numpy(), found["position"].to_numpy()] = found["total"].to_numpy()
    counts = sums[:, -1:]
    old = books.entries.reshape(parts * entries, width)
    moved = np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), old)
    return Codebooks(moved.reshape(parts, entries, width))


def fit_codebooks(whole: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks:
    """Codebooks learned from all rows of ``whole`` (``id``, ``vector`` of integers). They start
    as the parts of the vectors with the smallest ids; entries that no part is nearest to stay."""
    books = _first_entries(whole, parts, entries)
    for _ in range(rounds):
        books = _moved(whole, books)
    return books


def whole_numbers(vectors: DataFrame, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding", others: dict[str, Column] | None = None) -> DataFrame:
    """``id``, ``vector`` and the columns ``others`` of the usable rows, with each component x as
    the integer floor(scale * x)."""
    vector = vectors[vector_col].cast("array<double>")
    small = F.forall(vector, lambda x: F.abs(x) < LARGEST)
    columns = [column.alias(name) for name, column in (others or {}).items()]
    whole = F.transform(vector, lambda x: F.floor(x * scale).cast("int"))
    return vectors.where(usable(vector) & small).select(vectors[id_col].alias("id"), whole.alias("vector"), *columns)


def assign_codes(whole: DataFrame, books: Codebooks) -> DataFrame:
    """All columns of ``whole`` but ``vector``, and ``code`` (the nearest entry of each part, two
    hex digits each) and ``error`` (its squared distances added up)."""
    kept = whole.drop("vector")
    schema = StructType([*kept.schema, StructField("code", StringType()), StructField("error", LongType())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_nearest(v, e) for v, e in zip(books.parts(batch.column("vector")), books.entries)]
            codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
            columns = [batch.column(name) for name in schema.names[:-2]]
            columns += [pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(sum(d for _, d in found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return whole.mapInArrow(assign, schema)


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Four-byte codes of all vectors: id, ``code``, ``error``, ``label_error`` (the errors of all
    vectors with the same label added up, those without one together) and ``codebooks_sha256``.

    Vectors that are null, empty or hold null, non-finite or huge components (LARGEST) have no
    row. Shorter vectors are filled up with zeros to the longest one's length, and that to a
    multiple of four. Repeated rows keep a row each, and count as often. With fewer than 256
    vectors the codebooks are that much smaller. Other columns are not read.
    """
    label = vectors[label_col]
    whole = stored(whole_numbers(vectors, id_col=id_col, vector_col=vector_col, others={"label": label}), "whole-numbers")
    if whole.isEmpty():
        none = vectors.where(F.lit(False)).select(vectors[id_col])
        return none.selectExpr(f"`{id_col}`", "'' as code", "0L as error", "0L as label_error", "'' as codebooks_sha256")
    books = fit_codebooks(whole)
    coded = stored(assign_codes(whole, books), "vector-codes")
    totals = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    few = totals.count() <= BROADCAST_LABELS
    totals = totals.withColumnRenamed("label", "_label")
    joined = coded.join(F.broadcast(totals) if few else totals, coded["label"].eqNullSafe(totals["_label"]))
    return joined.select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
