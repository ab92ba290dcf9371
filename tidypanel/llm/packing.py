"""Best-fit packing of documents into training sequences of several permitted lengths.

Pieces are placed from long to short, each in the open sequence that it fills best. When none
has room, every permitted length is tried out: the one that costs least for each token it could
take, filled up with pieces still to be placed, is opened. At the end every sequence shrinks to
the cheapest permitted length that holds its contents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: Pieces that are packed together; each such group leaves a few sequences partly filled.
GROUP_PIECES = 50_000
#: Sequence length at which attention costs a model of width 4096 as much as all its other work.
ATTENTION_EVEN = 24_576


def training_cost(capacity: int) -> float:
    """Computing cost of one sequence, in tokens of a very short one: attention grows with the
    square of the length, everything else with the length."""
    return capacity * (1 + capacity / ATTENTION_EVEN)


def filled(room: int, count: list[int], waiting: int) -> int:
    """Tokens that fit into ``room`` when the longest fitting piece always goes first.

    ``count`` has the number of waiting pieces by length; ``waiting`` has bit n set if there are
    pieces of length n.
    """
    taken, limit = 0, room
    while fitting := waiting & ((2 << limit) - 1):
        length = fitting.bit_length() - 1
        taken += min(count[length], (room - taken) // length) * length
        limit = min(room - taken, length - 1)
    return taken


def pack(lengths: np.ndarray, capacities: tuple[int, ...], costs: tuple[float, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, and the capacity of each sequence.

    ``lengths`` go from long to short, and none exceeds the greatest capacity.
    """
    by_cost = sorted(zip(costs, capacities))
    price = {n: next(cost for cost, size in by_cost if size >= n) for n in capacities}
    sizes = sorted(capacities)

    def least_cost(length: int) -> int:
        """The capacity to open for a piece, given the pieces that wait behind it."""
        rates = []
        for size in sizes:
            if size >= length:
                used = length + filled(size - length, count, waiting)
                rates.append((price[next(s for s in sizes if s >= used)] / used, -size))
        return -min(rates)[1]

    count = np.bincount(lengths, minlength=1).tolist()
    waiting = sum(1 << n for n, pieces in enumerate(count) if pieces)
    open_by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if an open sequence has room for r tokens
    room_of: list[int] = []
    size_of: list[int] = []
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        count[length] -= 1
        if not count[length]:
            waiting ^= 1 << length
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms &= ~(1 << room)
        else:
            room = least_cost(length)
            at = len(room_of)
            room_of.append(room)
            size_of.append(room)
        sequence[i], offset[i] = at, size_of[at] - room
        room_of[at] = room - length
        if room > length:
            open_by_room.setdefault(room - length, []).append(at)
            rooms |= 1 << (room - length)
    used = np.array(size_of, np.int64) - np.array(room_of, np.int64)
    shrunk = np.array([next(s for _, s in by_cost if s >= n) for n in used.tolist()], np.int64)
    return sequence, offset, shrunk


def pack_documents(
    docs: DataFrame,
    length: str,
    id_col: str = "doc_id",
    capacities: tuple[int, ...] = CAPACITIES,
    costs: tuple[float, ...] | None = None,
) -> DataFrame:
    """Pack the rows of ``docs``, whose sizes in tokens are in the column ``length``.

    Returns a row for each piece: id, ``start`` and ``length`` of the piece in its document,
    ``sequence_id``, ``offset`` in the sequence and ``capacity`` of the sequence. A document
    longer than the greatest capacity is cut into pieces of that capacity and a rest. ``costs``
    of the capacities default to ``training_cost``, which weighs padding against attention.

    A row whose length is null or below 1 has nothing to pack and gets one row with length 0
    and without a sequence. Repeated rows and null ids are packed like others. Other columns
    are not read; an empty table gives an empty result.
    """
    most = max(capacities)
    prices = costs or tuple(training_cost(c) for c in capacities)
    sized = docs.select(docs[id_col].alias("id"), F.greatest(F.coalesce(docs[length].cast("long"), F.lit(0)), F.lit(0)).alias("total"))
    pieces = sized.where("total > 0").select(
        "id", "total", F.explode(F.sequence(F.lit(0), F.col("total") - 1, F.lit(most))).alias("start")
    ).select("id", "start", F.least(F.col("total") - F.col("start"), F.lit(most)).alias("length"))
    n = sized.agg(F.sum(F.ceil(F.col("total") / most))).first()[0] or 0
    groups = max(1, -(-int(n) // GROUP_PIECES))

    def solve(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("id", "ascending"), ("start", "ascending")])
        sequence, offset, shrunk = pack(np.asarray(table["length"]), capacities, prices)
        ids = sequence * groups + table["group"][0].as_py()
        added = {"sequence_id": ids, "offset": offset, "capacity": shrunk[sequence]}
        table = table.drop_columns(["group"])
        for name, values in added.items():
            table = table.append_column(name, pa.array(values, pa.int64()))
        return table

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, start long, length long, sequence_id long, offset long, capacity long"
    packed = (
        pieces.withColumn("group", F.pmod(F.xxhash64("id", "start"), F.lit(groups)))
        .groupBy("group")
        .applyInArrow(solve, schema)
    )
    nothing = F.lit(None).cast("long")
    empty = sized.where("total = 0").select("id", F.lit(0).cast("long"), F.lit(0).cast("long"), nothing, nothing, nothing)
    return packed.union(empty).withColumnRenamed("id", id_col)
