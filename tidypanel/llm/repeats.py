"""Exact removal of long repeated byte strings by prefix doubling.

Suffix arrays are built in parallel by prefix doubling: every position has a rank for the
string of some length that starts there, and the pair of its rank and the rank one length
further ranks it for twice the length. Positions whose string is unique drop out, and the
doubling ends at the length that matters, here the least length of a repeat.

Ranks are 64-bit names that depend on the pair alone, so each task can double them for its
texts without asking others. What needs all texts, finding out which names are shared and
which of the equal strings comes first, is done by sorting in Spark:

1. Every window of the least length is represented by one anchor, the position in it whose
   32-byte string has the smallest name. Equal windows have equal anchors, and an anchor
   stands for a run of some 35 windows. Runs whose anchor string is unique drop out, and runs
   that are equal as a whole are repeats of the first of them.
2. The runs that agree only in part, at the edges of repeats and around short common strings,
   are divided anew by anchors of twice the length, and most of them drop out.
3. The windows of what is left are named and compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tidypanel.llm.tables import stored

#: Bytes of the anchor strings of the first and the second step.
ANCHORS = (32, 64)
#: Bytes of text that are named at once; longer texts are cut into overlapping parts.
PART = 1 << 20
#: Positions whose names are doubled together, few enough for a processor's cache.
NAMED = 1 << 15
_POSITION = np.uint64((1 << 21) - 1)
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def pair_names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Names of the pairs of two name columns."""
    name = first * _ODD[0]
    name ^= name >> np.uint64(31)
    name += second
    name *= _ODD[1]
    name ^= name >> np.uint64(29)
    return name


def byte_blocks(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number; zeros follow the last byte."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def string_names(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Names of the strings of the given lengths, 8 or more, at every position where they fit."""
    found: list[list] = [[] for _ in lengths]
    for start in range(0, max(1, len(data)), NAMED):
        names = byte_blocks(data[start : start + NAMED + max(lengths) - 1])[:-7] * _ODD[1]
        names ^= names >> np.uint64(29)
        size = 8
        for i in sorted(range(len(lengths)), key=lengths.__getitem__):
            while size * 2 <= lengths[i]:
                names = pair_names(names[: max(0, len(names) - size)], names[size:])
                size *= 2
            ahead = lengths[i] - size  # the rest is covered by an overlapping string
            whole = pair_names(names[: max(0, len(names) - ahead)], names[ahead:]) if ahead else names
            found[i].append(whole[:NAMED])
    return [np.concatenate(f) for f in found]


def least_in_window(values: np.ndarray, window: int) -> np.ndarray:
    """Minimum of each ``window`` neighbouring values, by doubling."""
    size = 1
    while size * 2 <= window:
        values = np.minimum(values[: len(values) - size], values[size:])
        size *= 2
    rest = window - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _parts(ids: np.ndarray, offsets: np.ndarray, least: int) -> Iterator[tuple]:
    """Parts of the joined texts: (first byte, last byte, document starts in the part, their
    ids, position in the document of the part's first byte). Only one document is ever cut."""
    begin = 0
    while begin < len(ids):
        end = begin + 1
        while end < len(ids) and offsets[end + 1] - offsets[begin] <= PART:
            end += 1
        low, high = int(offsets[begin]), int(offsets[end])
        for start in range(low, max(low + 1, high - least + 1), PART):
            stop = min(high, start + PART + least - 1)
            starts = offsets[begin:end] - start if start == low else np.zeros(1, np.int64)
            yield start, stop, starts, ids[begin:end], start - low
        begin = end


def joined_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a column, and where each begins."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), offsets


def _windows(data: np.ndarray, starts: np.ndarray, least: int) -> np.ndarray:
    """Whether a window of ``least`` bytes that begins at each position stays in its text."""
    ends = np.append(starts[1:], len(data))
    change = np.zeros(len(data) + 1, np.int32)
    fits = ends - starts >= least
    np.add.at(change, starts[fits], 1)
    np.add.at(change, ends[fits] - least + 1, -1)
    return np.cumsum(change)[: len(data) - least + 1] > 0


def _in_ranges(batch: pa.RecordBatch, offsets: np.ndarray, size: int) -> np.ndarray:
    """Whether each position of the joined texts is in one of its text's ranges."""
    ranges = batch.column(2)
    base = offsets[np.repeat(np.arange(len(batch)), np.asarray(ranges.value_lengths()))]
    begin, end = (np.asarray(ranges.flatten().field(i)).astype(np.int64) for i in (0, 1))
    change = np.zeros(size + 2, np.int32)
    np.add.at(change, base + begin, 1)
    np.add.at(change, base + end + 1, -1)
    return np.cumsum(change) > 0


def _groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by the columns (the first counts most), and which rows differ from the one before
    in the first column."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), bool)
    new[1:] = columns[0][order][1:] != columns[0][order][:-1]
    return order, new


def _runs(least: int, anchor_size: int):
    """Runs of windows with their anchor's name (``key``) and their own (``run``).

    ``begin`` is the first window and ``more`` how many follow it; ``state`` is 0 for a run that
    is still open, 1 for one that differs from another with the same anchor, 2 for a known
    repeat. Of equal runs within a part only the first stays open, and of different ones with
    one anchor only one keeps the anchor as its key; the others meet their equals under their
    own names. So no key gathers many rows from one task. If the texts come with ranges, only
    the windows in these are looked at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined, offsets = joined_texts(batch.column(1))
            wanted = _in_ranges(batch, offsets, len(joined)) if batch.num_columns > 2 else None
            for low, high, starts, ids, ahead in _parts(np.asarray(batch.column(0)), offsets, least):
                data = joined[low:high]
                if len(data) < least:
                    continue
                short, long = string_names(data, anchor_size, least)
                at = np.arange(len(short), dtype=np.uint64)
                anchor = least_in_window((short & ~_POSITION) | at, least - anchor_size + 1) & _POSITION
                inside = _windows(data, starts, least)
                if wanted is not None:
                    inside &= wanted[low : low + len(inside)]
                place = np.flatnonzero(inside)
                if not len(place):
                    continue
                anchor = anchor[place].astype(np.int64)
                doc = np.searchsorted(starts, place, side="right") - 1
                cut = np.ones(len(place), bool)
                cut[1:] = (np.diff(anchor) != 0) | (np.diff(place) != 1) | (np.diff(doc) != 0)
                first = np.flatnonzero(cut)
                last = np.append(first[1:], len(place)) - 1
                begin, end, doc = place[first], place[last], doc[first]
                key = short[anchor[first]]
                whole = pair_names(pair_names(long[begin], long[end]), (end - begin).astype(np.uint64))
                begin = begin - starts[doc] + ahead
                end = end - starts[doc] + ahead
                doc = ids[doc]
                state = np.zeros(len(key), np.int8)
                order, new = _groups(whole, doc, begin)
                state[order[~new]] = 2
                open_ = np.flatnonzero(state == 0)
                order, new = _groups(key[open_], whole[open_])
                order = open_[order]
                group = np.cumsum(new) - 1
                several = np.bincount(group)[group] > 1 if len(group) else np.empty(0, bool)
                state[order[several]] = 1
                key[order[~new]] = whole[order[~new]]
                known = state == 2
                key[known] = pair_names(doc[known].astype(np.uint64), begin[known].astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(doc), pa.array(begin.astype(np.int32)), pa.array((end - begin).astype(np.int32)), pa.array(state)],
                    ["key", "run", "id", "begin", "more", "state"],
                )

    return run


def _edge_windows(least: int):
    """Names of the windows in the given ranges of each text. ``place`` holds the window, how
    many follow it in the row, and whether the row is a known repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined, offsets = joined_texts(batch.column(1))
            wanted = _in_ranges(batch, offsets, len(joined))
            for low, high, starts, ids, ahead in _parts(np.asarray(batch.column(0)), offsets, least):
                data = joined[low:high]
                if len(data) < least:
                    continue
                names = string_names(data, least)[0]
                place = np.flatnonzero(wanted[low : low + len(names)] & _windows(data, starts, least))
                doc = np.searchsorted(starts, place, side="right") - 1
                name, place, doc = names[place], place - starts[doc] + ahead, ids[doc]
                order, new = _groups(name, doc, place)
                known = np.zeros(len(name), bool)
                known[order[~new]] = True
                # Neighbouring windows that are known to be repeats make one row.
                joins = np.zeros(len(name), bool)
                joins[1:] = known[1:] & known[:-1] & (np.diff(place) == 1) & (np.diff(doc) == 0)
                first = np.flatnonzero(~joins)
                more = np.diff(np.append(first, len(name))) - 1
                name, doc, place, known = name[first], doc[first], place[first], known[first]
                name[known] = pair_names(doc[known].astype(np.uint64), place[known].astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name.view(np.int64)), pa.array(doc), pa.array(place << 32 | more << 1 | known)],
                    ["name", "id", "place"],
                )

    return run


def _cut(text: bytes, begins: np.ndarray, ends: np.ndarray, whole_characters: bool) -> tuple[bytes, int, int]:
    """``text`` without the union of the spans, the bytes removed and the number of spans."""
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    new = np.append(True, begins[1:] > reach[:-1])
    begins = begins[new].tolist()
    ends = reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)].tolist()
    kept, at, removed, spans = [], 0, 0, 0
    for begin, end in zip(begins, ends):
        end = min(end, len(text))
        if whole_characters:
            while begin < end and text[begin] & 0xC0 == 0x80:
                begin += 1
            while end < len(text) and end > begin and text[end] & 0xC0 == 0x80:
                end -= 1
        if begin < end:
            kept.append(text[at:begin])
            removed, spans, at = removed + end - begin, spans + 1, end
    kept.append(text[at:])
    return b"".join(kept), removed, spans


def remove_repeats(
    docs: DataFrame,
    least: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_characters: bool = False,
) -> DataFrame:
    """``docs`` with the columns ``kept`` (binary: the UTF-8 text without its repeats),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).

    A byte goes if a string of ``least`` bytes covers it that also starts earlier: in a document
    with a smaller id, or further to the front of the same one. Strings are judged on the texts
    as given, and none crosses documents. With ``whole_characters`` a character of which only
    some bytes are repeated stays whole.

    A null text counts as empty. Documents without an id are not compared and stay whole. Ids
    should be unique; an exactly repeated row gets the same result as the first. Other columns
    are kept, except those named like the new ones. An empty table gives an empty result.
    """
    if not ANCHORS[1] <= least < 1 << 16:
        raise ValueError(f"least must be from {ANCHORS[1]} to 65535 bytes")
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    kept_columns = [c for c in docs.columns if c not in added]
    source = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).where("id is not null")

    here = F.struct("id", "begin")
    window = F.struct("id", "place")

    def compared(texts: DataFrame, anchor_size: int) -> DataFrame:
        """Runs of windows that are repeats, and those of which only some may be."""
        same_key, same_run = Window.partitionBy("key"), Window.partitionBy("key", "run")
        differ = (F.min("run").over(same_key) != F.max("run").over(same_key)) | (F.max("state").over(same_key) == 1)
        return (
            texts.mapInArrow(_runs(least, anchor_size), "key long, run long, id long, begin int, more int, state byte")
            .select(
                "id",
                "begin",
                (F.col("begin") + F.col("more")).alias("end"),
                ((F.col("state") == 2) | (here > F.min(here).over(same_run))).alias("repeated"),
                differ.alias("differ"),
            )
            .where("repeated or differ")
            .drop("differ")
        )

    runs = stored(compared(source, ANCHORS[0]), "repeated-runs")

    # The texts move once, by id; the joins below all read the same exchange.
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"), F.struct(*[docs[c] for c in kept_columns if c != text_col]).alias("row")).repartition("id")

    def within(runs: DataFrame) -> DataFrame:
        """Texts with the ranges of their undecided runs."""
        open_ = runs.where("not repeated").groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
        return texts.join(open_.hint("shuffle_hash"), "id").select("id", "text", "ranges")

    edges = stored(compared(within(runs), ANCHORS[1]), "edge-runs")
    windows = (
        within(edges)
        .mapInArrow(_edge_windows(least), "name long, id long, place long")
        .select("id", "place", ((F.col("place") % 2 == 1) | (window > F.min(window).over(Window.partitionBy("name")))).alias("repeated"))
        .where("repeated")
        .select("id", F.shiftright("place", 32).cast("int").alias("begin"), F.shiftright("place", 1).bitwiseAND(0x7FFFFFFF).cast("int").alias("more"))
        .select("id", "begin", (F.col("begin") + F.col("more")).alias("end"))
    )
    spans = (
        runs.union(edges).where("repeated").select("id", "begin", "end").union(windows)
        .groupBy("id")
        .agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
    )
    joined = texts.join(spans.hint("shuffle_hash"), "id", "left").select("row", "text", "ranges")
    schema = StructType(
        [joined.schema["row"], joined.schema["text"], StructField("kept", BinaryType())]
        + [StructField(name, LongType()) for name in added[1:]]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column(2)
            counts = np.asarray(ranges.value_lengths().fill_null(0))
            at = np.concatenate([[0], np.cumsum(counts)])
            begin, end = (np.asarray(ranges.flatten().field(i)).astype(np.int64) for i in (0, 1))
            kept, sizes, removed, spans = [], [], [], []
            for i, text in enumerate(batch.column(1)):
                data = (text.as_py() or "").encode()
                rest, gone, n = data, 0, 0
                if counts[i]:
                    part = slice(at[i], at[i + 1])
                    rest, gone, n = _cut(data, begin[part], end[part] + least, whole_characters)
                kept.append(rest)
                sizes.append(len(data))
                removed.append(gone)
                spans.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))],
                ["row", "text", *added],
            )

    done = joined.mapInArrow(cut, schema)
    return done.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in kept_columns], *added)
