"""Sets of word shingles of many texts at once, as 64-bit names."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidypanel.llm.repeats import byte_blocks, joined_texts, pair_names

#: Bytes of text that are cut into words at once; a longer text is taken alone.
PART = 1 << 20
#: Bytes whose words are named together, few enough for a processor's cache.
NAMED = 1 << 17
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: Which bits of a block count if so many of its bytes are filled.
_FILLED = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def word_names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins, and its name. Words are what stands between ASCII white space;
    A to Z count as a to z."""
    space = _SPACE[data]
    inside = np.concatenate([[True], space, [True]])
    begin = np.flatnonzero(inside[:-1] & ~inside[1:])
    length = np.flatnonzero(~inside[:-1] & inside[1:]) - begin
    # Each word is a row of blocks of eight bytes, the last one filled up with zeros.
    count = (length + 7) // 8
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(begin, count) + 8 * place
    left = np.minimum(np.repeat(begin + length, count) - at, 8)
    names = byte_blocks(_LOWER[data])[at] & _FILLED[left]
    while len(names) > len(begin):  # neighbouring blocks of a word become one
        first = np.flatnonzero(place % 2 == 0)
        paired = place[first] + 1 < np.repeat(count, count)[first]
        joined = names[first]
        joined[paired] = pair_names(joined[paired], names[first[paired] + 1])
        names, place, count = joined, place[first] // 2, (count + 1) // 2
    return begin, pair_names(names, length.astype(np.uint64))


def sequence_names(words: np.ndarray, length: int) -> np.ndarray:
    """Names of all sequences of ``length`` words."""
    names, size = words, 1
    while size * 2 <= length:
        names = pair_names(names[: max(0, len(names) - size)], names[size:])
        size *= 2
    ahead = length - size
    names = pair_names(names[: max(0, len(names) - ahead)], names[ahead:]) if ahead else names
    return pair_names(names, np.full(len(names), length, np.uint64))


def word_runs(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows (first, last + 1): the row number within the run and the name of every
    word, in order of the text."""
    joined, offsets = joined_texts(column)
    first = 0
    while first < len(column):
        last = first + 1
        while last < len(column) and offsets[last + 1] - offsets[first] <= PART:
            last += 1
        # A space after each text keeps words apart.
        inner = offsets[first + 1 : last] - offsets[first]
        data = np.insert(joined[offsets[first] : offsets[last]], inner, 32)
        starts = np.append(0, inner + np.arange(1, len(inner) + 1))
        edges = np.searchsorted(starts, np.arange(NAMED, len(data), NAMED))
        edges = np.unique([0, *starts[edges[edges < len(starts)]], len(data)])
        found = [(low, *word_names(data[low:high])) for low, high in zip(edges[:-1], edges[1:])] or [(0, *word_names(data))]
        begin = np.concatenate([low + begin for low, begin, _ in found])
        words = np.concatenate([names for _, _, names in found])
        yield first, last, np.searchsorted(starts, begin, side="right") - 1, words
        first = last


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows (first, last + 1): the row number within the run and the name of every
    distinct shingle, sorted by both. A text with fewer than ``size`` words gives its whole word
    sequence as one shingle, a text without words none."""
    for first, last, row, words in word_runs(column):
        count = np.bincount(row, minlength=last - first)
        rows, names = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        if len(words) >= size:
            found = sequence_names(words, size)
            same = row[: len(found)] == row[size - 1 :]
            rows.append(row[: len(found)][same])
            names.append(found[same])
        at = np.cumsum(count) - count
        for short in range(1, size):
            few = np.flatnonzero(count == short)
            if len(few):
                rows.append(few)
                names.append(sequence_names(words, short)[at[few]])
        row, name = np.concatenate(rows), np.concatenate(names)
        order = np.argsort(name)
        short_row = row[order].astype(np.uint16 if last - first <= 1 << 16 else np.int64)  # sorts faster
        order = order[np.argsort(short_row, kind="stable")]
        row, name = row[order], name[order]
        new = np.append(True, (row[1:] != row[:-1]) | (name[1:] != name[:-1]))[: len(row)]
        yield first, last, row[new], name[new]
