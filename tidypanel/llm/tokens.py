"""Byte-level byte-pair encoding and decoding, equal to the tiktoken library's.

Such a vocabulary first cuts a text into words (see ``lengths.PATTERN``) and then merges the
bytes of each word by rank. Here no regular expression looks for the words. Every code point
has a kind, which a table gives for a whole stretch of text at once, and each kind is a small
function from the state before a character to the state after it. Functions compose, and
composition is associative, so a scan with doubling steps finds the state at every character
without walking through the text; state and kind then tell where a word starts. The words are
slices of the text, and a task remembers the tokens of those it has met.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

#: Kinds of characters. A SUFFIX is an apostrophe before one or two letters that belong to it,
#: as in "it's" and "we'll". White space counts as inner unless something else follows it.
LETTER, NUMBER, OTHER, SUFFIX_1, SUFFIX_2, SPACE, LAST_WHITE, INNER_WHITE = range(8)
#: States after a character: nothing open, a run of one kind, or letters of a suffix to come.
START, LETTERS, NUMBERS, OTHERS, AFTER_SPACE, WHITES, ONE_TO_COME, TWO_TO_COME = range(8)

#: The state after each kind, whatever came before, and the states in which a character of
#: that kind goes on with the word. Letters of a suffix and apostrophes are the exceptions.
_NEXT = [LETTERS, NUMBERS, OTHERS, ONE_TO_COME, TWO_TO_COME, AFTER_SPACE, START, WHITES]
_JOINED = [
    {LETTERS, AFTER_SPACE, ONE_TO_COME, TWO_TO_COME},
    {NUMBERS, AFTER_SPACE},
    {OTHERS, AFTER_SPACE},
    {OTHERS, AFTER_SPACE},
    {OTHERS, AFTER_SPACE},
    set(),
    set(),
    {WHITES},
]
JOINED = np.array([[state in states for states in _JOINED] for state in range(8)])

#: Characters that are scanned at once, and texts are put together up to this size.
WINDOW = 1 << 18
#: Words that a task remembers at most; beyond that it starts anew.
MEMORY = 500_000


def _after(state: int, kind: int) -> int:
    if kind == LETTER and state in (ONE_TO_COME, TWO_TO_COME):
        return START if state == ONE_TO_COME else ONE_TO_COME
    if kind in (SUFFIX_1, SUFFIX_2) and state in (OTHERS, AFTER_SPACE):
        return OTHERS
    return _NEXT[kind]


def _transition_functions() -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All functions that kinds compose to, first those of the kinds, then the constant ones,
    and the number of the composition of each two."""
    functions = [tuple(_after(state, kind) for state in range(8)) for kind in range(8)]
    functions = list(dict.fromkeys(functions + [(state,) * 8 for state in range(8)]))
    known = {f: i for i, f in enumerate(functions)}
    composed: dict[tuple[int, int], int] = {}
    done = 0
    while done < len(functions):
        done = len(functions)
        for i in range(done):
            for j in range(done):
                if (i, j) not in composed:
                    both = tuple(functions[j][state] for state in functions[i])
                    if both not in known:
                        known[both] = len(functions)
                        functions.append(both)
                    composed[i, j] = known[both]
    table = np.array([[composed[i, j] for j in range(done)] for i in range(done)], np.uint8)
    return functions, table


FUNCTIONS, COMPOSED = _transition_functions()
CONSTANT = np.array([len(set(f)) == 1 for f in FUNCTIONS])
RESULT = np.array([f[0] for f in FUNCTIONS], np.uint8)
_CONSTANT_ID = np.array([FUNCTIONS.index((state,) * 8) for state in range(8)], np.uint8)


def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, OTHER or INNER_WHITE for every code point, by the library's own version
    of Unicode."""
    points = [c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    every = "".join(map(chr, points))
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for kind, members in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (INNER_WHITE, r"\s")):
        single = tiktoken.Encoding("bytes", pat_str=members, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = bytes(single.encode_ordinary(every)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return kinds


class Vocabulary:
    """Ranked tokens of a file and the kinds of all characters, sent to every task."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            data = lines.read()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
        self.kinds = character_kinds()
        self.key = hashlib.sha256(data).hexdigest()


class Codec:
    """Encodes and decodes texts; holds what one worker process remembers."""

    def __init__(self, vocabulary: Vocabulary):
        self.ranks = vocabulary.ranks
        self.kinds = vocabulary.kinds
        self.words: dict[str, bytes] = {}
        self.single = [self.ranks.get(bytes([b]), -1) for b in range(256)]
        # What each two tokens make that are one when joined.
        self.pairs = {
            self.ranks[token[:i]] << 32 | self.ranks[token[i:]]: rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }
        # All tokens in one string of bytes, with the place and size of each.
        count = 1 + max(self.ranks.values(), default=-1)
        tokens = [b""] * count
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        """Kinds of all but the last two characters, which only tell what follows."""
        kinds = self.kinds[codes]
        white = kinds == INNER_WHITE
        last = white[:-2] & ~white[1:-1]
        kinds = kinds[:-2]
        kinds[last] = np.where(codes[:-2][last] == ord(" "), SPACE, LAST_WHITE)
        for at in np.flatnonzero(codes[:-2] == ord("'")):
            after = chr(codes[at + 1]) + chr(codes[at + 2])
            if after[0] in "stmd":
                kinds[at] = SUFFIX_1
            elif after in ("re", "ve", "ll"):
                kinds[at] = SUFFIX_2
        return kinds

    def word_starts(self, text: str, ends: np.ndarray) -> np.ndarray:
        """Where words start in ``text``. The characters at ``ends`` are white space that is
        not part of it: there, a text ends and the next one begins."""
        found = []
        state = START
        for at in range(0, len(text), WINDOW):
            piece = text[at : at + WINDOW + 2]
            size = min(WINDOW, len(text) - at)
            codes = np.zeros(size + 2, np.uint32)
            codes[: len(piece)] = np.frombuffer(piece.encode("utf-32-le"), np.uint32)
            kinds = self._kinds_of(codes)
            low, high = np.searchsorted(ends, (at, at + size))
            kinds[ends[low:high] - at] = LAST_WHITE  # nothing goes on after it
            functions = kinds.copy()
            functions[0] = _CONSTANT_ID[FUNCTIONS[kinds[0]][state]]
            # Each step doubles how many characters a function spans. One that gives the same
            # state whatever came before is final.
            span = 1
            open_ = np.flatnonzero(~CONSTANT[functions])
            while len(open_):
                functions[open_] = COMPOSED[functions[open_ - span], functions[open_]]
                open_ = open_[~CONSTANT[functions[open_]]]
                span *= 2
            states = RESULT[functions]
            before = np.concatenate(([state], states[:-1]))
            found.append(at + np.flatnonzero(~JOINED[before, kinds]))
            state = states[-1]
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def merged(self, word: bytes) -> list[int]:
        """Ranks that are left when the pair with the lowest rank is merged, the leftmost of
        equals first, for as long as there is one."""
        if word in self.ranks:
            return [self.ranks[word]]
        parts = [self.single[b] for b in word]
        return self._merge_long(parts) if len(parts) > 100 else self._merge(parts)

    def _merge(self, parts: list[int]) -> list[int]:
        get, none = self.pairs.get, len(self.sizes)
        ranks = [get(a << 32 | b, none) for a, b in pairwise(parts)]
        while ranks and (lowest := min(ranks)) < none:
            at = ranks.index(lowest)
            parts[at : at + 2] = [lowest]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = get(lowest << 32 | parts[at + 1], none)
            if at:
                ranks[at - 1] = get(parts[at - 1] << 32 | lowest, none)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same in n log n steps for n parts."""
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < size:
                left, right = parts[at], parts[after[at]]
                rank = self.pairs.get(left << 32 | right)
                if rank is not None:
                    heapq.heappush(heap, (rank, at, left, right))

        for at in range(size - 1):
            offer(at)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            other = after[at]
            if parts[at] != left or other >= size or parts[other] != right:
                continue  # one of the two has been merged since
            parts[at], parts[other] = rank, -1
            after[at] = after[other]
            if after[at] < size:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [part for part in parts if part >= 0]

    def _word(self, word: str) -> bytes:
        ids = np.array(self.merged(word.encode()), "<u4").tobytes()
        if len(word) < 100:
            if len(self.words) >= MEMORY:
                self.words.clear()
            self.words[word] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        joined = "\n".join([*texts, ""])
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = self.word_starts(joined, ends)
        bounds = np.searchsorted(starts, ends).tolist()
        starts = starts.tolist()
        known, make = self.words.get, self._word
        results, first = [], 0
        for last in bounds:
            words = [joined[a:b] for a, b in pairwise(starts[first : last + 1])]
            results.append(b"".join([known(w) or make(w) for w in words]))
            first = last + 1
        return results

    def ends(self, ids: bytes) -> np.ndarray:
        """Offset of the byte at which each token ends in its text."""
        return np.cumsum(self.sizes[np.frombuffer(ids, "<u4")], dtype="<u4")

    def decode(self, ids: bytes, ends: np.ndarray) -> bytes:
        """The bytes of the text, all gathered at once by the offsets of the tokens."""
        if not len(ends):
            return b""
        numbers = np.frombuffer(ids, "<u4")
        sizes = self.sizes[numbers]
        shift = np.repeat(self.places[numbers] - (ends - sizes), sizes)
        return self.bytes[shift + np.arange(ends[-1])].tobytes()


#: The codec of this worker process. It outlives a task, and with it what it remembers.
_own: dict[str, Codec] = {}


def _codec(vocabulary: Vocabulary) -> Codec:
    if vocabulary.key not in _own:
        _own.clear()
        _own[vocabulary.key] = Codec(vocabulary)
    return _own[vocabulary.key]


def _groups(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts of about WINDOW characters together, and the row of the first."""
    first, size, texts = 0, 0, []
    for row, value in enumerate(column):
        text = value.as_py() or ""
        if texts and size + len(text) > WINDOW:
            yield first, texts
            first, size, texts = row, 0, []
        texts.append(text)
        size += len(text)
    if texts:
        yield first, texts


def _vocabulary(path: str | None) -> Vocabulary:
    return Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def encode_texts(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """One row per row of ``docs``: id, ``ids`` and ``ends``, both packed as little-endian
    unsigned 32-bit integers: the tokens' ids and the byte of the text at which each token ends,
    for finding the text of any stretch of tokens. With ``decoded``, also the bytes that the ids
    decode to, as ``decode_texts`` gives them for stored tokens.

    ``vocabulary`` is a file of ranked tokens, all single bytes among them. It defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names; only the calling process
    reads it. Nothing in a text counts as a special token. A null text is taken as empty and has
    no tokens. Repeated rows and null ids are kept; other columns are not read.
    """
    known = _vocabulary(vocabulary)
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids binary, ends binary"
    schema += ", decoded binary" * decoded
    names = [id_col, "ids", "ends", "decoded"][: 3 + decoded]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(known)
        for batch in batches:
            for first, texts in _groups(batch.column(1)):
                ids = codec.encode(texts)
                ends = [codec.ends(i) for i in ids]
                columns = [ids, [e.tobytes() for e in ends]]
                if decoded:
                    columns.append(list(map(codec.decode, ids, ends)))
                own = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([own, *(pa.array(c, pa.binary()) for c in columns)], names)

    return docs.select(docs[id_col], docs[text_col]).mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``, the bytes of the text that ``ids`` stand
    for, after all other columns."""
    known = _vocabulary(vocabulary)
    schema = StructType([*encoded.schema, StructField("decoded", BinaryType())])
    place = encoded.columns.index("ids"), encoded.columns.index("ends")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(known)
        for batch in batches:
            ids, ends = (batch.column(i) for i in place)
            texts = [codec.decode(i.as_py(), np.frombuffer(e.as_py(), "<u4")) for i, e in zip(ids, ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], schema.names)

    return encoded.mapInArrow(decode, schema)
